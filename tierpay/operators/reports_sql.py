"""Reference SQL (DuckDB dialect) for the review reports."""

from tierpay.operators.company_sql import MONEY, half_up

HOURS = "CAST(logged_hours AS DECIMAL(26,12))"


def plain_number(x: str) -> str:
    """Plain decimal text of a double: shortest digits, no exponent, trailing zeros or point."""
    return (f"regexp_replace(regexp_replace(CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), "
            f"'0+$', ''), '\\.$', '')")


CONSULTANT_ROSTER_SQL = "SELECT * FROM consultant_master ORDER BY plan_type NULLS FIRST, consultant_name NULLS FIRST"

CONSULTANT_STATUS_SQL = """
SELECT consultant_id, consultant_name, plan_type, eligible_for_comp, active FROM consultant_master
ORDER BY plan_type NULLS FIRST, consultant_name NULLS FIRST
"""

TCV_BY_CONSULTANT_SQL = f"""
SELECT consultant_id, year, quarter, COUNT(DISTINCT deal_id) AS deals_participated,
  CAST(SUM({MONEY}) AS DOUBLE) AS tcv_total
FROM deals_report GROUP BY consultant_id, year, quarter
ORDER BY year, quarter, tcv_total DESC NULLS LAST
"""

_HOURS_GROUP = f"""
SELECT r.consultant_id, m.consultant_name, m.plan_type, r.year, r.quarter, COUNT(*) AS weeks_reported,
  CAST(ROUND(SUM({HOURS}), 6) AS DOUBLE) AS total_hours,
  {half_up(f"SUM({HOURS})", "COUNT(logged_hours)", 1)} AS avg_hours_per_week"""

HOURS_BY_CONSULTANT_SQL = _HOURS_GROUP + """
FROM consultant_report r JOIN consultant_master m ON r.consultant_id = m.consultant_id
GROUP BY r.consultant_id, m.consultant_name, m.plan_type, r.year, r.quarter
ORDER BY total_hours DESC NULLS LAST
"""

HOURS_DETAIL_SQL = _HOURS_GROUP + """,
  MIN(week_start_date) AS first_week, MAX(week_end_date) AS last_week
FROM consultant_report r JOIN consultant_master m ON r.consultant_id = m.consultant_id
GROUP BY r.consultant_id, m.consultant_name, m.plan_type, r.year, r.quarter
ORDER BY total_hours DESC NULLS LAST
"""

PROJECT_HOURS_VS_SOW_SQL = f"""
WITH pairs AS (SELECT a.year, a.quarter, a.project_id, a.consultant_id, a.project_name, a.assigned_sow_hours,
                 {HOURS.replace("logged_hours", "r.logged_hours")} AS h
               FROM consultant_projects_master a
               LEFT JOIN consultant_report r ON r.project_id = a.project_id AND r.consultant_id = a.consultant_id),
  g AS (SELECT year, quarter, project_id, consultant_id, project_name, assigned_sow_hours,
          CAST(ROUND(SUM(h), 6) AS DOUBLE) AS hours_logged
        FROM pairs GROUP BY ALL)
SELECT *, CASE WHEN hours_logged IS NOT NULL AND assigned_sow_hours IS NOT NULL
               THEN least(hours_logged, assigned_sow_hours) END AS effective_hours FROM g
ORDER BY consultant_id, project_id
"""

SOW_STATUS_SQL = f"""
WITH pairs AS (SELECT a.year, a.quarter, a.project_id, a.consultant_id, m.consultant_name, a.project_name,
                 a.assigned_sow_hours, {HOURS.replace("logged_hours", "r.logged_hours")} AS h
               FROM consultant_projects_master a
               JOIN consultant_master m ON m.consultant_id = a.consultant_id
               LEFT JOIN consultant_report r ON r.project_id = a.project_id AND r.consultant_id = a.consultant_id),
  g AS (SELECT year, quarter, project_id, consultant_id, consultant_name, project_name, assigned_sow_hours,
          COALESCE(ROUND(SUM(h), 6), 0) AS hl FROM pairs GROUP BY ALL)
SELECT year, quarter, project_id, consultant_id, consultant_name, project_name, assigned_sow_hours,
  CAST(hl AS DOUBLE) AS hours_logged,
  CASE WHEN assigned_sow_hours IS NOT NULL THEN least(CAST(hl AS DOUBLE), assigned_sow_hours) END
    AS effective_hours,
  CASE WHEN hl > CAST(assigned_sow_hours AS DECIMAL(38,12))
       THEN 'OVER SOW by ' || {plain_number("CAST(hl - CAST(assigned_sow_hours AS DECIMAL(38,12)) AS DOUBLE)")}
            || ' hours'
       ELSE 'Within SOW limits' END AS sow_status
FROM g ORDER BY consultant_id, project_id
"""

SATISFACTION_LISTING_SQL = "SELECT * FROM customer_satisfaction ORDER BY year, quarter, satisfaction_stars DESC NULLS LAST"

TCV_DETAIL_SQL = f"""
SELECT d.consultant_id, m.consultant_name, m.plan_type, d.year, d.quarter,
  COUNT(DISTINCT deal_id) AS deals_participated,
  CAST(SUM({MONEY}) AS DOUBLE) AS tcv_individual,
  CAST(SUM(CASE WHEN is_recurring_business THEN {MONEY} ELSE 0 END) AS DOUBLE) AS recurring_tcv,
  string_agg(deal_name || ' ($' || {plain_number("deal_amount")} || ') - ' || participation_type, '; '
             ORDER BY {MONEY} DESC,
             deal_name || ' ($' || {plain_number("deal_amount")} || ') - ' || participation_type) AS deals_detail
FROM deals_report d JOIN consultant_master m ON d.consultant_id = m.consultant_id
GROUP BY d.consultant_id, m.consultant_name, m.plan_type, d.year, d.quarter
ORDER BY tcv_individual DESC NULLS LAST
"""

DEAL_PARTICIPANTS_SQL = f"""
SELECT deal_id, deal_name, year, quarter, '$' || {plain_number("deal_amount")} AS deal_value,
  string_agg(CASE WHEN participation_type = 'Owner' THEN 'OWNER: '
                  WHEN participation_type = 'Collaborator' THEN 'COLLAB: ' ELSE 'OTHER: ' END || consultant_id,
             ', ' ORDER BY participation_type ASC NULLS FIRST, consultant_id) AS participants,
  COUNT(*) AS participant_count
FROM deals_report GROUP BY deal_id, deal_name, deal_amount, year, quarter
ORDER BY participant_count DESC, deal_amount DESC NULLS LAST
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH ec AS (SELECT consultant_id, consultant_name, plan_type FROM consultant_master WHERE eligible_for_comp AND active),
  p AS (SELECT DISTINCT year, quarter FROM time_master),
  t AS (SELECT consultant_id, year, quarter, SUM({MONEY}) AS tcv, COUNT(DISTINCT deal_id) AS n
        FROM deals_report GROUP BY ALL),
  h AS (SELECT consultant_id, year, quarter, ROUND(SUM({HOURS}), 6) AS h FROM consultant_report GROUP BY ALL),
  b AS (SELECT ec.*, p.year, p.quarter, COALESCE(t.tcv, 0) AS tcv, COALESCE(t.n, 0) AS n, COALESCE(h.h, 0) AS h
        FROM ec CROSS JOIN p
        LEFT JOIN t ON t.consultant_id = ec.consultant_id AND t.year = p.year AND t.quarter = p.quarter
        LEFT JOIN h ON h.consultant_id = ec.consultant_id AND h.year = p.year AND h.quarter = p.quarter)
SELECT consultant_id, consultant_name, plan_type, year, quarter, CAST(tcv AS DOUBLE) AS tcv, n AS deals_count,
  CASE WHEN plan_type IN ('Hybrid', 'Delivery') THEN CAST(h AS DOUBLE) END AS hours_logged,
  CASE WHEN plan_type = 'Sales' THEN
         CASE WHEN tcv >= 1000000 THEN 'TCV >=1M: ' || CAST(CAST(ROUND(tcv * 0.02, 0) AS BIGINT) AS VARCHAR) || ' commission'
              WHEN tcv >= 500000 THEN 'TCV 500K-1M: ' || CAST(CAST(ROUND(tcv * 0.015, 0) AS BIGINT) AS VARCHAR) || ' commission'
              WHEN tcv >= 50000 THEN 'TCV 50K-500K: ' || CAST(CAST(ROUND(tcv * 0.01, 0) AS BIGINT) AS VARCHAR) || ' commission'
              ELSE 'TCV < 50K: No commission' END
       WHEN plan_type = 'Hybrid' THEN
         CASE WHEN h > 225 THEN 'Hours > 225: $400' WHEN h >= 175 THEN 'Hours 175-225: $300'
              WHEN h >= 100 THEN 'Hours 100-175: $150' ELSE 'Hours < 100: $0' END
       WHEN plan_type = 'Delivery' THEN
         CASE WHEN h > 450 THEN 'Hours > 450: $600' WHEN h >= 350 THEN 'Hours 350-450: $500'
              WHEN h >= 200 THEN 'Hours 200-350: $250' ELSE 'Hours < 200: $0' END
  END AS expected_primary_bonus
FROM b ORDER BY plan_type NULLS FIRST, tcv DESC, hours_logged DESC NULLS LAST
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'consultant_master' AS table_name, COUNT(*) AS total_rows FROM consultant_master
UNION ALL SELECT 'consultant_projects_master', COUNT(*) FROM consultant_projects_master
UNION ALL SELECT 'consultant_report', COUNT(*) FROM consultant_report
UNION ALL SELECT 'customer_satisfaction', COUNT(*) FROM customer_satisfaction
UNION ALL SELECT 'deals_report', COUNT(*) FROM deals_report
UNION ALL SELECT 'time_master', COUNT(*) FROM time_master
ORDER BY table_name
"""

TCV_BY_PARTICIPATION_SQL = f"""
SELECT consultant_id, year, quarter,
  CAST(COALESCE(SUM(CASE WHEN participation_type = 'Owner' THEN {MONEY} END), 0) AS DOUBLE) AS owner_tcv,
  CAST(COALESCE(SUM(CASE WHEN participation_type = 'Collaborator' THEN {MONEY} END), 0) AS DOUBLE)
    AS collaborator_tcv,
  COUNT(DISTINCT CASE WHEN participation_type = 'Owner' THEN deal_id END) AS owner_deals,
  COUNT(DISTINCT CASE WHEN participation_type = 'Collaborator' THEN deal_id END) AS collaborator_deals
FROM deals_report GROUP BY consultant_id, year, quarter
"""

DEAL_DELIVERY_VALUE_SQL = """
WITH d AS (SELECT deal_id, MAX(deal_amount) AS deal_amount FROM deals_report GROUP BY deal_id),
  a AS (SELECT deal_id, project_id, consultant_id, MAX(assigned_sow_hours) AS sow FROM consultant_projects_master
        WHERE deal_id IS NOT NULL GROUP BY ALL),
  h AS (SELECT project_id, consultant_id, SUM(CAST(logged_hours AS DECIMAL(26,12))) AS logged FROM consultant_report GROUP BY ALL),
  w AS (SELECT deal_id, COUNT(DISTINCT consultant_id) AS people, SUM(sow) AS sow, CAST(ROUND(SUM(logged), 6) AS DOUBLE) AS logged
        FROM a LEFT JOIN h USING (project_id, consultant_id) GROUP BY deal_id)
SELECT deal_id, deal_amount, COALESCE(people, 0) AS people, COALESCE(sow, 0) AS sow_hours, COALESCE(logged, 0) AS logged_hours,
  CASE WHEN logged > 0 THEN deal_amount / logged END AS revenue_per_hour
FROM d LEFT JOIN w USING (deal_id)
"""

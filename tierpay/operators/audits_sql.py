"""Reference SQL (DuckDB dialect) for the data-quality audits."""

HOURS = "CAST(logged_hours AS DECIMAL(26,12))"

UNASSIGNED_HOURS_SQL = f"""
WITH pairs AS (SELECT DISTINCT project_id, consultant_id, true AS assigned FROM consultant_projects_master),
  r AS (SELECT r.*, p.assigned FROM consultant_report r LEFT JOIN pairs p USING (project_id, consultant_id))
SELECT consultant_id, year, quarter, COUNT(*) FILTER (WHERE assigned IS NULL) AS unassigned_rows,
  CAST(ROUND(COALESCE(SUM(CASE WHEN assigned IS NULL THEN {HOURS} END), 0), 6) AS DOUBLE) AS unassigned_hours,
  CAST(ROUND(SUM({HOURS}), 6) AS DOUBLE) AS total_hours,
  CASE WHEN ROUND(SUM({HOURS}), 6) <> 0 THEN
    CAST(ROUND(COALESCE(SUM(CASE WHEN assigned IS NULL THEN {HOURS} END), 0), 6) AS DOUBLE)
    / CAST(ROUND(SUM({HOURS}), 6) AS DOUBLE) END AS unassigned_share
FROM r GROUP BY consultant_id, year, quarter HAVING COUNT(*) FILTER (WHERE assigned IS NULL) > 0
"""

UNKNOWN_ID_SHARE_SQL = """
SELECT 'consultant_report' AS source_table, year, quarter, COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE consultant_id = 'UNKNOWN') AS unknown_consultant_rows,
  COUNT(*) FILTER (WHERE project_id = 'PROJ_UNKNOWN') AS unknown_project_rows
FROM consultant_report GROUP BY year, quarter
UNION ALL
SELECT 'deals_report', year, quarter, COUNT(*), COUNT(*) FILTER (WHERE consultant_id = 'UNKNOWN'), NULL
FROM deals_report GROUP BY year, quarter
UNION ALL
SELECT 'customer_satisfaction', year, quarter, COUNT(*), NULL, COUNT(*) FILTER (WHERE project_id = 'PROJ_UNKNOWN')
FROM customer_satisfaction GROUP BY year, quarter
"""

ORPHAN_CONSULTANT_IDS_SQL = """
SELECT consultant_id, 'deals_report' AS source_table, COUNT(*) AS rows FROM deals_report
WHERE consultant_id NOT IN (SELECT consultant_id FROM consultant_master) GROUP BY consultant_id
UNION ALL
SELECT consultant_id, 'consultant_report', COUNT(*) FROM consultant_report
WHERE consultant_id NOT IN (SELECT consultant_id FROM consultant_master) GROUP BY consultant_id
UNION ALL
SELECT consultant_id, 'consultant_projects_master', COUNT(*) FROM consultant_projects_master
WHERE consultant_id NOT IN (SELECT consultant_id FROM consultant_master) GROUP BY consultant_id
"""

DUPLICATE_TIME_ENTRIES_SQL = f"""
SELECT report_id, COUNT(*) AS copies,
  COUNT(DISTINCT (consultant_id, project_id, week_start_date, week_end_date, logged_hours, quarter, year,
                  week_number, report_id)) AS versions,
  COUNT(DISTINCT ROW(logged_hours)) > 1 AS hours_differ,
  CAST(ROUND(SUM({HOURS}) - MAX({HOURS}), 6) AS DOUBLE) AS extra_hours
FROM consultant_report GROUP BY report_id HAVING COUNT(*) > 1
"""

DUPLICATE_ASSIGNMENTS_SQL = """
SELECT project_id, consultant_id, COUNT(*) AS listings, COUNT(DISTINCT (year, quarter)) AS periods,
  COUNT(DISTINCT (project_id, consultant_id, project_name, client_name, assigned_sow_hours, planned_start_date,
                  planned_end_date, actual_start_date, actual_end_date, project_status, deal_id, quarter, year)) = 1
    AS identical
FROM consultant_projects_master GROUP BY project_id, consultant_id HAVING COUNT(*) > 1
"""

DEAL_AMOUNT_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT deal_id, COUNT(*) AS rows, COUNT(DISTINCT ROW(deal_amount)) AS amounts,
    COUNT(DISTINCT ROW(is_recurring_business)) AS flags, COUNT(DISTINCT ROW(deal_name)) AS names,
    COUNT(DISTINCT ROW(close_date)) AS dates, COUNT(DISTINCT (year, quarter)) AS periods
  FROM deals_report GROUP BY deal_id)
WHERE amounts > 1 OR flags > 1 OR names > 1 OR dates > 1 OR periods > 1
"""

MASTER_PLAN_CONFLICTS_SQL = """
WITH g AS (SELECT consultant_id, COUNT(*) AS rows, COUNT(DISTINCT ROW(plan_type)) AS plans,
             bool_or(plan_type IS NULL OR plan_type NOT IN ('Sales', 'Hybrid', 'Delivery')) AS unknown
           FROM consultant_master GROUP BY consultant_id)
SELECT consultant_id, 'duplicate_id' AS issue, rows, plans FROM g WHERE rows > 1
UNION ALL SELECT consultant_id, 'unknown_plan', rows, plans FROM g WHERE unknown
"""

INACTIVE_ELIGIBLE_CONSULTANTS_SQL = """
WITH people AS (SELECT consultant_id, MIN(plan_type) AS plan_type FROM consultant_master
                WHERE eligible_for_comp AND active GROUP BY consultant_id),
  p AS (SELECT DISTINCT year, quarter FROM time_master WHERE active)
SELECT people.consultant_id, p.year, p.quarter, people.plan_type FROM people CROSS JOIN p
WHERE NOT EXISTS (SELECT 1 FROM deals_report d WHERE d.consultant_id = people.consultant_id
                  AND d.year = p.year AND d.quarter = p.quarter)
  AND NOT EXISTS (SELECT 1 FROM consultant_report r WHERE r.consultant_id = people.consultant_id
                  AND r.year = p.year AND r.quarter = p.quarter)
"""

MISSING_TIMESHEET_WEEKS_SQL = """
WITH people AS (SELECT DISTINCT consultant_id FROM consultant_master
                WHERE eligible_for_comp AND active AND plan_type IN ('Hybrid', 'Delivery')),
  days AS (SELECT CAST(unnest(generate_series(start_quarter_date, end_quarter_date, INTERVAL 1 DAY)) AS DATE) AS d
           FROM time_master WHERE active),
  weeks AS (SELECT DISTINCT d FROM days WHERE isodow(d) = 1
            AND d <= (SELECT MAX(week_start_date) FROM consultant_report))
SELECT people.consultant_id, weeks.d AS week_start_date FROM people CROSS JOIN weeks
WHERE NOT EXISTS (SELECT 1 FROM consultant_report r WHERE r.consultant_id = people.consultant_id
                  AND r.week_start_date = weeks.d)
"""

PROJECTS_AT_RISK_SQL = f"""
WITH o AS (SELECT project_id, consultant_id, MAX(planned_end_date) AS planned_end, MAX(assigned_sow_hours) AS sow
           FROM consultant_projects_master WHERE actual_end_date IS NULL GROUP BY project_id, consultant_id),
  h AS (SELECT project_id, consultant_id, ROUND(SUM({HOURS}), 6) AS h FROM consultant_report GROUP BY ALL),
  as_of AS (SELECT MAX(end_quarter_date) AS d FROM time_master WHERE active),
  j AS (SELECT o.*, CAST(COALESCE(h.h, 0) AS DOUBLE) AS hours_logged,
          COALESCE(o.planned_end < (SELECT d FROM as_of), false) AS overdue,
          COALESCE(CAST(COALESCE(h.h, 0) AS DOUBLE) > o.sow, false) AS over_sow
        FROM o LEFT JOIN h USING (project_id, consultant_id))
SELECT project_id, consultant_id, planned_end, sow, hours_logged, overdue, over_sow FROM j WHERE overdue OR over_sow
"""

WEEKLY_TIMESHEET_COMPLETENESS_SQL = f"""
SELECT consultant_id, week_start_date, COUNT(*) AS entries,
  CAST(COALESCE(ROUND(SUM({HOURS}), 6), 0) AS DOUBLE) AS hours,
  COALESCE(ROUND(SUM({HOURS}), 6), 0) < 40 AS under_standard
FROM consultant_report GROUP BY consultant_id, week_start_date
"""

PROJECT_HOURS_BY_PERIOD_SQL = f"""
SELECT project_id, year, quarter, COUNT(*) AS entries,
  CAST(COALESCE(ROUND(SUM({HOURS}), 6), 0) AS DOUBLE) AS hours, COUNT(DISTINCT consultant_id) AS consultants
FROM consultant_report GROUP BY project_id, year, quarter
"""

LOOKUP_RULE_GAPS_SQL = """
WITH e AS (SELECT 'email' AS rule_set, x.user.email AS key, x.id AS record FROM (SELECT unnest(data) AS x FROM time_entry_pages)),
  won AS (SELECT x.id AS id, x.properties.hubspot_owner_id AS owner FROM (SELECT unnest(results) AS x FROM deal_pages)
          WHERE x.properties.dealstage = 'closedwon'),
  c AS (SELECT id, trim(unnest(string_split(properties.deal_collaborators, ';'))) AS key FROM deal_collaborators
        WHERE id IN (SELECT id FROM won)),
  k AS (SELECT * FROM e UNION ALL SELECT 'owner', owner, id FROM won UNION ALL SELECT 'owner', key, id FROM c WHERE key <> '')
SELECT rule_set, key, COUNT(DISTINCT record) AS records,
  (SELECT CASE WHEN COUNT(DISTINCT value) = 1 THEN MIN(value) END FROM lookup_rules r
   WHERE r.rule_set = k.rule_set AND lower(trim(r.key)) = lower(trim(k.key))) AS suggested_id
FROM k WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_rules r WHERE r.rule_set = k.rule_set AND r.key = k.key)
GROUP BY rule_set, key
"""

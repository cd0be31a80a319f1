"""Reference SQL (DuckDB dialect) for the quarterly bonus calculation.

``quarterly_bonuses_cte()`` yields the bonus rows as a common table
expression named ``qb`` so that the analytics over results can be stated on
top of it. ``calculation_date`` is midnight after the last active period ends.
"""

from tierpay.operators.company_sql import MONEY, half_up

HOURS = "CAST(logged_hours AS DECIMAL(26,12))"


def _booking_bonus(bk: str, target: str) -> str:
    return (f"CASE WHEN {bk} >= {target} * 1.5 THEN 750.0 WHEN {bk} >= {target} * 1.25 THEN 625.0 "
            f"WHEN {bk} >= {target} THEN 500.0 WHEN {bk} >= {target} * 0.75 THEN 375.0 "
            f"WHEN {bk} >= {target} * 0.5 THEN 250.0 ELSE 0.0 END")


def quarterly_bonuses_cte(period_targets: bool = False) -> str:
    """``WITH ... qb AS (...)`` producing the 25 result columns (plus ``company_target``)."""
    if period_targets:
        target = "CAST(p.company_booking_target AS DECIMAL(38,6))"
        share = "CAST(p.recurring_target_pct AS DECIMAL(38,12))"
    else:
        target = "CAST(600000 AS DECIMAL(38,6))"
        share = "0.2"
    return f"""
WITH
  p AS (SELECT DISTINCT year, quarter, company_booking_target, recurring_target_pct FROM time_master WHERE active),
  b AS (SELECT year, quarter, SUM({MONEY}) AS bk,
               SUM(CASE WHEN is_recurring_business THEN {MONEY} ELSE 0 END) AS rc
        FROM (SELECT DISTINCT year, quarter, deal_id, deal_amount, is_recurring_business FROM deals_report)
        GROUP BY year, quarter),
  s AS (SELECT year, quarter, AVG(satisfaction_stars) AS sc FROM customer_satisfaction GROUP BY year, quarter),
  cm AS (SELECT p.year, p.quarter, CAST({target} AS DOUBLE) AS company_target,
           CAST(bk AS DOUBLE) AS company_booking_total,
           {half_up("bk * 100", target, 2)} AS company_target_achievement_pct,
           {_booking_bonus("bk", target)} AS company_booking_bonus,
           {half_up("rc * 100", "bk", 2)} AS recurring_business_pct,
           CASE WHEN bk > 0 AND rc >= {share} * bk THEN 250.0 ELSE 0.0 END AS recurring_business_bonus,
           sc, COALESCE(sc > 4.5, false) AS achieved
         FROM p LEFT JOIN b USING (year, quarter) LEFT JOIN s USING (year, quarter)),
  tcv AS (SELECT consultant_id, year, quarter, SUM({MONEY}) AS t FROM deals_report GROUP BY ALL),
  n AS (SELECT project_id, consultant_id, COUNT(*) AS n FROM consultant_projects_master GROUP BY ALL),
  pu AS (SELECT r.consultant_id, r.year, r.quarter, ROUND(SUM({HOURS} * n.n), 6) AS ph,
           ROUND(SUM({HOURS}), 6) AS th
         FROM consultant_report r LEFT JOIN n USING (project_id, consultant_id)
         GROUP BY ALL HAVING COUNT(n.n) > 0),
  tl AS (SELECT consultant_id, year, quarter, COUNT(*) AS c,
           COUNT(*) FILTER (WHERE actual_end_date <= planned_end_date) AS o
         FROM consultant_projects_master WHERE actual_end_date IS NOT NULL GROUP BY ALL),
  ec AS (SELECT consultant_id, consultant_name, plan_type FROM consultant_master WHERE eligible_for_comp AND active),
  run_at AS (SELECT CAST(MAX(end_quarter_date) + INTERVAL 1 DAY AS TIMESTAMP) AS ts FROM time_master WHERE active),
  base AS (
    SELECT ec.consultant_id, ec.consultant_name, ec.plan_type, cm.*,
      COALESCE(tcv.t, 0) AS t, COALESCE(pu.ph, 0) AS ph, COALESCE(pu.th, 0) AS th,
      COALESCE(tl.c, 0) AS c, COALESCE(tl.o, 0) AS o,
      ec.plan_type IN ('Hybrid', 'Delivery') AS hd
    FROM ec CROSS JOIN cm
    LEFT JOIN tcv ON tcv.consultant_id = ec.consultant_id AND tcv.year = cm.year AND tcv.quarter = cm.quarter
    LEFT JOIN pu ON pu.consultant_id = ec.consultant_id AND pu.year = cm.year AND pu.quarter = cm.quarter
    LEFT JOIN tl ON tl.consultant_id = ec.consultant_id AND tl.year = cm.year AND tl.quarter = cm.quarter),
  comp AS (
    SELECT *,
      CASE WHEN plan_type = 'Sales' THEN
        CASE WHEN t >= 1000000 THEN t * 0.02 WHEN t >= 500000 THEN t * 0.015 WHEN t >= 50000 THEN t * 0.01
             ELSE 0 END ELSE 0 END AS comm,
      CASE WHEN plan_type = 'Hybrid' THEN
             CASE WHEN ph > 225 THEN 400.0 WHEN ph >= 175 THEN 300.0 WHEN ph >= 100 THEN 150.0 ELSE 0.0 END
           WHEN plan_type = 'Delivery' THEN
             CASE WHEN ph > 450 THEN 600.0 WHEN ph >= 350 THEN 500.0 WHEN ph >= 200 THEN 250.0 ELSE 0.0 END
           ELSE 0.0 END AS util,
      CASE WHEN (th > 0 AND ph >= 0.8 * th) OR (th < 0 AND ph <= 0.8 * th) THEN
             CASE plan_type WHEN 'Hybrid' THEN 150.0 WHEN 'Delivery' THEN 250.0 ELSE 0.0 END
           ELSE 0.0 END AS eff,
      CASE WHEN plan_type = 'Hybrid' AND c > 0 AND o * 100 >= 40 * c THEN 150.0
           WHEN plan_type = 'Delivery' AND c > 0 AND o * 100 >= 50 * c THEN 250.0 ELSE 0.0 END AS tlb,
      CASE WHEN achieved THEN CASE plan_type WHEN 'Sales' THEN 500.0 WHEN 'Hybrid' THEN 250.0
                                             WHEN 'Delivery' THEN 250.0 END ELSE 0.0 END AS sat,
      CASE plan_type WHEN 'Sales' THEN 500.0 WHEN 'Hybrid' THEN 250.0 WHEN 'Delivery' THEN 250.0 END AS mbo
    FROM base),
  qb AS (
    SELECT consultant_id, consultant_name, plan_type, quarter, year, company_booking_total,
      company_target_achievement_pct, company_booking_bonus, recurring_business_pct, recurring_business_bonus,
      CAST(t AS DOUBLE) AS individual_tcv, CAST(comm AS DOUBLE) AS individual_commission,
      CASE WHEN hd THEN CAST(ph AS DOUBLE) END AS project_hours,
      CASE WHEN hd THEN CAST(th AS DOUBLE) END AS total_quarter_hours,
      CASE WHEN hd THEN {half_up("ph * 100", "th", 2)} END AS project_hours_percentage,
      util AS utilization_bonus, eff AS efficiency_bonus,
      CASE WHEN hd THEN (CASE WHEN c > 0 THEN CAST(o AS DOUBLE) / c * 100.0 ELSE 0.0 END) END
        AS timeline_adherence_percentage,
      tlb AS timeline_bonus, COALESCE(sc, 0.0) AS customer_satisfaction_score,
      sat AS customer_satisfaction_bonus, true AS mbo_completed, mbo AS mbo_bonus,
      company_booking_bonus + recurring_business_bonus + CAST(comm AS DOUBLE) + util + eff + tlb + sat + mbo
        AS total_bonus,
      (SELECT ts FROM run_at) AS calculation_date,
      company_target
    FROM comp)
"""


_RESULT_COLUMNS = """consultant_id, consultant_name, plan_type, quarter, year, company_booking_total,
  company_target_achievement_pct, company_booking_bonus, recurring_business_pct, recurring_business_bonus,
  individual_tcv, individual_commission, project_hours, total_quarter_hours, project_hours_percentage,
  utilization_bonus, efficiency_bonus, timeline_adherence_percentage, timeline_bonus,
  customer_satisfaction_score, customer_satisfaction_bonus, mbo_completed, mbo_bonus, total_bonus,
  calculation_date"""

QUARTERLY_BONUSES_SQL = quarterly_bonuses_cte() + f"SELECT {_RESULT_COLUMNS} FROM qb"

BONUS_WITH_PERIOD_TARGETS_SQL = quarterly_bonuses_cte(period_targets=True) + """
SELECT consultant_id, plan_type, year, quarter, company_target, company_target_achievement_pct,
  company_booking_bonus, recurring_business_bonus, total_bonus FROM qb
"""

RESULT_COLUMNS_SQL = _RESULT_COLUMNS

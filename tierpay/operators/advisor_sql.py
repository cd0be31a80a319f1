"""Reference SQL (DuckDB dialect) for the analytics over bonus results."""

from tierpay.operators.bonus_sql import RESULT_COLUMNS_SQL, quarterly_bonuses_cte

_QB = quarterly_bonuses_cte()
_LATEST = """, lb AS (
  SELECT * FROM (SELECT qb.*, row_number() OVER (PARTITION BY consultant_id ORDER BY year DESC, quarter DESC,
                   plan_type ASC NULLS LAST, consultant_name ASC NULLS LAST) AS rn FROM qb) WHERE rn = 1)
"""

LATEST_BONUS_SQL = _QB + _LATEST + f"SELECT {RESULT_COLUMNS_SQL} FROM lb"

BONUS_BREAKDOWN_SQL = _QB + _LATEST + """
SELECT consultant_id, consultant_name, plan_type, 'Q' || quarter || ' ' || year AS period, total_bonus,
  g AS component_group, c AS component, a AS amount
FROM lb, LATERAL (VALUES
  ('Company Performance', 'Company Booking Bonus', company_booking_bonus),
  ('Company Performance', 'Recurring Business Bonus', recurring_business_bonus),
  ('Individual Performance', 'Individual Commission', individual_commission),
  ('Individual Performance', 'Utilization Bonus', utilization_bonus),
  ('Individual Performance', 'Efficiency Bonus', efficiency_bonus),
  ('Individual Performance', 'Timeline Bonus', timeline_bonus),
  ('Global Performance', 'Customer Satisfaction Bonus', customer_satisfaction_bonus),
  ('Global Performance', 'MBO Bonus', mbo_bonus)) AS v(g, c, a)
"""

IMPROVEMENT_RECOMMENDATIONS_SQL = _QB + _LATEST + """
SELECT consultant_id, plan_type, tip AS recommendation FROM (
  SELECT consultant_id, plan_type,
    CASE WHEN plan_type = 'Sales' AND individual_tcv < 1000000
           THEN 'Enfócate en cerrar deals de mayor valor para alcanzar $1M TCV.'
         WHEN plan_type = 'Hybrid' AND project_hours < 225
           THEN 'Incrementa horas de proyecto para obtener utilization bonus.'
         WHEN plan_type = 'Delivery' AND project_hours < 450
           THEN 'Aumenta las horas de proyecto para maximizar el bonus.' END AS tip
  FROM lb) WHERE tip IS NOT NULL
"""

PLAN_DASHBOARD_SQL = _QB + """
SELECT year, quarter, plan_type, COUNT(*) AS consultant_count, AVG(total_bonus) AS avg_bonus,
  MAX(total_bonus) AS max_bonus, MIN(total_bonus) AS min_bonus,
  AVG(company_target_achievement_pct) AS avg_company_achievement,
  AVG(COALESCE(project_hours_percentage, 0)) AS avg_efficiency
FROM qb GROUP BY year, quarter, plan_type
"""

COMPARE_TO_PLAN_SQL = _QB + """
, peers AS (SELECT year, quarter, plan_type, AVG(total_bonus) AS avg_total_bonus,
              AVG(project_hours) AS avg_project_hours, AVG(individual_tcv) AS avg_individual_tcv,
              COUNT(*) AS total_consultants FROM qb GROUP BY year, quarter, plan_type)
SELECT qb.consultant_id, qb.plan_type, qb.year, qb.quarter, qb.total_bonus, avg_total_bonus, avg_project_hours,
  avg_individual_tcv, total_consultants,
  CASE WHEN avg_total_bonus <> 0 THEN qb.total_bonus / avg_total_bonus * 100 END AS bonus_percentage,
  qb.total_bonus > avg_total_bonus AS is_above_average
FROM qb JOIN peers ON qb.year = peers.year AND qb.quarter = peers.quarter
  AND qb.plan_type IS NOT DISTINCT FROM peers.plan_type
"""

BONUS_HISTORY_TREND_SQL = _QB + """
, per AS (SELECT consultant_id, year, quarter, COUNT(*) AS row_count,
            CASE WHEN COUNT(total_bonus) = COUNT(*) THEN SUM(total_bonus) END AS total_bonus
          FROM qb GROUP BY consultant_id, year, quarter)
SELECT consultant_id, year, quarter, row_count, total_bonus,
  lag(total_bonus) OVER (PARTITION BY consultant_id ORDER BY year, quarter) AS previous_total,
  total_bonus - lag(total_bonus) OVER (PARTITION BY consultant_id ORDER BY year, quarter) AS change
FROM per
"""

def _dsum(c: str) -> str:
    return f"COALESCE(SUM(CAST({c} AS DECIMAL(28,6))), 0)"


PAYOUT_COST_BY_PERIOD_SQL = _QB + f"""
SELECT year, quarter, plan_type, COUNT(*) AS consultants,
  CASE WHEN COUNT(company_booking_bonus) + COUNT(recurring_business_bonus) > 0 THEN
    CAST({_dsum("company_booking_bonus")} + {_dsum("recurring_business_bonus")} AS DOUBLE) END AS company_cost,
  CASE WHEN COUNT(individual_commission) > 0 THEN CAST({_dsum("individual_commission")} AS DOUBLE) END
    AS commission_cost,
  CASE WHEN COUNT(utilization_bonus) + COUNT(efficiency_bonus) + COUNT(timeline_bonus) > 0 THEN
    CAST({_dsum("utilization_bonus")} + {_dsum("efficiency_bonus")} + {_dsum("timeline_bonus")} AS DOUBLE)
  END AS delivery_cost,
  CASE WHEN COUNT(customer_satisfaction_bonus) + COUNT(mbo_bonus) > 0 THEN
    CAST({_dsum("customer_satisfaction_bonus")} + {_dsum("mbo_bonus")} AS DOUBLE) END AS global_cost,
  CAST(SUM(CAST(total_bonus AS DECIMAL(28,6))) AS DOUBLE) AS total_cost,
  COUNT(*) FILTER (WHERE total_bonus IS NULL) AS null_totals
FROM qb GROUP BY year, quarter, plan_type
"""

NEXT_TIER_GAP_SQL = _QB + """
, m AS (SELECT consultant_id, plan_type, year, quarter,
          CASE WHEN plan_type = 'Sales' THEN 'tcv' ELSE 'project_hours' END AS metric,
          CASE WHEN plan_type = 'Sales' THEN individual_tcv ELSE project_hours END AS v
        FROM qb WHERE plan_type IN ('Sales', 'Hybrid', 'Delivery'))
SELECT consultant_id, plan_type, year, quarter, metric, v AS current_value, nt AS next_threshold,
  nt - v AS gap FROM (
  SELECT *, CASE
    WHEN plan_type = 'Sales' THEN CASE WHEN NOT v >= 50000 THEN 50000.0 WHEN NOT v >= 500000 THEN 500000.0
                                       WHEN NOT v >= 1000000 THEN 1000000.0 END
    WHEN plan_type = 'Hybrid' THEN CASE WHEN NOT v >= 100 THEN 100.0 WHEN NOT v >= 175 THEN 175.0
                                        WHEN NOT v > 225 THEN 225.0 END
    ELSE CASE WHEN NOT v >= 200 THEN 200.0 WHEN NOT v >= 350 THEN 350.0 WHEN NOT v > 450 THEN 450.0 END
  END AS nt FROM m)
"""

PAYOUT_REPORT_SQL = _QB + """
SELECT consultant_id, consultant_name, plan_type, year, quarter,
  CAST(ROUND(CAST(company_booking_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS company_bonus,
  CAST(ROUND(CAST(recurring_business_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS recurring_bonus,
  CAST(ROUND(CAST(individual_commission AS DECIMAL(38,6)), 0) AS DOUBLE) AS tcv_commission,
  CAST(ROUND(CAST(project_hours AS DECIMAL(38,6)), 0) AS DOUBLE) AS project_hrs,
  CAST(ROUND(CAST(project_hours_percentage AS DECIMAL(38,6)), 1) AS DOUBLE) AS efficiency_pct,
  CAST(ROUND(CAST(utilization_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS utilization_bonus,
  CAST(ROUND(CAST(efficiency_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS efficiency_bonus,
  CAST(ROUND(CAST(timeline_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS timeline_bonus,
  CAST(ROUND(CAST(customer_satisfaction_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS satisfaction_bonus,
  CAST(ROUND(CAST(mbo_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS mbo_bonus,
  CAST(ROUND(CAST(total_bonus AS DECIMAL(38,6)), 0) AS DOUBLE) AS total_bonus
FROM qb ORDER BY year, quarter, plan_type NULLS FIRST, total_bonus DESC NULLS LAST
"""

BONUS_TIER_DISTRIBUTION_SQL = _QB + """
, long AS (SELECT year, quarter, plan_type, c AS component, a AS amount FROM qb, LATERAL (VALUES
  ('company_booking_bonus', company_booking_bonus), ('recurring_business_bonus', recurring_business_bonus),
  ('utilization_bonus', utilization_bonus), ('efficiency_bonus', efficiency_bonus),
  ('timeline_bonus', timeline_bonus), ('customer_satisfaction_bonus', customer_satisfaction_bonus),
  ('mbo_bonus', mbo_bonus)) AS v(c, a))
SELECT year, quarter, plan_type, component, amount, COUNT(*) AS consultants FROM long
GROUP BY year, quarter, plan_type, component, amount
"""

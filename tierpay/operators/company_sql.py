"""Reference SQL (DuckDB dialect) for the company-level queries.

Each constant states, over the tables registered as views under their own
names, what the query of the same name returns; tests compare the two.
Money is summed as DECIMAL(28,6), and shown ratios are rounded half away
from zero on exact integers, as the DataFrame code does.
"""


def half_up(num: str, den: str, places: int) -> str:
    """SQL text for ``num / den`` rounded half away from zero (decimal inputs, 6 places)."""
    scale = 10 ** places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"(CASE WHEN (({num}) < 0 AND ({den}) > 0) OR (({num}) > 0 AND ({den}) < 0) THEN -1 ELSE 1 END) * "
        f"((2 * CAST(abs({num}) * 1000000 AS HUGEINT) * {scale} + CAST(abs({den}) * 1000000 AS HUGEINT)) "
        f"// (2 * CAST(abs({den}) * 1000000 AS HUGEINT))) / {scale}.0 END)"
    )


MONEY = "CAST(deal_amount AS DECIMAL(28,6))"

_BOOKING = f"""
  b AS (SELECT year, quarter, SUM({MONEY}) AS bk,
               SUM(CASE WHEN is_recurring_business THEN {MONEY} ELSE 0 END) AS rc
        FROM (SELECT DISTINCT year, quarter, deal_id, deal_amount, is_recurring_business FROM deals_report)
        GROUP BY year, quarter),
  s AS (SELECT year, quarter, AVG(satisfaction_stars) AS sc FROM customer_satisfaction GROUP BY year, quarter)"""

COMPANY_METRICS_BY_PERIOD_SQL = f"""
WITH {_BOOKING},
  p AS (SELECT DISTINCT year, quarter FROM time_master)
SELECT p.year, p.quarter,
  CAST(bk AS DOUBLE) AS company_booking_total,
  {half_up("bk * 100", "CAST(600000 AS DECIMAL(38,6))", 2)} AS company_target_achievement_pct,
  CASE WHEN bk >= 900000 THEN 750.0 WHEN bk >= 750000 THEN 625.0 WHEN bk >= 600000 THEN 500.0
       WHEN bk >= 450000 THEN 375.0 WHEN bk >= 300000 THEN 250.0 ELSE 0.0 END AS company_booking_bonus,
  CAST(rc AS DOUBLE) AS recurring_booking,
  {half_up("rc * 100", "bk", 2)} AS recurring_business_pct,
  CASE WHEN bk > 0 AND rc >= 0.2 * bk THEN 250.0 ELSE 0.0 END AS recurring_business_bonus,
  sc AS customer_satisfaction_score,
  COALESCE(sc > 4.5, false) AS satisfaction_achieved
FROM p LEFT JOIN b USING (year, quarter) LEFT JOIN s USING (year, quarter)
"""

BOOKING_RECONCILIATION_SQL = f"""
SELECT year, quarter, COUNT(DISTINCT deal_id) AS unique_deals, COUNT(*) AS total_rows_with_collaborators,
  CAST(SUM(DISTINCT {MONEY}) AS DOUBLE) AS company_booking_total,
  CAST(SUM({MONEY}) AS DOUBLE) AS tcv_total_all_consultants
FROM deals_report GROUP BY year, quarter
"""

COMPANY_BOOKING_SUMMARY_SQL = f"""
WITH u AS (SELECT year, quarter, deal_id, deal_name, deal_amount, is_recurring_business, close_date
           FROM deals_report GROUP BY ALL),
  a AS (SELECT year, quarter, COUNT(*) AS n, SUM({MONEY}) AS bk,
               SUM(CASE WHEN is_recurring_business THEN {MONEY} ELSE 0 END) AS rc
        FROM u GROUP BY year, quarter)
SELECT year, quarter, n AS total_unique_deals, CAST(bk AS DOUBLE) AS company_booking_total,
  CAST(rc AS DOUBLE) AS recurring_booking,
  {half_up("rc * 100", "bk", 2)} AS recurring_percentage,
  600000.0 AS company_target,
  {half_up("bk * 100", "CAST(600000 AS DECIMAL(38,6))", 2)} AS target_achievement_pct,
  CASE WHEN bk >= 900000 THEN 'Level 5: $750 (150%+)' WHEN bk >= 750000 THEN 'Level 4: $625 (125-150%)'
       WHEN bk >= 600000 THEN 'Level 3: $500 (100-125%)' WHEN bk >= 450000 THEN 'Level 2: $375 (75-100%)'
       WHEN bk >= 300000 THEN 'Level 1: $250 (50-75%)' ELSE 'Level 0: $0 (Under 50%)' END AS company_bonus_tier,
  CASE WHEN bk > 0 AND rc >= 0.2 * bk THEN 'Recurring Bonus: $250 (20%+ recurring)'
       ELSE 'No Recurring Bonus (Under 20% recurring)' END AS recurring_bonus_status
FROM a
"""

BOOKING_DEFINITION_DRIFT_SQL = f"""
WITH a AS (SELECT year, quarter, SUM({MONEY}) AS v FROM
             (SELECT DISTINCT year, quarter, deal_id, deal_amount, is_recurring_business FROM deals_report)
           GROUP BY year, quarter),
  b AS (SELECT year, quarter, SUM({MONEY}) AS v FROM
          (SELECT DISTINCT year, quarter, deal_id, deal_name, deal_amount, is_recurring_business, close_date
           FROM deals_report) GROUP BY year, quarter),
  c AS (SELECT year, quarter, SUM(DISTINCT {MONEY}) AS v FROM deals_report GROUP BY year, quarter)
SELECT a.year, a.quarter, CAST(a.v AS DOUBLE) AS booking_bonus_basis, CAST(b.v AS DOUBLE) AS booking_summary_basis,
  CAST(c.v AS DOUBLE) AS booking_distinct_amounts,
  NOT (a.v IS NOT DISTINCT FROM b.v AND b.v IS NOT DISTINCT FROM c.v) AS differs
FROM a JOIN b USING (year, quarter) JOIN c USING (year, quarter)
"""

CHANNEL_BOOKINGS_SQL = f"""
SELECT year, quarter, channel, COUNT(DISTINCT deal_id) AS deals, CAST(SUM({MONEY}) AS DOUBLE) AS booking,
  CAST(COALESCE(SUM(CASE WHEN is_recurring_business THEN {MONEY} END), 0) AS DOUBLE) AS recurring_booking
FROM (SELECT DISTINCT year, quarter, channel, deal_id, deal_amount, is_recurring_business FROM deals_report)
GROUP BY year, quarter, channel
"""

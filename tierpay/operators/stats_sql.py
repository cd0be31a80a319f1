"""Reference SQL (DuckDB dialect) for distributions, rankings and satisfaction trends.

The approximate queries have no exact statement; their tests check the
allowed error against exact counts instead.
"""

MONEY = "CAST(deal_amount AS DECIMAL(28,6))"
_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

PROJECT_SATISFACTION_SQL = """
SELECT project_id, year, quarter, COUNT(*) AS responses, COUNT(satisfaction_stars) AS rated,
  AVG(satisfaction_stars) AS mean_stars, COUNT(*) FILTER (WHERE satisfaction_stars IN (1, 2)) AS low_ratings
FROM customer_satisfaction GROUP BY project_id, year, quarter
"""

CLIENT_SATISFACTION_TREND_SQL = f"""
WITH g AS (SELECT lower({_STRIP.format("client_name")}) AS client_key, year, quarter, COUNT(*) AS responses,
             AVG(satisfaction_stars) AS mean_stars
           FROM customer_satisfaction WHERE lower({_STRIP.format("client_name")}) <> '' GROUP BY ALL)
SELECT *, lag(mean_stars) OVER w AS previous_mean, mean_stars - lag(mean_stars) OVER w AS change
FROM g WINDOW w AS (PARTITION BY client_key ORDER BY year, quarter)
"""

SURVEY_RATING_DISTRIBUTION_SQL = """
SELECT year, quarter, satisfaction_stars, COUNT(*) AS responses,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year, quarter) AS share
FROM customer_satisfaction GROUP BY year, quarter, satisfaction_stars
"""

TOP_CLIENTS_BY_BOOKING_SQL = f"""
WITH u AS (SELECT DISTINCT year, quarter, {_STRIP.format("client_name")} AS client_key, deal_id, deal_amount,
             is_recurring_business FROM deals_report),
  g AS (SELECT year, quarter, client_key, SUM({MONEY}) AS b FROM u WHERE client_key <> '' GROUP BY ALL)
SELECT year, quarter, client_key, CAST(b AS DOUBLE) AS booking, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY b DESC) AS r FROM g WHERE b IS NOT NULL)
WHERE r <= 10
"""

TOP_SELLERS_PER_PERIOD_SQL = f"""
WITH g AS (SELECT year, quarter, consultant_id, SUM({MONEY}) AS t, COUNT(DISTINCT deal_id) AS deals
           FROM deals_report WHERE consultant_id <> 'UNKNOWN' GROUP BY ALL)
SELECT year, quarter, consultant_id, CAST(t AS DOUBLE) AS tcv, deals, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY t DESC) AS r FROM g WHERE t IS NOT NULL)
WHERE r <= 5
"""

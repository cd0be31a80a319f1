"""Reference SQL (DuckDB dialect): the final results the streams converge to, computed in one batch."""

WEEKLY_HOURS_STREAM_SQL = """
WITH e AS (SELECT x.id AS id, x.time AS t, x.start AS s, x.user.email AS email, fetched_at
           FROM (SELECT unnest(data) AS x, fetched_at FROM time_entry_pages)),
  first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at,
              COALESCE(TRY_CAST(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN t END AS BIGINT), -1)) AS rn
            FROM e WHERE id IS NOT NULL) WHERE rn = 1),
  ok AS (SELECT * FROM first WHERE regexp_full_match(t, '[+-]?[0-9]+') AND CAST(t AS BIGINT) >= 0
           AND regexp_full_match(s, '[+-]?[0-9]+')),
  m AS (SELECT COALESCE(r.value, 'UNKNOWN') AS consultant_id,
          CAST(to_timestamp(CAST(s AS BIGINT) / 1000) AT TIME ZONE 'UTC' AS DATE) AS d, CAST(t AS BIGINT) AS t
        FROM ok LEFT JOIN (SELECT key, min(value) AS value FROM lookup_rules WHERE rule_set = 'email' GROUP BY key) r
          ON r.key = ok.email)
SELECT consultant_id, CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start_date, COUNT(*) AS entries,
  SUM(t) / 3600000.0 AS hours FROM m GROUP BY ALL
"""

CLOSED_WEEKS_STREAM_SQL = """
WITH e AS (SELECT x.id AS id, x.time AS t, x.start AS s, x.user.email AS email, fetched_at
           FROM (SELECT unnest(data) AS x, fetched_at FROM time_entry_pages)),
  first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at,
              COALESCE(TRY_CAST(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN t END AS BIGINT), -1)) AS rn
            FROM e WHERE id IS NOT NULL) WHERE rn = 1),
  ok AS (SELECT *, CAST(to_timestamp(CAST(s AS BIGINT) / 1000) AT TIME ZONE 'UTC' AS DATE) AS d FROM first
         WHERE regexp_full_match(t, '[+-]?[0-9]+') AND CAST(t AS BIGINT) >= 0 AND regexp_full_match(s, '[+-]?[0-9]+')),
  w AS (SELECT COALESCE(r.value, 'UNKNOWN') AS consultant_id, CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start_date,
          CAST(t AS BIGINT) AS t, fetched_at
        FROM ok LEFT JOIN (SELECT key, min(value) AS value FROM lookup_rules WHERE rule_set = 'email' GROUP BY key) r ON r.key = ok.email)
SELECT consultant_id, week_start_date, fetched_at >= (week_start_date + INTERVAL 14 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS late,
  COUNT(*) AS entries, SUM(t) / 3600000.0 AS hours
FROM w WHERE (week_start_date + INTERVAL 14 DAY)::TIMESTAMP AT TIME ZONE 'UTC' <= (SELECT max(fetched_at) FROM time_entry_pages)
GROUP BY ALL
"""

BOOKINGS_STREAM_SQL = """
WITH r AS (SELECT x.id AS id, x.properties AS p, fetched_at FROM (SELECT unnest(results) AS x, fetched_at FROM deal_pages)),
  latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM r
             WHERE id IS NOT NULL) WHERE rn = 1),
  ok AS (SELECT *, TRY_CAST(p.closedate AS TIMESTAMPTZ) AS ts FROM latest WHERE p.dealstage = 'closedwon'
           AND regexp_full_match(p.closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T.*(Z|[+-][0-9]{2}:?[0-9]{2})')
           AND (p.amount IS NULL OR p.amount = '' OR regexp_full_match(p.amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))
SELECT year(ts AT TIME ZONE 'UTC') AS year, quarter(ts AT TIME ZONE 'UTC') AS quarter, COUNT(*) AS deals,
  CAST(SUM(COALESCE(CAST(NULLIF(p.amount, '') AS DECIMAL(30,6)), 0)) AS DOUBLE) AS booking
FROM ok GROUP BY ALL
"""

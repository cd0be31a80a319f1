"""Reference SQL (DuckDB dialect) for the landed-payload audits and the stored bonus runs."""

from tierpay.operators.bonus_sql import RESULT_COLUMNS_SQL, quarterly_bonuses_cte

_INT = "'[+-]?[0-9]+'"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)'"
_SINCE = "(SELECT CAST(MAX(end_quarter_date) + INTERVAL 1 DAY AS TIMESTAMPTZ) FROM time_master WHERE active)"

RUN_BONUS_PERIOD_SQL = quarterly_bonuses_cte() + f"""
SELECT {RESULT_COLUMNS_SQL} FROM qb
WHERE (year, quarter) = (SELECT (year, quarter) FROM time_master WHERE active ORDER BY year DESC, quarter DESC LIMIT 1)
"""

REBUILD_BONUS_HISTORY_SQL = quarterly_bonuses_cte() + f"SELECT {RESULT_COLUMNS_SQL} FROM qb"

LATE_TIME_ENTRIES_SQL = f"""
WITH e AS (SELECT x.id AS entry_id, x.user.email AS email, fetched_at,
             CASE WHEN regexp_full_match(x.start, {_INT}) THEN TRY_CAST(x.start AS BIGINT) END AS s
           FROM (SELECT unnest(data) AS x, fetched_at FROM time_entry_pages)),
  f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at, s IS NULL, s) AS rn
                       FROM e) WHERE rn = 1 AND s IS NOT NULL)
SELECT entry_id, email, make_timestamp(s * 1000) AS start_time, CAST(fetched_at AS TIMESTAMP) AS first_fetched_at,
  CAST(floor((epoch_us(fetched_at) - s * 1000) / 86400000000) AS BIGINT) AS lag_days
FROM f WHERE epoch_us(fetched_at) - s * 1000 > 7 * 86400000000
"""

PERIODS_TO_RECOMPUTE_SQL = f"""
WITH t AS (SELECT make_timestamp(TRY_CAST(x.start AS BIGINT) * 1000) AS ts, 'time_entry' AS source
           FROM (SELECT unnest(data) AS x, fetched_at FROM time_entry_pages WHERE fetched_at > {_SINCE})
           WHERE regexp_full_match(x.start, {_INT})),
  d AS (SELECT CAST(CAST(x.properties.closedate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, 'deal'
        FROM (SELECT unnest(results) AS x FROM deal_pages WHERE fetched_at > {_SINCE})
        WHERE x.properties.dealstage = 'closedwon' AND regexp_full_match(x.properties.closedate, {_ISO})),
  s AS (SELECT CAST(CAST(x.lastSubmittedTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, 'survey'
        FROM (SELECT unnest(responses) AS x FROM survey_responses WHERE fetched_at > {_SINCE})
        WHERE regexp_full_match(x.lastSubmittedTime, {_ISO}))
SELECT year(ts) AS year, quarter(ts) AS quarter, source, COUNT(*) AS records
FROM (SELECT * FROM t UNION ALL SELECT * FROM d UNION ALL SELECT * FROM s) GROUP BY ALL
"""

OVERLAPPING_TIME_ENTRIES_SQL = f"""
WITH e AS (SELECT x.id AS id, x.user.email AS email, fetched_at,
             CASE WHEN regexp_full_match(x.start, {_INT}) THEN TRY_CAST(x.start AS BIGINT) END AS s,
             CASE WHEN regexp_full_match(x.time, {_INT}) THEN TRY_CAST(x.time AS BIGINT) END AS t
           FROM (SELECT unnest(data) AS x, fetched_at FROM time_entry_pages)),
  k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, t DESC NULLS LAST) AS rn
                       FROM e) WHERE rn = 1 AND email IS NOT NULL AND s IS NOT NULL AND t > 0)
SELECT a.email, a.id AS entry_a, b.id AS entry_b, least(a.s + a.t, b.s + b.t) - greatest(a.s, b.s) AS overlap_ms
FROM k a JOIN k b ON a.email = b.email AND a.id < b.id AND a.s < b.s + b.t AND b.s < a.s + a.t
"""

_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

_SURVEY_VALUES = """
  qs AS (SELECT form_id, pos - 1 AS position, item.questionItem.question.questionId AS qid, lower(item.title) AS title
         FROM (SELECT form_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM survey_forms)
         WHERE item.questionItem IS NOT NULL),
  pick AS (SELECT f.form_id,
             (SELECT arg_min(qid, position) FROM qs WHERE qs.form_id = f.form_id
                AND contains(title, lower('Nombre del Proyecto'))) AS q_project,
             (SELECT arg_min(qid, position) FROM qs WHERE qs.form_id = f.form_id
                AND contains(title, lower('Cliente'))) AS q_client,
             (SELECT arg_min(qid, position) FROM qs WHERE qs.form_id = f.form_id
                AND contains(title, lower('Calificación General'))) AS q_stars
           FROM survey_forms f),
  resp AS (SELECT form_id, fetched_at, r.responseId AS response_id, r.lastSubmittedTime AS submitted,
             r.answers AS answers FROM (SELECT form_id, fetched_at, unnest(responses) AS r FROM survey_responses)),
  vals AS (SELECT resp.*,
             (answers[q_project] IS NOT NULL)::INT + (answers[q_client] IS NOT NULL)::INT
               + (answers[q_stars] IS NOT NULL)::INT AS n_found,
             COALESCE(answers[q_project].textAnswers.answers[1].value, answers[q_project].scaleAnswer.answer,
                      answers[q_project].choiceAnswers.answers[1].value, '') AS project_name,
             COALESCE(answers[q_client].textAnswers.answers[1].value, answers[q_client].scaleAnswer.answer,
                      answers[q_client].choiceAnswers.answers[1].value, '') AS client_name,
             COALESCE(answers[q_stars].textAnswers.answers[1].value, answers[q_stars].scaleAnswer.answer,
                      answers[q_stars].choiceAnswers.answers[1].value, '0') AS stars_text
           FROM resp LEFT JOIN pick USING (form_id))"""

INGESTION_REJECTS_SQL = f"""
WITH {_SURVEY_VALUES},
  deals AS (SELECT x.id AS id, x.properties AS p FROM (SELECT unnest(results) AS x FROM deal_pages)
            WHERE x.properties.dealstage = 'closedwon'),
  entries AS (SELECT x.id AS id, x.time AS t, x.start AS s FROM (SELECT unnest(data) AS x FROM time_entry_pages))
SELECT DISTINCT * FROM (
  SELECT 'deal' AS source, id AS record_id, 'bad_amount' AS reason FROM deals
  WHERE NOT (p.amount IS NULL OR p.amount = '' OR COALESCE(regexp_full_match(p.amount, {_NUM}), false))
  UNION ALL SELECT 'deal', id, 'bad_close_time' FROM deals
  WHERE NOT COALESCE(regexp_full_match(p.closedate, {_ISO}), false)
  UNION ALL SELECT 'time_entry', id, 'bad_time' FROM entries WHERE NOT COALESCE(regexp_full_match(t, {_INT}), false)
  UNION ALL SELECT 'time_entry', id, 'running_timer' FROM entries
  WHERE COALESCE(regexp_full_match(t, {_INT}), false) AND TRY_CAST(t AS BIGINT) < 0
  UNION ALL SELECT 'time_entry', id, 'bad_start' FROM entries WHERE NOT COALESCE(regexp_full_match(s, {_INT}), false)
  UNION ALL SELECT 'survey', response_id, 'bad_rating' FROM vals
  WHERE NOT COALESCE(regexp_full_match(trim(stars_text), {_INT}), false)
  UNION ALL SELECT 'survey', response_id, 'bad_submit_time' FROM vals
  WHERE NOT COALESCE(regexp_full_match(submitted, {_ISO}), false))
"""

SYNC_SURVEYS_SQL = f"""
WITH {_SURVEY_VALUES},
  latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id
               ORDER BY fetched_at DESC, submitted DESC NULLS LAST, n_found DESC,
                        cardinality(answers) DESC NULLS LAST) AS rn
               FROM vals) WHERE rn = 1),
  ok AS (SELECT *, CAST(submitted AS TIMESTAMPTZ) AS ts FROM latest
         WHERE COALESCE(regexp_full_match(trim(stars_text), {_INT}), false)
           AND COALESCE(regexp_full_match(submitted, {_ISO}), false)),
  kw AS (SELECT lower(key) AS k, position, value FROM lookup_rules WHERE rule_set = 'survey_project'),
  proj AS (SELECT ok.response_id, arg_min(kw.value, (kw.position, kw.value)) AS project_id
           FROM ok JOIN kw ON contains(lower(ok.project_name), kw.k) GROUP BY ok.response_id)
SELECT 'SAT_' || ok.response_id AS satisfaction_id, COALESCE(proj.project_id, 'PROJ_UNKNOWN') AS project_id,
  client_name, project_name, CAST(trim(stars_text) AS BIGINT) AS satisfaction_stars,
  CAST(ts AT TIME ZONE 'UTC' AS DATE) AS survey_date, quarter(ts AT TIME ZONE 'UTC') AS quarter,
  year(ts AT TIME ZONE 'UTC') AS year
FROM ok LEFT JOIN proj USING (response_id)
"""

"""Reference SQL (DuckDB dialect) for the flattened landed payloads."""

DEAL_RECORDS_SQL = """
SELECT r.id AS deal_id, r.properties.dealname AS dealname, r.properties.amount AS amount,
  r.properties.closedate AS closedate, r.properties.dealstage AS dealstage,
  r.properties.hubspot_owner_id AS hubspot_owner_id, r.properties.hs_analytics_source AS hs_analytics_source,
  r.properties.deal_currency_code AS deal_currency_code, fetched_at
FROM (SELECT unnest(results) AS r, fetched_at FROM deal_pages)
"""

TIME_ENTRY_RECORDS_SQL = """
SELECT e.id AS entry_id, e.time AS time_ms, e.start AS start_ms, e.user.email AS email, e.task.name AS task_name,
  fetched_at
FROM (SELECT unnest(data) AS e, fetched_at FROM time_entry_pages)
"""

SURVEY_QUESTION_MAP_SQL = """
SELECT form_id, CAST(pos - 1 AS INTEGER) AS position, item.questionItem.question.questionId AS question_id,
  item.title AS title
FROM (SELECT form_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM survey_forms)
WHERE item.questionItem IS NOT NULL
"""

SURVEY_ANSWER_RECORDS_SQL = """
WITH r AS (SELECT form_id, fetched_at, unnest(responses) AS r FROM survey_responses),
  a AS (SELECT form_id, fetched_at, r.responseId AS response_id, r.lastSubmittedTime AS submitted,
          unnest(map_entries(r.answers)) AS kv FROM r)
SELECT form_id, fetched_at, response_id, submitted, kv.key AS question_id,
  CASE WHEN kv.value.textAnswers IS NOT NULL THEN 'text' WHEN kv.value.scaleAnswer IS NOT NULL THEN 'scale'
       WHEN kv.value.choiceAnswers IS NOT NULL THEN 'choice' END AS answer_kind,
  CASE WHEN kv.value.textAnswers IS NOT NULL THEN kv.value.textAnswers.answers[1].value
       WHEN kv.value.scaleAnswer IS NOT NULL THEN kv.value.scaleAnswer.answer
       WHEN kv.value.choiceAnswers IS NOT NULL THEN kv.value.choiceAnswers.answers[1].value END AS answer_value
FROM a
"""

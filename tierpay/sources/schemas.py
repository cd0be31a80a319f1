"""Explicit schemas of the typed warehouse tables and the landed JSON payloads.

Column order is part of each table's contract: loads and inserts are by
position, so every reader re-selects columns in this order.
"""

from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
_DT, _TS = T.DateType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONSULTANT_MASTER = _struct(
    ("consultant_id", _S), ("consultant_name", _S), ("plan_type", _S),
    ("eligible_for_comp", _B), ("active", _B),
)

DEALS_REPORT = _struct(
    ("deal_id", _S), ("consultant_id", _S), ("quarter", _L), ("year", _L),
    ("deal_name", _S), ("deal_amount", _D), ("close_date", _DT),
    ("participation_type", _S), ("is_recurring_business", _B),
    ("client_name", _S), ("channel", _S), ("deal_type", _S),
)

CONSULTANT_PROJECTS_MASTER = _struct(
    ("project_id", _S), ("consultant_id", _S), ("project_name", _S), ("client_name", _S),
    ("assigned_sow_hours", _D), ("planned_start_date", _DT), ("planned_end_date", _DT),
    ("actual_start_date", _DT), ("actual_end_date", _DT), ("project_status", _S),
    ("deal_id", _S), ("quarter", _L), ("year", _L),
)

CONSULTANT_REPORT = _struct(
    ("report_id", _S), ("consultant_id", _S), ("project_id", _S),
    ("week_start_date", _DT), ("week_end_date", _DT), ("logged_hours", _D),
    ("quarter", _L), ("year", _L), ("week_number", _L),
)

TIME_MASTER = _struct(
    ("time_id", _S), ("quarter", _L), ("year", _L), ("start_quarter_date", _DT),
    ("end_quarter_date", _DT), ("company_booking_target", _D),
    ("recurring_target_pct", _D), ("active", _B),
)

CUSTOMER_SATISFACTION = _struct(
    ("satisfaction_id", _S), ("project_id", _S), ("client_name", _S), ("project_name", _S),
    ("satisfaction_stars", _L), ("survey_date", _DT), ("quarter", _L), ("year", _L),
)

QUARTERLY_BONUS_RESULTS = _struct(
    ("consultant_id", _S), ("consultant_name", _S), ("plan_type", _S),
    ("quarter", _L), ("year", _L),
    ("company_booking_total", _D), ("company_target_achievement_pct", _D),
    ("company_booking_bonus", _D), ("recurring_business_pct", _D),
    ("recurring_business_bonus", _D), ("individual_tcv", _D),
    ("individual_commission", _D), ("project_hours", _D), ("total_quarter_hours", _D),
    ("project_hours_percentage", _D), ("utilization_bonus", _D), ("efficiency_bonus", _D),
    ("timeline_adherence_percentage", _D), ("timeline_bonus", _D),
    ("customer_satisfaction_score", _D), ("customer_satisfaction_bonus", _D),
    ("mbo_completed", _B), ("mbo_bonus", _D), ("total_bonus", _D),
    ("calculation_date", _TS),
)

#: Terms of each consultant by date: both ends inclusive, a NULL ``valid_to`` is still in force.
CONSULTANT_HISTORY = _struct(
    ("consultant_id", _S), ("plan_type", _S), ("eligible_for_comp", _B), ("active", _B),
    ("valid_from", _DT), ("valid_to", _DT),
)

# Landed payloads: one row per fetched JSON document.
DEAL_PROPERTIES = _struct(
    ("dealname", _S), ("amount", _S), ("closedate", _S), ("dealstage", _S),
    ("hubspot_owner_id", _S), ("hs_analytics_source", _S), ("deal_currency_code", _S),
)
DEAL_PAGES = _struct(
    ("results", T.ArrayType(_struct(("id", _S), ("properties", DEAL_PROPERTIES)))),
    ("paging", _struct(("next", _struct(("after", _S))))),
    ("fetched_at", _TS),
)
DEAL_COLLABORATORS = _struct(
    ("id", _S),
    ("properties", _struct(("hubspot_owner_id", _S), ("deal_collaborators", _S))),
)
TIME_ENTRY = _struct(
    ("id", _S), ("time", _S), ("start", _S),
    ("user", _struct(("email", _S))), ("task", _struct(("name", _S))),
)
TIME_ENTRY_PAGES = _struct(("data", T.ArrayType(TIME_ENTRY)), ("fetched_at", _TS))

SURVEY_FORMS = _struct(
    ("form_id", _S),
    ("items", T.ArrayType(_struct(
        ("title", _S),
        ("questionItem", _struct(("question", _struct(("questionId", _S))))),
    ))),
)
_VALUES = T.ArrayType(_struct(("value", _S)))
SURVEY_ANSWER = _struct(
    ("textAnswers", _struct(("answers", _VALUES))),
    ("scaleAnswer", _struct(("answer", _S))),
    ("choiceAnswers", _struct(("answers", _VALUES))),
)
SURVEY_RESPONSES = _struct(
    ("form_id", _S),
    ("responses", T.ArrayType(_struct(
        ("responseId", _S), ("lastSubmittedTime", _S),
        ("answers", T.MapType(_S, SURVEY_ANSWER)),
    ))),
    ("fetched_at", _TS),
)
LOOKUP_RULES = _struct(("rule_set", _S), ("position", _L), ("key", _S), ("value", _S))

REJECTS = _struct(("source", _S), ("record_id", _S), ("reason", _S))

TYPED_TABLES = {
    "consultant_master": CONSULTANT_MASTER,
    "deals_report": DEALS_REPORT,
    "consultant_projects_master": CONSULTANT_PROJECTS_MASTER,
    "consultant_report": CONSULTANT_REPORT,
    "time_master": TIME_MASTER,
    "customer_satisfaction": CUSTOMER_SATISFACTION,
    "quarterly_bonus_results": QUARTERLY_BONUS_RESULTS,
}

BONUS_RUN_LOG = QUARTERLY_BONUS_RESULTS  # the same columns, every run appended

PAYLOADS = {
    "deal_pages": DEAL_PAGES,
    "deal_collaborators": DEAL_COLLABORATORS,
    "time_entry_pages": TIME_ENTRY_PAGES,
    "survey_forms": SURVEY_FORMS,
    "survey_responses": SURVEY_RESPONSES,
    "lookup_rules": LOOKUP_RULES,
}

ALL_SCHEMAS = {**TYPED_TABLES, **PAYLOADS, "ingestion_rejects": REJECTS, "bonus_run_log": BONUS_RUN_LOG,
               "consultant_history": CONSULTANT_HISTORY}

# Tables partitioned by period when this library writes them.
PERIOD_PARTITIONED = {
    "deals_report", "consultant_projects_master", "consultant_report",
    "customer_satisfaction", "quarterly_bonus_results",
}

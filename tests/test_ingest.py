"""Normalisation of landed payloads: syncs, rejects, lookups and calendar columns.

Every payload here is made up for the test: ids, e-mails, names and owners are invented.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tierpay.plans import ingest
from tierpay.sources.schemas import ALL_SCHEMAS
from tierpay.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def props(name, amount, close, stage="closedwon", owner="o1", source="DIRECT_TRAFFIC"):
    return (name, amount, close, stage, owner, source, "EUR")


RULES = [
    ("owner", None, "o1", "CONS1"), ("owner", None, "o2", "CONS2"), ("owner", None, "o3", "CONS3"),
    ("email", None, "ana@example.org", "CONS1"),
    ("channel", 1, "DIRECT_TRAFFIC", "Direct"),
    ("task_project", 1, "ABC-1", "PROJ_ABC1"), ("task_project", 2, "XYZ", "PROJ_XYZ"),
    ("task_project", 3, "abc", "PROJ_ABC"),
    ("survey_project", 1, "Fraud Scoring", "PROJ_F"), ("survey_project", 2, "Scoring", "PROJ_S"),
]


def ms(d):
    return str(int(d.timestamp() * 1000))


def entry(i, t, start, email, task):
    return {"id": i, "time": t, "start": start, "user": {"email": email}, "task": {"name": task}}


def text(v):
    return {"textAnswers": {"answers": [{"value": v}]}, "scaleAnswer": None, "choiceAnswers": None}


def scale(v):
    return {"textAnswers": None, "scaleAnswer": {"answer": v}, "choiceAnswers": None}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    page1 = ([
        ("A", props("Annual Renewal", "", "2025-05-10T10:00:00.000Z")),
        ("B", props("Open deal", "500", None, stage="appointmentscheduled")),
        ("C", props("Bound", "100.50", "2025-04-01T02:00:00+02:00")),
        ("D", props("Unmapped", "300", "2025-05-01T00:00:00Z", owner="o9", source="ELSEWHERE")),
        ("E", props("Bad", "N/A", "2025-05-02T00:00:00Z")),
        ("F", props("Moved", "700", "2025-05-03T00:00:00Z")),
        ("G", props("Bad date", "10", "03/05/2025")),
    ], None, dt.datetime(2025, 6, 1, 1, 0))
    page2 = ([("F", props("Moved", "700", "2025-05-03T00:00:00Z", stage="closedlost"))], None,
             dt.datetime(2025, 6, 1, 2, 0))
    pages = [([{"id": i, "properties": dict(zip(
        ["dealname", "amount", "closedate", "dealstage", "hubspot_owner_id", "hs_analytics_source",
         "deal_currency_code"], p))} for i, p in recs], paging, at) for recs, paging, at in (page1, page2)]
    collaborators = [("A", ("o1", "  o2; o2 ;o1;;o9")), ("D", ("o9", "o3")), ("D", ("o9", "o2 ; o3"))]
    sunday = dt.datetime(2025, 4, 6, 23, 30, tzinfo=UTC)
    time_pages = [([
        entry("1", "3600000", ms(sunday), "ana@example.org", "[XYZ] then [ABC-1] review"),
        entry("2", "-5", ms(sunday), "ana@example.org", "x"),
        entry("3", "60000", "NaN", "ana@example.org", "x"),
        entry("4", "", ms(sunday), "Ana@example.org", None),
        entry("5", "7200000", ms(dt.datetime(2024, 12, 30, 9, 0, tzinfo=UTC)), "bob@example.org", "abc only"),
    ], dt.datetime(2025, 4, 7, 6, 0))]
    forms = [("F1", [{"title": "Datos", "questionItem": None},
                     {"title": "Nombre del Proyecto", "questionItem": {"question": {"questionId": "q1"}}},
                     {"title": "Contacto del cliente", "questionItem": {"question": {"questionId": "q2"}}},
                     {"title": "Cliente", "questionItem": {"question": {"questionId": "q3"}}},
                     {"title": "Calificación General", "questionItem": {"question": {"questionId": "q4"}}}])]
    responses = [("F1", [
        {"responseId": "r1", "lastSubmittedTime": "2025-05-01T10:00:00Z",
         "answers": {"q1": text("The FRAUD scoring tool"), "q2": text("Eva"), "q4": scale("5 ")}},
        {"responseId": "r2", "lastSubmittedTime": "2025-05-02T10:00:00Z", "answers": {"q4": text("4.5")}},
        {"responseId": "r3", "lastSubmittedTime": "01/05/2025", "answers": {"q4": scale("good")}},
        {"responseId": "r4", "lastSubmittedTime": "2025-05-03T10:00:00Z", "answers": {}},
    ], dt.datetime(2025, 6, 1, 0, 0))]
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = {"deal_pages": pages, "deal_collaborators": collaborators, "lookup_rules": RULES,
            "time_entry_pages": time_pages, "survey_forms": forms, "survey_responses": responses}
    for name, data in rows.items():
        spark.createDataFrame(data, ALL_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_time_entries_calendar_lookup_and_rejects(spark, landed):
    pages = read_table(spark, landed, "time_entry_pages")
    rules = read_table(spark, landed, "lookup_rules")
    entries = ingest.time_entries_in_window(pages, 0, 10 ** 14)
    rows, rejects = ingest.normalize_time_entries(entries, rules)
    by_id = {r["report_id"]: r for r in rows.collect()}
    assert set(by_id) == {"CLK_1", "CLK_4", "CLK_5"} - {"CLK_4"}
    one = by_id["CLK_1"]
    assert (one["consultant_id"], one["project_id"], one["logged_hours"]) == ("CONS1", "PROJ_ABC1", 1.0)
    assert (str(one["week_start_date"]), str(one["week_end_date"]), one["quarter"], one["year"]) \
        == ("2025-03-31", "2025-04-04", 2, 2025)
    five = by_id["CLK_5"]
    assert (five["consultant_id"], five["project_id"], five["week_number"], five["year"]) \
        == ("UNKNOWN", "PROJ_ABC", 1, 2024)
    assert {(r["record_id"], r["reason"]) for r in rejects.collect()} == {
        ("2", "running_timer"), ("3", "bad_start"), ("4", "bad_time")}


def test_all_rejects_without_window(spark, landed):
    from tierpay.plans import queries
    got = {(r["source"], r["record_id"], r["reason"]) for r in queries.ingestion_rejects(spark, landed).collect()}
    assert got == {("deal", "E", "bad_amount"), ("deal", "G", "bad_close_time"),
                   ("time_entry", "2", "running_timer"), ("time_entry", "3", "bad_start"),
                   ("time_entry", "4", "bad_time"), ("survey", "r2", "bad_rating"), ("survey", "r3", "bad_rating"),
                   ("survey", "r3", "bad_submit_time")}


def test_flattened_records(spark, landed):
    from tierpay.plans import queries
    assert queries.deal_records(spark, landed).count() == 8
    assert queries.time_entry_records(spark, landed).count() == 5
    qmap = [(r["position"], r["question_id"]) for r in queries.survey_question_map(spark, landed).collect()]
    assert sorted(qmap) == [(1, "q1"), (2, "q2"), (3, "q3"), (4, "q4")]
    answers = {(r["response_id"], r["question_id"]): (r["answer_kind"], r["answer_value"])
               for r in queries.survey_answer_records(spark, landed).collect()}
    assert answers[("r1", "q4")] == ("scale", "5 ") and answers[("r2", "q4")] == ("text", "4.5")
    assert len(answers) == 5

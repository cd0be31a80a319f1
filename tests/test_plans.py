"""Physical-plan properties that matter at scale: pushdown, pruning, no Python in batch plans."""

from __future__ import annotations

import pytest

from tierpay.operators.bonus import quarterly_bonuses
from tierpay.operators.company import period_literal_frame
from tierpay.plans import queries
from tierpay.sources.tables import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_QUERIES = ["quarterly_bonuses", "company_metrics_by_period", "project_utilization", "tcv_detail",
                 "sow_status", "duplicate_time_entries", "ingestion_rejects", "overlapping_time_entries",
                 "time_entry_records", "distinct_deals_approx", "hours_quantiles_approx"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_single_period_run_pushes_the_period_to_fact_scans(spark, sf0001):
    t = tables(spark, sf0001)
    df = quarterly_bonuses(t.consultant_master, t.deals_report, t.consultant_report, t.consultant_projects_master,
                           t.customer_satisfaction, period_literal_frame(spark, [(2025, 2)]),
                           period_list=[(2025, 2)], as_of="2025-07-01T00:00:00Z")
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    for table in ("deals_report", "consultant_report", "customer_satisfaction"):
        lines = [s for s in scans if f"/{table}.parquet" in s]
        assert lines and all("EqualTo(year,2025)" in s and "EqualTo(quarter,2)" in s for s in lines), table
    hours = [s for s in scans if "/consultant_report.parquet" in s][0]
    assert "report_id" not in hours.split("ReadSchema")[1] and "week_start_date" not in hours.split("ReadSchema")[1]


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(queries.top_sellers_per_period(spark, sf0001))
    assert "WindowGroupLimit" in text or "AdaptiveSparkPlan" in text
    df = queries.top_sellers_per_period(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "Partial" in final


@pytest.mark.parametrize("name", ["quarterly_bonuses", "executive_summary", "inactive_eligible_consultants",
                                  "bonus_with_period_targets", "missing_timesheet_weeks"])
def test_no_cross_or_nested_loop_joins(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

"""Run differences and plan changes, with values worked out by hand or by rerunning the bonus."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.seed import seed_rows, write_tables
from tierpay.operators.payouts import COMPONENTS, bonus_run_diff, terms_in_force
from tierpay.plans import queries
from tierpay.sources.schemas import ALL_SCHEMAS

RUNS = [dt.datetime(2025, 4, d) for d in (1, 2, 3)]


def run_row(consultant, run, **amounts):
    """A made-up stored result row: zero in every component but those given."""
    values = dict.fromkeys(COMPONENTS, 0.0) | amounts | {
        "consultant_id": consultant, "year": 2025, "quarter": 1, "calculation_date": RUNS[run]}
    return tuple(values.get(f) for f in ALL_SCHEMAS["bonus_run_log"].fieldNames())


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        run_row("A", 0, mbo_bonus=999.0),
        run_row("A", 1, mbo_bonus=250.0, total_bonus=250.0), run_row("A", 2, mbo_bonus=500.0, total_bonus=500.0),
        run_row("B", 1, timeline_bonus=100.0), run_row("B", 1, timeline_bonus=50.0), run_row("B", 2, timeline_bonus=150.004),
        run_row("C", 1, total_bonus=None), run_row("C", 2, total_bonus=None, mbo_bonus=None), run_row("D", 2, total_bonus=7.0),
    ], ALL_SCHEMAS["bonus_run_log"])


def test_changed_components(log):
    got = {(r.consultant_id, r.component): (r.old_amount, r.new_amount, r.change, r.presence) for r in bonus_run_diff(log).collect()}
    added = {("D", c): (None, 7.0 if c == "total_bonus" else 0.0, None, "added") for c in COMPONENTS}
    assert got == added | {("A", "mbo_bonus"): (250.0, 500.0, 250.0, "both"), ("A", "total_bonus"): (250.0, 500.0, 250.0, "both"),
                           ("C", "mbo_bonus"): (0.0, None, None, "both")}


def test_named_runs_and_swapped_runs(log):
    one = {(r.consultant_id, r.component): r for r in bonus_run_diff(log, RUNS[0], RUNS[1]).collect()}
    two = {(r.consultant_id, r.component): r for r in bonus_run_diff(log, RUNS[1], RUNS[0]).collect()}
    assert one["A", "mbo_bonus"].change == -749.0 == -two["A", "mbo_bonus"].change
    assert (one["B", "mbo_bonus"].presence, two["B", "mbo_bonus"].presence) == ("added", "removed")
    assert bonus_run_diff(log, RUNS[0], dt.datetime(2030, 1, 1)).count() == 0


def test_plan_change_equals_a_bonus_run_with_the_new_plan(spark, odd, tmp_path):
    impact = queries.plan_change_impact(spark, odd).cache()
    now = queries.quarterly_bonuses(spark, odd)
    expected = now.select(F.explode(F.array(*map(F.lit, ["Sales", "Hybrid", "Delivery"]))).alias("p"), "plan_type") \
        .where(~F.col("p").eqNullSafe(F.col("plan_type"))).count()
    assert impact.count() == expected
    by_plan = {(r.consultant_id, r.year, r.quarter, r.plan_type): r.total_bonus for r in now.collect()}
    for r in impact.where("new_total IS NULL OR new_plan_type = 'Sales'").collect():
        assert r.new_total is not None and (r.current_total is None or r.change == r.new_total - r.current_total)
        known = by_plan.get((r.consultant_id, r.year, r.quarter, "Sales"))
        assert known is None or known == r.new_total


def test_terms_in_force_on_a_date(spark):
    d = dt.date
    history = [("open", "Sales", True, True, d(2024, 1, 1), None), ("open", "Hybrid", True, True, d(2025, 2, 1), None),
               ("overlap", "Sales", True, True, d(2024, 1, 1), d(2025, 6, 30)), ("overlap", "Hybrid", False, None, d(2025, 3, 31), d(2025, 3, 31)),
               ("gap", "Sales", True, True, d(2024, 1, 1), d(2025, 3, 30)), ("gap", "Sales", True, True, d(2025, 4, 1), None),
               ("later", None, True, True, d(2025, 6, 30), None)]
    frame = spark.createDataFrame(history + history[:1], ALL_SCHEMAS["consultant_history"])
    got = {(r.consultant_id, r.quarter): (r.plan_type, r.eligible_for_comp, r.active)
           for r in terms_in_force(frame, {(2025, 1): d(2025, 3, 31), (2025, 2): d(2025, 6, 30)}).collect()}
    assert got == {("open", 1): ("Hybrid", True, True), ("open", 2): ("Hybrid", True, True), ("overlap", 1): ("Hybrid", False, None),
                   ("overlap", 2): ("Sales", True, True), ("gap", 2): ("Sales", True, True), ("later", 2): (None, True, True)}
    assert terms_in_force(frame, {}).count() == 0


def test_adjustments_pay_by_the_terms_of_the_time(spark, tmp_path):
    """CONS001 moved from Hybrid to Sales after the period; the stored run, made up for the test, paid by today's plans."""
    rows = seed_rows()
    now = {r.consultant_id: r.total_bonus for r in queries.quarterly_bonuses(spark, write_tables(spark, str(tmp_path / "now"), rows)).collect()}
    as_hybrid = rows | {"consultant_master": [("CONS001", "Ana Ruiz", "Hybrid", True, True)]}
    then = queries.quarterly_bonuses(spark, write_tables(spark, str(tmp_path / "then"), as_hybrid)).first().total_bonus
    start, end = dt.date(2024, 1, 1), dt.date(2025, 6, 30)
    history = [("CONS001", "Hybrid", True, True, start, end), ("CONS001", "Sales", True, True, dt.date(2025, 7, 1), None),
               ("CONS002", "Delivery", True, False, start, None), ("CONS004", "Other", True, True, start, None), ("CONS005", "Sales", False, True, start, None)]

    def paid(consultant, run, total):
        values = {"consultant_id": consultant, "year": 2025, "quarter": 2, "calculation_date": RUNS[run], "total_bonus": total}
        return tuple(values.get(f) for f in ALL_SCHEMAS["bonus_run_log"].fieldNames())

    log = [paid("CONS001", 0, 1.0), paid("CONS001", 1, now["CONS001"]), paid("CONS002", 1, 100.0), paid("CONS002", 1, 50.5), paid("CONS003", 1, None),
           paid("CONS005", 0, 9.0)]
    root = write_tables(spark, str(tmp_path / "now"), {"consultant_history": history, "bonus_run_log": log})
    got = {r.consultant_id: (r.plan_type, r.paid, r.due, r.adjustment) for r in queries.payout_adjustments(spark, root).collect()}
    assert then != now["CONS001"]
    assert got == {"CONS001": ("Hybrid", now["CONS001"], then, then - now["CONS001"]), "CONS002": ("Delivery", 150.5, 0.0, -150.5),
                   "CONS003": (None, None, 0.0, None), "CONS004": ("Other", 0.0, None, None)}

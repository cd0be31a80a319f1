"""Tier edges and NULL-versus-zero rules of the bonus calculation, on tiny hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tierpay.operators.bonus import quarterly_bonuses
from tierpay.sources.schemas import ALL_SCHEMAS

D = dt.date(2025, 5, 5)


def frames(spark, master, deals=(), hours=(), projects=(), surveys=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), ALL_SCHEMAS[name])
    return (df("consultant_master", master), df("deals_report", deals), df("consultant_report", hours),
            df("consultant_projects_master", projects), df("customer_satisfaction", surveys),
            spark.createDataFrame([(2025, 2)], "year bigint, quarter bigint"))


def person(cid, plan):
    return (cid, f"Name {cid}", plan, True, True)


def deal(did, cid, amount, recurring=False, ptype="Owner"):
    return (did, cid, 2, 2025, f"Deal {did}", float(amount), D, ptype, recurring, None, "", "PS")


def hour(rid, cid, pid, h):
    return (rid, cid, pid, dt.date(2025, 5, 5), dt.date(2025, 5, 9), float(h), 2, 2025, 19)


def project(pid, cid, planned_end=None, actual_end=None):
    return (pid, cid, "P", "C", 100.0, dt.date(2025, 4, 1), planned_end, dt.date(2025, 4, 1), actual_end,
            "Completed", None, 2, 2025)


def survey(sid, stars):
    return (sid, "PROJ_X", "Client", "P", stars, D, 2, 2025)


def run(spark, *args, **kw):
    return {r["consultant_id"]: r.asDict() for r in quarterly_bonuses(*frames(spark, *args, **kw)).collect()}


@pytest.mark.parametrize("booking,bonus", [(299999.99, 0), (300000, 250), (450000, 375), (600000, 500),
                                           (750000, 625), (900000, 750)])
def test_company_booking_ladder(spark, booking, bonus):
    r = run(spark, [person("S1", "Sales")], [deal("X", "S1", booking)])
    assert r["S1"]["company_booking_bonus"] == bonus


def test_shared_deal_counts_once_and_equal_amounts_do_not_merge(spark):
    deals = [deal("A", "S1", 100.0), deal("A", "S2", 100.0, ptype="Collaborator"), deal("B", "S1", 100.0)]
    r = run(spark, [person("S1", "Sales"), person("S2", "Sales")], deals)
    assert r["S1"]["company_booking_total"] == 200
    assert r["S2"]["individual_tcv"] == 100


@pytest.mark.parametrize("recurring,shown,bonus", [(19999.0, 20.0, 0), (20000.0, 20.0, 250)])
def test_recurring_share_is_tested_unrounded(spark, recurring, shown, bonus):
    deals = [deal("R", "S1", recurring, True), deal("N", "S1", 100000.0 - recurring)]
    r = run(spark, [person("S1", "Sales")], deals)
    assert (r["S1"]["recurring_business_pct"], r["S1"]["recurring_business_bonus"]) == (shown, bonus)


@pytest.mark.parametrize("stars,achieved,score", [([4, 5], False, 4.5), ([4, 5, 5], True, 14 / 3), ([], False, 0)])
def test_company_satisfaction_strictly_above(spark, stars, achieved, score):
    r = run(spark, [person("S1", "Sales")], surveys=[survey(f"s{i}", s) for i, s in enumerate(stars)])
    assert r["S1"]["customer_satisfaction_score"] == pytest.approx(score)
    assert r["S1"]["customer_satisfaction_bonus"] == (500 if achieved else 0)


@pytest.mark.parametrize("tcv,commission", [(49999.99, 0), (50000, 500), (500000, 7500), (1000000, 20000)])
def test_commission_ladder(spark, tcv, commission):
    assert run(spark, [person("S1", "Sales")], [deal("X", "S1", tcv)])["S1"]["individual_commission"] == commission


def test_commission_is_sales_only(spark):
    r = run(spark, [person("H1", "Hybrid")], [deal("X", "H1", 2_000_000)])
    assert (r["H1"]["individual_tcv"], r["H1"]["individual_commission"]) == (2_000_000, 0)


@pytest.mark.parametrize("plan,h,bonus", [
    ("Hybrid", 99.99, 0), ("Hybrid", 100, 150), ("Hybrid", 175, 300), ("Hybrid", 225, 300), ("Hybrid", 225.01, 400),
    ("Delivery", 199.99, 0), ("Delivery", 200, 250), ("Delivery", 350, 500), ("Delivery", 450, 500),
    ("Delivery", 450.01, 600)])
def test_utilization_ladder(spark, plan, h, bonus):
    r = run(spark, [person("C1", plan)], hours=[hour("r1", "C1", "P1", h)], projects=[project("P1", "C1")])
    assert r["C1"]["utilization_bonus"] == bonus


@pytest.mark.parametrize("assigned,total,shown,pays", [(80, 100, 80.0, True), (79.999, 100, 80.0, False),
                                                       (79999.999, 100000, 80.0, False)])
def test_efficiency_tested_unrounded(spark, assigned, total, shown, pays):
    hours = [hour("r1", "C1", "P1", assigned), hour("r2", "C1", "OTHER", total - assigned)]
    r = run(spark, [person("C1", "Delivery")], hours=hours, projects=[project("P1", "C1")])
    assert r["C1"]["project_hours_percentage"] == shown
    assert r["C1"]["efficiency_bonus"] == (250 if pays else 0)


@pytest.mark.parametrize("on_time,done,hybrid,delivery", [(2, 5, 150, 0), (1, 2, 150, 250)])
def test_timeline_thresholds(spark, on_time, done, hybrid, delivery):
    end = dt.date(2025, 6, 1)
    rows = []
    for plan in ("H", "D"):
        for i in range(done):
            actual = end if i < on_time else end + dt.timedelta(days=1)
            rows.append(project(f"{plan}{i}", plan, end, actual))
    r = run(spark, [person("H", "Hybrid"), person("D", "Delivery")], projects=rows)
    assert (r["H"]["timeline_bonus"], r["D"]["timeline_bonus"]) == (hybrid, delivery)
    assert r["H"]["timeline_adherence_percentage"] == pytest.approx(100 * on_time / done)


def test_null_planned_end_counts_late(spark):
    r = run(spark, [person("D", "Delivery")], projects=[project("P", "D", None, dt.date(2025, 6, 1))])
    assert (r["D"]["timeline_adherence_percentage"], r["D"]["timeline_bonus"]) == (0, 0)


def test_duplicate_assignment_multiplies_project_hours(spark):
    r = run(spark, [person("C1", "Delivery")], hours=[hour("r1", "C1", "P1", 100.0)],
            projects=[project("P1", "C1"), project("P1", "C1")])
    assert (r["C1"]["project_hours"], r["C1"]["total_quarter_hours"], r["C1"]["project_hours_percentage"]) \
        == (200, 100, 200)


def test_unassigned_hours_read_as_zero_total(spark):
    r = run(spark, [person("C1", "Hybrid")], hours=[hour("r1", "C1", "NOPE", 40.0)])
    assert (r["C1"]["project_hours"], r["C1"]["total_quarter_hours"], r["C1"]["project_hours_percentage"]) \
        == (0, 0, None)


def test_unknown_plan_gives_null_total_and_empty_period_pays_mbo(spark):
    r = run(spark, [person("S", "Sales"), person("H", "Hybrid"), person("D", "Delivery"), person("O", "Other"),
                    ("N", "No plan", None, True, True)])
    assert {k: v["total_bonus"] for k, v in r.items()} == {"S": 500, "H": 250, "D": 250, "O": None, "N": None}
    assert r["S"]["company_booking_total"] is None and r["S"]["company_booking_bonus"] == 0
    assert r["O"]["mbo_bonus"] is None and r["O"]["customer_satisfaction_bonus"] == 0


def test_ineligible_inactive_and_null_flags_excluded(spark):
    master = [("A", "a", "Sales", True, False), ("B", "b", "Sales", None, True), ("C", "c", "Sales", True, True)]
    assert set(run(spark, master)) == {"C"}


def test_twenty_minute_entries_sum_exactly(spark):
    hours = [hour(f"r{i}", "C1", "P1", 1 / 3) for i in range(300)]
    r = run(spark, [person("C1", "Hybrid")], hours=hours, projects=[project("P1", "C1")])
    assert r["C1"]["project_hours"] == 100 and r["C1"]["utilization_bonus"] == 150


def test_sales_hours_metrics_are_null(spark):
    r = run(spark, [person("S1", "Sales")], hours=[hour("r1", "S1", "P1", 300.0)], projects=[project("P1", "S1")])
    s = r["S1"]
    assert (s["project_hours"], s["project_hours_percentage"], s["timeline_adherence_percentage"]) == (None,) * 3
    assert (s["utilization_bonus"], s["efficiency_bonus"], s["timeline_bonus"]) == (0, 0, 0)


def test_total_is_sum_of_components(spark, sf0001):
    from tierpay.plans import queries
    parts = ["company_booking_bonus", "recurring_business_bonus", "individual_commission", "utilization_bonus",
             "efficiency_bonus", "timeline_bonus", "customer_satisfaction_bonus", "mbo_bonus"]
    for r in queries.quarterly_bonuses(spark, sf0001).collect():
        if r["total_bonus"] is not None:
            assert r["total_bonus"] == pytest.approx(sum(r[p] for p in parts))

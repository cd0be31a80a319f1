"""The hand-built quarter gives the payouts and report lines worked out by hand."""

from __future__ import annotations

import pytest

from tests.seed import seed_rows, write_tables
from tierpay.plans import queries as q


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())


def by_id(df, key="consultant_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_bonus_rows(spark, seed):
    r = by_id(q.quarterly_bonuses(spark, seed))
    assert set(r) == {"CONS001", "CONS002", "CONS003"}
    for row in r.values():
        assert row["company_booking_total"] == 602760
        assert row["company_target_achievement_pct"] == 100.46
        assert row["company_booking_bonus"] == 500
        assert row["recurring_business_pct"] == 53.06
        assert row["recurring_business_bonus"] == 250
        assert row["customer_satisfaction_score"] == 4
        assert row["customer_satisfaction_bonus"] == 0
        assert row["mbo_completed"] is True
    s, d, h = r["CONS001"], r["CONS002"], r["CONS003"]
    assert (s["individual_tcv"], s["individual_commission"], s["project_hours"]) == (602760, 9041.4, None)
    assert (s["timeline_adherence_percentage"], s["mbo_bonus"], s["total_bonus"]) == (None, 500, 10291.4)
    assert (d["individual_tcv"], d["project_hours"], d["total_quarter_hours"]) == (0, 472, 472)
    assert (d["project_hours_percentage"], d["utilization_bonus"], d["efficiency_bonus"]) == (100, 600, 250)
    assert (d["timeline_adherence_percentage"], d["timeline_bonus"], d["total_bonus"]) == (100, 250, 2100)
    assert (h["individual_tcv"], h["project_hours"], h["utilization_bonus"]) == (189800, 312, 400)
    assert (h["efficiency_bonus"], h["timeline_bonus"], h["mbo_bonus"], h["total_bonus"]) == (150, 150, 250, 1700)


def test_tcv_and_hours_reports(spark, seed):
    t = by_id(q.tcv_detail(spark, seed))
    assert (t["CONS001"]["deals_participated"], t["CONS001"]["tcv_individual"], t["CONS001"]["recurring_tcv"]) \
        == (10, 602760, 319800)
    assert (t["CONS003"]["deals_participated"], t["CONS003"]["tcv_individual"], t["CONS003"]["recurring_tcv"]) \
        == (4, 189800, 104800)
    assert t["CONS001"]["deals_detail"].startswith("Deal 06 ($120000) - Owner; Deal 09 ($110000) - Owner")
    h = by_id(q.hours_detail(spark, seed))
    assert (h["CONS002"]["weeks_reported"], h["CONS002"]["total_hours"], h["CONS002"]["avg_hours_per_week"]) \
        == (13, 472, 36.3)
    assert (h["CONS003"]["weeks_reported"], h["CONS003"]["total_hours"], h["CONS003"]["avg_hours_per_week"]) \
        == (12, 312, 26.0)
    assert str(h["CONS002"]["first_week"]) == "2025-04-07" and str(h["CONS002"]["last_week"]) == "2025-06-27"


def test_sow_reports(spark, seed):
    eff = {r["project_id"]: r["effective_hours"] for r in q.project_hours_vs_sow(spark, seed).collect()}
    assert eff == {"PROJ001": 280, "PROJ002": 192, "PROJ003": 200, "PROJ004": 88}
    status = {r["project_id"]: r["sow_status"] for r in q.sow_status(spark, seed).collect()}
    assert status["PROJ003"] == "OVER SOW by 24 hours"
    assert {v for k, v in status.items() if k != "PROJ003"} == {"Within SOW limits"}


def test_company_reports(spark, seed):
    rec = q.booking_reconciliation(spark, seed).first()
    assert (rec["unique_deals"], rec["total_rows_with_collaborators"], rec["company_booking_total"],
            rec["tcv_total_all_consultants"]) == (10, 14, 602760, 792560)
    s = q.company_booking_summary(spark, seed).first()
    assert (s["total_unique_deals"], s["company_booking_total"], s["recurring_booking"], s["recurring_percentage"],
            s["company_target"], s["target_achievement_pct"]) == (10, 602760, 319800, 53.06, 600000, 100.46)
    assert s["company_bonus_tier"] == "Level 3: $500 (100-125%)"
    assert s["recurring_bonus_status"] == "Recurring Bonus: $250 (20%+ recurring)"


def test_deal_participants(spark, seed):
    rows = q.deal_participants(spark, seed).collect()
    assert len(rows) == 10
    assert (rows[0]["deal_id"], rows[0]["deal_value"], rows[0]["participants"], rows[0]["participant_count"]) \
        == ("DEAL07", "$85000", "COLLAB: CONS003, OWNER: CONS001", 2)


def test_summary_counts_and_payout(spark, seed):
    labels = {r["plan_type"]: r["expected_primary_bonus"] for r in q.executive_summary(spark, seed).collect()}
    assert labels == {"Delivery": "Hours > 450: $600", "Hybrid": "Hours > 225: $400",
                      "Sales": "TCV 500K-1M: 9041 commission"}
    counts = [(r["table_name"], r["total_rows"]) for r in q.table_row_counts(spark, seed).collect()]
    assert [c for _, c in counts] == [3, 4, 25, 3, 14, 1]
    totals = [r["total_bonus"] for r in q.payout_report(spark, seed).collect()]
    assert totals == [2100, 1700, 10291]

"""Queries without an exact SQL statement, checked against brute force on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierpay.plans import queries
from tierpay.sources.tables import read_table


def test_hours_quantiles_within_rank_error(spark, sf001):
    report = read_table(spark, sf001, "consultant_report").toPandas()
    report = report[(report.consultant_id != "UNKNOWN") & report.logged_hours.notna()]
    per = report.groupby(["year", "quarter", "consultant_id"]).logged_hours.sum().reset_index()
    got = {(r["year"], r["quarter"]): r for r in queries.hours_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(map(tuple, per[["year", "quarter"]].drop_duplicates().values.tolist()))
    for (y, q), g in per.groupby(["year", "quarter"]):
        values = sorted(g.logged_hours.tolist())
        n = len(values)
        row = got[(y, q)]
        assert row["consultants"] == n
        for quant, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            lo, hi = math.ceil((quant - 0.01) * n), math.ceil((quant + 0.01) * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert any(max(lo, 1) <= k <= max(hi, 1) for k in ranks), (y, q, col)


def test_distinct_deals_within_error(spark, sf001):
    deals = read_table(spark, sf001, "deals_report").toPandas()
    deals["channel"] = deals["channel"].fillna("<null>")
    exact = deals.groupby(["year", "quarter", "channel"]).agg(
        rows=("deal_id", "size"), d=("deal_id", "nunique"), c=("consultant_id", "nunique")).reset_index()
    got = {(r["year"], r["quarter"], "<null>" if r["channel"] is None else r["channel"]): r
           for r in queries.distinct_deals_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for _, e in exact.iterrows():
        g = got[(e.year, e.quarter, e.channel)]
        assert g["rows"] == e.rows
        for est, true in ((g["approx_deals"], e.d), (g["approx_consultants"], e.c)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_collaboration_groups_match_union_find(spark, sf001):
    deals = read_table(spark, sf001, "deals_report").select("deal_id", "consultant_id").toPandas()
    members = deals[deals.consultant_id != "UNKNOWN"]
    parent = {c: c for c in members.consultant_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for _, g in members.groupby("deal_id"):
        ids = g.consultant_id.unique().tolist()
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for c in parent:
        comp[find(c)].append(c)
    label = {c: min(v) for v in comp.values() for c in v}
    deals_of = defaultdict(set)
    for _, r in deals.iterrows():
        if r.consultant_id in label:
            deals_of[label[r.consultant_id]].add(r.deal_id)
    got = {r["consultant_id"]: r for r in queries.collaboration_groups(spark, sf001).collect()}
    assert set(got) == set(label)
    for c, r in got.items():
        assert r["group_id"] == label[c]
        assert r["group_size"] == len(comp[find(c)])
        assert r["deals"] == len(deals_of[label[c]])


def test_overlaps_match_pairwise_check(spark, sf001):
    rec = queries.time_entry_records(spark, sf001).toPandas()
    rec["s"] = pd.to_numeric(rec.start_ms.where(rec.start_ms.str.fullmatch(r"[+-]?\d+", na=False)), errors="coerce")
    rec["t"] = pd.to_numeric(rec.time_ms.where(rec.time_ms.str.fullmatch(r"[+-]?\d+", na=False)), errors="coerce")
    rec = rec.sort_values(["entry_id", "fetched_at", "t"]).groupby("entry_id").tail(1)
    rec = rec[rec.email.notna() & rec.s.notna() & (rec.t > 0)]
    want = set()
    for email, g in rec.groupby("email"):
        rows = g[["entry_id", "s", "t"]].values.tolist()
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                a, b = rows[i], rows[j]
                overlap = min(a[1] + a[2], b[1] + b[2]) - max(a[1], b[1])
                if overlap > 0:
                    want.add((email, min(a[0], b[0]), max(a[0], b[0]), int(overlap)))
    got = {tuple(r) for r in queries.overlapping_time_entries(spark, sf001).collect()}
    assert got == want


def test_long_collaboration_chain_converges_in_few_rounds(spark):
    from tierpay.operators.graph import collaboration_groups
    from tierpay.sources.schemas import ALL_SCHEMAS
    import datetime as dt
    # Made-up chain: deal i links consultant i and consultant i + 1, plus one isolated consultant.
    rows = []
    for i in range(256):
        for c in (i, i + 1):
            rows.append((f"D{i:04d}", f"C{c:04d}", 1, 2025, "n", 1.0, dt.date(2025, 1, 1), "Owner", False,
                         None, "", "PS"))
    rows.append(("SOLO", "Z9999", 1, 2025, "n", 1.0, dt.date(2025, 1, 1), "Owner", False, None, "", "PS"))
    rows.append(("SOLO", "UNKNOWN", 1, 2025, "n", 1.0, dt.date(2025, 1, 1), "Owner", False, None, "", "PS"))
    deals = spark.createDataFrame(rows, ALL_SCHEMAS["deals_report"])
    got = {r["consultant_id"]: r for r in collaboration_groups(deals).collect()}
    assert len(got) == 258 and "UNKNOWN" not in got
    assert {r["group_id"] for c, r in got.items() if c != "Z9999"} == {"C0000"}
    assert got["C0200"]["group_size"] == 257 and got["C0200"]["deals"] == 256
    assert (got["Z9999"]["group_id"], got["Z9999"]["group_size"], got["Z9999"]["deals"]) == ("Z9999", 1, 1)

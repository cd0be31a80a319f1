"""Hot keys: one consultant and the placeholder ids carry a third of all rows.

The tables are generated for the test (made-up ids and names); results must
equal the reference SQL exactly, with several shuffle partition counts.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same
from tests.seed import write_tables
from tierpay.plans import queries
from tierpay.plans.reference import reference_sql

NAMES = ["quarterly_bonuses", "project_utilization", "hours_by_consultant", "tcv_detail", "unassigned_hours",
         "duplicate_time_entries", "top_sellers_per_period", "sow_status", "deal_participants"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rnd = random.Random(7)
    people = [f"C{i:03d}" for i in range(60)] + ["HOT"]
    plans = ["Sales", "Hybrid", "Delivery"]
    master = [(c, f"Name {c}", plans[i % 3] if c != "HOT" else "Delivery", True, True) for i, c in enumerate(people)]
    master.append(("HOT", "Name HOT", "Delivery", True, True))
    periods = [(2025, q) for q in (1, 2, 3, 4)]
    time_master = [(f"Q{q}_{y}", q, y, dt.date(y, 3 * q - 2, 1), dt.date(y, 3 * q - 2, 1) + dt.timedelta(days=89),
                    600000.0, 0.2, True) for y, q in periods]
    projects = [f"P{i:03d}" for i in range(40)]
    assignments = []
    for p in projects:
        for c in rnd.sample(people, 3) + ["HOT"]:
            y, q = rnd.choice(periods)
            end = dt.date(y, 3 * q - 2, 20)
            assignments.append((p, c, f"Project {p}", "Client", float(rnd.choice([50, 100, 200])), end, end, end,
                                rnd.choice([None, end, end + dt.timedelta(days=3)]), "Active", None, q, y))
    hours = []
    for i in range(3000):
        hot = i % 3 == 0
        c = "HOT" if hot else ("UNKNOWN" if i % 7 == 0 else rnd.choice(people))
        p = "PROJ_UNKNOWN" if i % 5 == 0 else rnd.choice(projects)
        y, q = rnd.choice(periods)
        monday = dt.date(y, 3 * q - 2, 1) + dt.timedelta(days=7 * rnd.randrange(12))
        monday -= dt.timedelta(days=monday.weekday())
        rid = f"R{i}" if i % 50 else "R-dup"
        hours.append((rid, c, p, monday, monday + dt.timedelta(days=4), rnd.choice([None, 1.5, 7.25, 8.0, 1 / 3]),
                      q, y, monday.isocalendar()[1]))
    deals = []
    for i in range(900):
        y, q = rnd.choice(periods)
        owner = "HOT" if i % 3 == 0 else rnd.choice(people + ["UNKNOWN"])
        amount = rnd.choice([None, 1000.0, 25000.5, 125000.0])
        row = (f"D{i}", owner, q, y, f"Deal {i}", amount, dt.date(y, 3 * q - 2, 5), "Owner", rnd.random() < 0.4,
               None, "", "PS")
        deals.append(row)
        if i % 4 == 0:
            deals.append((row[0], rnd.choice(people), *row[2:7], "Collaborator", *row[8:]))
    surveys = [(f"S{i}", "PROJ_UNKNOWN", "c", "p", rnd.choice([None, 0, 3, 5]), dt.date(y, 3 * q - 2, 9), q, y)
               for i, (y, q) in enumerate(periods * 5)]
    rows = {"consultant_master": master, "time_master": time_master, "deals_report": deals,
            "consultant_projects_master": assignments, "consultant_report": hours, "customer_satisfaction": surveys}
    return write_tables(spark, str(tmp_path_factory.mktemp("skewed")), rows)


@pytest.mark.parametrize("partitions", ["1", "7"])
@pytest.mark.parametrize("name", NAMES)
def test_hot_keys_give_exact_results(spark, skewed, name, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert_same(getattr(queries, name)(spark, skewed), skewed, reference_sql()[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

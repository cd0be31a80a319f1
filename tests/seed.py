"""A small hand-built quarter: three consultants, ten deals, four projects, one period.

Names, deal ids and clients are made up for the tests. All rows are Q2 2025.
"""

from __future__ import annotations

import datetime as dt

from tierpay.sources.schemas import ALL_SCHEMAS
from tierpay.sources.tables import table_path

D = dt.date

CONSULTANTS = [
    ("CONS001", "Ana Ruiz", "Sales", True, True),
    ("CONS002", "Bruno Diaz", "Delivery", True, True),
    ("CONS003", "Carla Vega", "Hybrid", True, True),
]

TIME_MASTER = [("Q2_2025", 2, 2025, D(2025, 4, 1), D(2025, 6, 30), 600000.0, 0.20, True)]

# (deal, amount, close date, recurring, shared with CONS003)
DEALS = [
    ("DEAL01", 40000.0, D(2025, 4, 30), False, False),
    ("DEAL02", 10540.0, D(2025, 5, 26), False, False),
    ("DEAL03", 37420.0, D(2025, 4, 29), False, False),
    ("DEAL04", 25800.0, D(2025, 5, 10), True, True),
    ("DEAL05", 4000.0, D(2025, 6, 14), True, True),
    ("DEAL06", 120000.0, D(2025, 4, 5), True, False),
    ("DEAL07", 85000.0, D(2025, 5, 8), False, True),
    ("DEAL08", 75000.0, D(2025, 5, 28), True, True),
    ("DEAL09", 110000.0, D(2025, 6, 3), False, False),
    ("DEAL10", 95000.0, D(2025, 6, 20), True, False),
]

# (project, consultant, deal, SOW, planned start, planned end, actual end, {ISO week: hours})
PROJECTS = [
    ("PROJ001", "CONS002", "DEAL02", 320.0, D(2025, 5, 1), D(2025, 7, 30), None,
     {19: 8, 20: 40, 21: 40, 22: 40, 23: 40, 24: 40, 25: 40, 26: 32}),
    ("PROJ002", "CONS002", "DEAL03", 280.0, D(2025, 4, 15), D(2025, 6, 30), D(2025, 6, 28),
     {15: 40, 16: 40, 17: 40, 18: 40, 19: 32}),
    ("PROJ003", "CONS003", "DEAL04", 200.0, D(2025, 4, 1), D(2025, 6, 15), D(2025, 6, 10),
     {15: 32, 16: 32, 17: 40, 18: 40, 19: 32, 20: 24, 21: 16, 22: 8}),
    ("PROJ004", "CONS003", "DEAL05", 120.0, D(2025, 6, 1), D(2025, 8, 15), None,
     {23: 24, 24: 24, 25: 24, 26: 16}),
]

SURVEYS = [("SAT_1", "PROJ002", 5, D(2025, 6, 30)), ("SAT_2", "PROJ003", 4, D(2025, 6, 15)),
           ("SAT_3", "PROJ001", 3, D(2025, 6, 25))]


def seed_rows() -> dict[str, list]:
    deals = []
    for deal, amount, closed, recurring, shared in DEALS:
        row = [deal, "CONS001", 2, 2025, f"Deal {deal[-2:]}", amount, closed, "Owner", recurring, "Client A",
               "Direct", "PS"]
        deals.append(tuple(row))
        if shared:
            row[1], row[7] = "CONS003", "Collaborator"
            deals.append(tuple(row))
    projects, hours = [], []
    for pid, cid, deal, sow, start, end, actual, weeks in PROJECTS:
        status = "Completed" if actual else "Active"
        projects.append((pid, cid, f"Project {pid[-1]}", "Client A", sow, start, end, start, actual, status,
                         deal, 2, 2025))
        for week, h in weeks.items():
            monday = D(2025, 4, 7) + dt.timedelta(days=7 * (week - 15))
            hours.append((f"RPT-{pid}-{week}", cid, pid, monday, monday + dt.timedelta(days=4), float(h),
                          2, 2025, week))
    surveys = [(sid, pid, "Client A", f"Project {pid[-1]}", stars, day, 2, 2025) for sid, pid, stars, day in SURVEYS]
    return {
        "consultant_master": CONSULTANTS, "time_master": TIME_MASTER, "deals_report": deals,
        "consultant_projects_master": projects, "consultant_report": hours, "customer_satisfaction": surveys,
    }


def write_tables(spark, folder: str, rows: dict[str, list]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, ALL_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder

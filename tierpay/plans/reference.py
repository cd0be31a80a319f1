"""Registry of reference SQL statements that state what named queries return.

Every ``*_sql`` module beside the DataFrame code defines ``<NAME>_SQL``
constants in the DuckDB dialect; this collects them as ``{name: sql}``.
"""

from __future__ import annotations

import importlib

SQL_MODULES = [
    "tierpay.operators.company_sql",
    "tierpay.operators.individual_sql",
    "tierpay.operators.bonus_sql",
    "tierpay.operators.advisor_sql",
    "tierpay.operators.reports_sql",
    "tierpay.operators.audits_sql",
    "tierpay.operators.stats_sql",
    "tierpay.sources.payloads_sql",
    "tierpay.streaming.streams_sql",
    "tierpay.plans.ingest_sql",
]


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module_name in SQL_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and attr.isupper() and isinstance(value, str) and attr != "RESULT_COLUMNS_SQL":
                out[attr[: -len("_SQL")].lower()] = value
    return out

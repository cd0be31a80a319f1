"""Run one named query over a folder of tables and write (or show) its result.

    python -m tierpay quarterly_bonuses --root /data/bonus_store --out /data/out/bonuses \
        --checkpoint-dir /shared/checkpoints

Parameters of the query follow as ``name=value``:

    python -m tierpay latest_bonus ids=C001,C002 year=2025 quarter=2 stored=true --root /data/bonus_store
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tierpay.plans import queries
from tierpay.session import build_session


HELPERS = {"store_root", "default_as_of", "latest_active_period", "latest_fetch"}


def available() -> list[str]:
    """Named queries: public functions of ``tierpay.plans.queries`` taking ``(spark, root)``."""
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and fn.__module__ == queries.__name__
                  and not name.startswith("_") and name not in HELPERS
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def _instant(text: str) -> dt.datetime:
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def _flag(text: str) -> bool:
    return {"true": True, "false": False}[text.lower()]


#: How the text of a parameter is read; all others stay text. Instants without an offset are UTC.
READERS = {"year": int, "quarter": int, "max_lag_days": int, "ids": lambda text: text.split(","), "stored": _flag,
           "as_of": _instant, "since": _instant, "older": _instant, "newer": _instant}


def parameters(query: str, texts: list[str]) -> dict:
    """Keyword arguments of ``query`` from ``name=value`` texts; ValueError names what cannot be used."""
    known = list(inspect.signature(getattr(queries, query)).parameters)[2:]
    values = {}
    for text in texts:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{text!r} is no parameter of {query}; it takes: {', '.join(known) or 'none'}")
        try:
            values[name] = READERS.get(name, str)(value)
        except (KeyError, ValueError):
            raise ValueError(f"cannot read the value of {text!r}") from None
    return values


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tierpay", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("parameters", nargs="*", metavar="name=value", help="parameters of the query")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the cluster names none")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_intermixed_args(argv)
    try:
        values = parameters(args.query, args.parameters)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = getattr(queries, args.query)(spark, args.root, **values)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()

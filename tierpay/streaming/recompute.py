"""Bonuses kept right while time entries land late.

A late entry changes a period whose bonuses were calculated already. The stream
stores entries like ``sync_time_entries_stream`` and calculates the bonuses of
every period that late entries touch again, whenever more of its entries land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.operators import bonus
from tierpay.operators.company import period_literal_frame
from tierpay.sources import store
from tierpay.sources.schemas import QUARTERLY_BONUS_RESULTS
from tierpay.sources.tables import path_exists, read_table, table_exists, tables
from tierpay.streaming.time_entries import sync_time_entries_stream

LATE_DAYS = 7


def late_periods(spark: SparkSession, dst: str, among: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Periods with a streamed entry whose kept copy was fetched more than ``LATE_DAYS`` days after it started."""
    report = read_table(spark, dst, "consultant_report")
    if "fetched_at" not in report.columns:
        return []
    report = report if among is None else report.where(store.in_periods(among))
    late = F.unix_micros("fetched_at") - F.unix_micros("start_time") > LATE_DAYS * 86_400_000_000
    return sorted(tuple(r) for r in report.where(late).select("year", "quarter").distinct().collect())  # bounded by the calendar


def late_recompute_stream(spark: SparkSession, folder: str, src: str, dst: str, checkpoint: str, as_of,
                          pattern: str | None = None, max_files: int | None = None, available_now: bool = True):
    """Store landed entries in ``consultant_report`` under ``dst`` and re-run the bonuses of periods touched by late ones.

    ``src`` holds the other tables. Which periods a batch touched is read from
    the stored entries, so a batch replayed after a stop re-runs them too. The
    results that a period held before its first re-run are kept in the
    checkpoint folder: they return if an earlier copy of the entry turns up
    and no late entry is left, so the outcome does not depend on the order of
    arrival.
    """
    saved = f"{checkpoint.rstrip('/')}/results_before"

    def results(root: str, periods: list[tuple[int, int]]) -> DataFrame:
        if not table_exists(spark, root, "quarterly_bonus_results"):
            return spark.createDataFrame([], QUARTERLY_BONUS_RESULTS)
        return read_table(spark, root, "quarterly_bonus_results").where(store.in_periods(periods))

    def saved_path(period: tuple[int, int]) -> str:
        return f"{saved}/{period[0]}-{period[1]}"

    def rerun(periods: list[tuple[int, int]]) -> None:
        late = late_periods(spark, dst, periods)
        for period in late:
            if not path_exists(spark, f"{saved_path(period)}/saved/_SUCCESS"):
                store.replace_table(results(dst, [period]), saved_path(period), "quarterly_bonus_results")
                spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{saved_path(period)}/saved")
        for period in set(periods) - set(late):
            if path_exists(spark, f"{saved_path(period)}/saved/_SUCCESS"):
                store.replace_period(results(saved_path(period), [period]), dst, "quarterly_bonus_results", *period)
        if late:
            t = tables(spark, src)
            rows = bonus.quarterly_bonuses(
                t.consultant_master, t.deals_report, read_table(spark, dst, "consultant_report"), t.consultant_projects_master,
                t.customer_satisfaction, period_literal_frame(spark, late), as_of=as_of, period_list=late)
            store.replace_periods(rows, dst, "quarterly_bonus_results", late)

    return sync_time_entries_stream(spark, folder, tables(spark, src).lookup_rules, dst, checkpoint, pattern, max_files, available_now,
                                    keep_times=True, after_batch=rerun)

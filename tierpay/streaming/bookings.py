"""Running closed-won booking per period from landed CRM deal pages.

Each deal counts once, with the record of its latest fetch; a later page
that moves a deal to another stage or period retracts it from the old period
and adds it to the new one. Amounts that are no numbers, or have more than 24
digits before the point, leave their deal out. State (the winning record per deal) and offsets
live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tierpay.functions.text import iso_instant, number_value
from tierpay.plans import ingest
from tierpay.sources.schemas import DEAL_PAGES
from tierpay.streaming import state as st
from tierpay.streaming.landing import landing_stream, run_until_caught_up

BOOKINGS = "year bigint, quarter bigint, deals bigint, booking double"


def bookings_stream(spark: SparkSession, folder: str, dst: str, checkpoint: str, pattern: str | None = None,
                    max_files: int | None = None, available_now: bool = True):
    """Maintain ``<dst>/bookings.parquet``: deals and booking per UTC close period.

    ``folder`` is the landing folder of deal pages (``pattern`` filters file names).
    """
    pages = landing_stream(spark, DEAL_PAGES, folder, pattern, max_files)
    r = pages.select(F.explode("results").alias("r"), "fetched_at")
    amount = F.col("r.properties.amount")
    close = iso_instant(F.col("r.properties.closedate"))
    day = ingest.utc_date_of_instant(close)
    exact = number_value(amount).try_cast(T.DecimalType(30, 6))
    numeric = amount.isNull() | (amount == "") | exact.isNotNull()
    recs = r.select(
        F.col("r.id").alias("deal_id"), F.unix_micros("fetched_at").alias("fetched_us"),
        ((F.col("r.properties.dealstage") == "closedwon") & close.isNotNull() & numeric).alias("counted"),
        F.year(day).cast(T.LongType()).alias("year"), F.quarter(day).cast(T.LongType()).alias("quarter"),
        F.coalesce(exact, F.lit(0).cast(T.DecimalType(30, 6))).alias("amount"),
    ).where(F.col("deal_id").isNotNull()).withColumn("counted", F.coalesce("counted", F.lit(False)))
    deltas = recs.groupBy("deal_id").applyInPandasWithState(
        st.latest_deal_deltas, st.DEAL_DELTA, st.DEAL_STATE, "append", GroupStateTimeout.NoTimeout)
    totals = deltas.groupBy("year", "quarter").agg(F.sum("d_deals").alias("deals"),
                                                   F.sum("d_amount").alias("booking"))
    path = f"{dst.rstrip('/')}/bookings.parquet"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("deals") > 0).select(
            "year", "quarter", "deals", F.col("booking").cast(T.DoubleType()).alias("booking"),
        ).write.mode("overwrite").parquet(path)

    return run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(write_batch)
                               .option("checkpointLocation", checkpoint), available_now)


def read_bookings(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.schema(BOOKINGS).parquet(f"{dst.rstrip('/')}/bookings.parquet")

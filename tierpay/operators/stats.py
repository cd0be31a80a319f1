"""Distribution, ranking and approximate statistics for dashboards.

Top-k rankings use ``rank() <= k`` over a period window; Spark plans that
filter as a per-partition group limit before the shuffle, so each period's
window sees only candidate rows, never all clients or consultants of a period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.functions.numbers import as_double, sum_hours, sum_money

PERIOD = ["year", "quarter"]
UNKNOWN_CONSULTANT = "UNKNOWN"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def project_satisfaction(surveys: DataFrame) -> DataFrame:
    """Per project and period: responses, rated responses, mean stars and low ratings."""
    return surveys.groupBy("project_id", *PERIOD).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("satisfaction_stars").alias("rated"),
        F.avg("satisfaction_stars").alias("mean_stars"),
        F.count_if(F.col("satisfaction_stars").isin(1, 2)).alias("low_ratings"),
    )


def client_satisfaction_trend(surveys: DataFrame) -> DataFrame:
    """Per client (case and surrounding blanks ignored) and period: responses, mean stars, change."""
    key = F.lower(strip_unicode(F.col("client_name")))
    g = surveys.withColumn("client_key", key).where(F.col("client_key") != "") \
        .groupBy("client_key", *PERIOD).agg(F.count(F.lit(1)).alias("responses"),
                                            F.avg("satisfaction_stars").alias("mean_stars"))
    # One row per client and period: the window per client is bounded by the calendar.
    w = Window.partitionBy("client_key").orderBy("year", "quarter")
    return g.withColumn("previous_mean", F.lag("mean_stars").over(w)) \
        .withColumn("change", F.col("mean_stars") - F.col("previous_mean"))


def survey_rating_distribution(surveys: DataFrame) -> DataFrame:
    """Per period and stars value (NULL its own group): responses and share of the period."""
    g = surveys.groupBy(*PERIOD, "satisfaction_stars").agg(F.count(F.lit(1)).alias("responses"))
    totals = g.groupBy(*PERIOD).agg(F.sum("responses").alias("_all"))
    return g.join(totals, PERIOD).select(*PERIOD, "satisfaction_stars", "responses",
                                         (F.col("responses") / F.col("_all")).alias("share"))


def _top_per_period(df: DataFrame, value: str, k: int) -> DataFrame:
    w = Window.partitionBy(*PERIOD).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_clients_by_booking(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the largest booking per period (each deal variant once), ties kept."""
    key = strip_unicode(F.col("client_name"))
    u = deals.withColumn("client_key", key).where(F.col("client_key") != "") \
        .select(*PERIOD, "client_key", "deal_id", "deal_amount", "is_recurring_business").distinct()
    g = u.groupBy(*PERIOD, "client_key").agg(sum_money(F.col("deal_amount")).alias("b")) \
        .where(F.col("b").isNotNull()).withColumn("booking", as_double(F.col("b")))
    return _top_per_period(g, "b", k).select(*PERIOD, "client_key", "booking", F.col("rank").cast(T.IntegerType()))


def top_sellers_per_period(deals: DataFrame, k: int = 5) -> DataFrame:
    """The k consultants with the most credited value per period, ties kept."""
    g = deals.where(F.col("consultant_id") != UNKNOWN_CONSULTANT).groupBy(*PERIOD, "consultant_id").agg(
        sum_money(F.col("deal_amount")).alias("t"), F.count_distinct("deal_id").alias("deals"),
    ).where(F.col("t").isNotNull())
    return _top_per_period(g, "t", k).select(
        *PERIOD, "consultant_id", as_double(F.col("t")).alias("tcv"), "deals", F.col("rank").cast(T.IntegerType()))


def hours_quantiles_approx(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-consultant hours per period.

    ``percentile_approx`` keeps a mergeable sketch per period; with the
    default accuracy the rank error is 0.01% of the consultants.
    """
    per = report.where((F.col("consultant_id") != UNKNOWN_CONSULTANT) & F.col("logged_hours").isNotNull()) \
        .groupBy(*PERIOD, "consultant_id").agg(sum_hours(F.col("logged_hours")).alias("h")) \
        .withColumn("h", as_double(F.col("h")))
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return per.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("consultants"), q.alias("q")).select(
        *PERIOD, "consultants", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def distinct_deals_approx(deals: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per period and channel: rows, estimated distinct deals and distinct consultants.

    Theta sketches keep up to ``2 ** log_entries`` hashes per group: exact up
    to that many distinct values, within about 1% beyond.
    """
    def distinct(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, log_entries)).cast(T.LongType())

    return deals.groupBy(*PERIOD, "channel").agg(
        F.count(F.lit(1)).alias("rows"), distinct("deal_id").alias("approx_deals"),
        distinct("consultant_id").alias("approx_consultants"))

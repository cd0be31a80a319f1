"""Payout audits: what changed between stored bonus runs, what another plan would pay, and what is still owed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.numbers import as_double, sum_money
from tierpay.rules import PLANS

PERIOD = ["year", "quarter"]
COMPONENTS = ["company_booking_bonus", "recurring_business_bonus", "individual_commission", "utilization_bonus",
              "efficiency_bonus", "timeline_bonus", "customer_satisfaction_bonus", "mbo_bonus", "total_bonus"]
#: Amounts that differ by no more than half a cent are equal.
TOLERANCE = 0.005


def bonus_run_diff(log: DataFrame, older=None, newer=None) -> DataFrame:
    """One row per consultant, period and component whose amount changed from one run to a later one.

    A run is all rows of a period with one ``calculation_date``. ``older`` and
    ``newer`` name the runs; without them each period's two newest are taken.
    An amount is the sum over a consultant's rows in the run, NULL if one of
    them is NULL or the consultant is missing. Periods lacking a run give no row.
    """
    runs = log.select(*PERIOD, "calculation_date").distinct()
    latest = runs.groupBy(*PERIOD).agg(F.max("calculation_date").alias("newest"))
    before = runs.join(latest, PERIOD).where("calculation_date < newest") \
        .groupBy(*PERIOD).agg(F.max("calculation_date").alias("previous"))
    chosen = latest.join(before, PERIOD, "left").select(
        *PERIOD, F.lit(older).cast("timestamp").alias("o") if older is not None else F.col("previous").alias("o"),
        F.lit(newer).cast("timestamp").alias("n") if newer is not None else F.col("newest").alias("n"))
    for side in ("o", "n"):
        chosen = chosen.join(runs.withColumnRenamed("calculation_date", side), [*PERIOD, side], "left_semi")
    rows = log.join(chosen, PERIOD).where("calculation_date = o OR calculation_date = n")

    def amounts(side: str) -> list:
        own = F.col("calculation_date") == F.col(side)
        return [F.count_if(own).alias(f"{side}_rows")] + [
            F.when((F.count_if(own) > 0) & (F.count_if(own & F.col(c).isNull()) == 0), as_double(sum_money(F.when(own, F.col(c)))))
            .alias(f"{side}_{c}") for c in COMPONENTS]

    wide = rows.groupBy("consultant_id", *PERIOD).agg(*amounts("o"), *amounts("n"))
    items = F.array(*[F.struct(F.lit(c).alias("component"), F.col(f"o_{c}").alias("old_amount"), F.col(f"n_{c}").alias("new_amount"))
                      for c in COMPONENTS])
    presence = F.when(F.col("o_rows") == 0, "added").when(F.col("n_rows") == 0, "removed").otherwise("both")
    changed = (F.abs(F.col("new_amount") - F.col("old_amount")) > TOLERANCE) \
        | (F.col("old_amount").isNull() != F.col("new_amount").isNull())
    return wide.select("consultant_id", *PERIOD, presence.alias("presence"), F.inline(items)).where(changed).select(
        "consultant_id", *PERIOD, "component", "old_amount", "new_amount",
        (F.col("new_amount") - F.col("old_amount")).alias("change"), "presence")


def plan_change_impact(master: DataFrame, bonuses: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per bonus row and other plan: the total now, the total under that plan, and the change.

    ``bonuses`` calculates the bonus rows of a consultant master. A total
    depends only on a consultant's activity and plan, so each consultant is
    calculated once per plan, however often the master lists it.
    """
    plans = F.explode(F.array(*map(F.lit, PLANS)))
    eligible = master.where("eligible_for_comp AND active").dropDuplicates(["consultant_id"])
    under = bonuses(eligible.withColumn("plan_type", plans)).select(
        "consultant_id", *PERIOD, F.col("plan_type").alias("new_plan_type"), F.col("total_bonus").alias("new_total"))
    now = bonuses(master).select("consultant_id", "consultant_name", "plan_type", *PERIOD, F.col("total_bonus").alias("current_total"))
    return now.join(under, ["consultant_id", *PERIOD]).where(~F.col("plan_type").eqNullSafe(F.col("new_plan_type"))).select(
        "consultant_id", "consultant_name", "plan_type", "new_plan_type", *PERIOD, "current_total", "new_total",
        (F.col("new_total") - F.col("current_total")).alias("change"))


def terms_in_force(history: DataFrame, dates: dict[tuple[int, int], object]) -> DataFrame:
    """Each consultant's terms on one date per period: of the rows valid that day, the one that began last.

    ``dates`` gives the date of each ``(year, quarter)``. Both ends of a row's
    validity are inclusive and a NULL ``valid_to`` is open. The few dates are
    attached to each history row, so the as-of join needs no shuffle but the
    one that picks a row per consultant and period.
    """
    days = [F.struct(F.lit(year).cast("bigint").alias("year"), F.lit(quarter).cast("bigint").alias("quarter"), F.lit(day).cast("date").alias("day"))
            for (year, quarter), day in sorted(dates.items())]
    days = F.array(*days) if days else F.array().cast("array<struct<year:bigint,quarter:bigint,day:date>>")
    valid = F.filter(days, lambda d: (F.col("valid_from") <= d["day"]) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d["day"])))
    terms = ["plan_type", "eligible_for_comp", "active"]
    return history.select("consultant_id", *terms, "valid_from", F.inline(valid)).groupBy("consultant_id", *PERIOD) \
        .agg(F.max_by(F.struct(*terms), "valid_from").alias("t")).select("consultant_id", *PERIOD, "t.*")


def payout_adjustments(log: DataFrame, history: DataFrame, time_master: DataFrame,
                       bonuses: Callable[[DataFrame, list[tuple[int, int]]], DataFrame]) -> DataFrame:
    """Per consultant and past period: the bonus due under the terms then in force, less the bonus last paid.

    Covers active periods with a stored run. ``paid`` is the consultant's sum in
    the period's newest run: 0 if absent, NULL if a row has no total. ``due`` is
    0 without terms or unless they were eligible and active. ``bonuses``
    calculates the bonus rows of consultants listed by period. A negative
    adjustment is an overpayment.
    """
    newest = log.groupBy(*PERIOD).agg(F.max("calculation_date").alias("newest"))
    ends = time_master.where("active").groupBy(*PERIOD).agg(F.max("end_quarter_date").alias("day")).join(newest, PERIOD)
    dates = {(r["year"], r["quarter"]): r["day"] for r in ends.collect()}  # bounded by the calendar
    periods = log.sparkSession.createDataFrame(sorted(dates), "year bigint, quarter bigint")
    paid = log.join(newest, PERIOD).where("calculation_date = newest").join(periods, PERIOD, "left_semi") \
        .groupBy("consultant_id", *PERIOD).agg(
            F.when(F.count_if(F.col("total_bonus").isNull()) == 0, as_double(sum_money(F.col("total_bonus")))).alias("paid"), F.lit(True).alias("in_run"))
    terms = terms_in_force(history, dates)
    taking_part = F.coalesce(F.col("eligible_for_comp") & F.col("active"), F.lit(False))
    listed = terms.where(taking_part).withColumn("consultant_name", F.lit(None).cast("string"))
    due = bonuses(listed, sorted(dates)).select("consultant_id", *PERIOD, F.col("total_bonus").alias("due"), F.lit(True).alias("entitled"))
    rows = paid.join(terms.select("consultant_id", *PERIOD, "plan_type"), ["consultant_id", *PERIOD], "full") \
        .join(due, ["consultant_id", *PERIOD], "left").where("in_run OR entitled")
    owed = rows.select("consultant_id", *PERIOD, "plan_type", F.when(F.col("in_run"), F.col("paid")).otherwise(0.0).alias("paid"),
                       F.when(F.col("entitled"), F.col("due")).otherwise(0.0).alias("due"))
    return owed.withColumn("adjustment", F.col("due") - F.col("paid"))

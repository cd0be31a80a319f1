"""Company-level metrics shared by every consultant of a period.

Company booking counts each deal once even though ``deals_report`` repeats
the full amount on every participant row. Three definitions of "once" are in
use and they disagree on dirty data, so each is kept separately:

* bonus basis: distinct ``(deal_id, deal_amount, is_recurring_business)``;
* summary basis: distinct ``(deal_id, deal_name, deal_amount,
  is_recurring_business, close_date)``;
* reconciliation basis: the sum of distinct amounts.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.numbers import as_double, dec, exceeds_share, money, ratio_half_up, sum_money
from tierpay.rules import DEFAULT_RULES, BonusRules

PERIOD = ["year", "quarter"]
BONUS_DEAL_KEY = ["deal_id", "deal_amount", "is_recurring_business"]
SUMMARY_DEAL_KEY = ["deal_id", "deal_name", "deal_amount", "is_recurring_business", "close_date"]


def unique_deals(deals: DataFrame, key=BONUS_DEAL_KEY) -> DataFrame:
    """Distinct deal variants per period (a shared deal counts once)."""
    return deals.select(*PERIOD, *key).distinct()


def recurring_amount(flag: Column, amount: Column) -> Column:
    """Amount when the recurring flag is true, else 0 (a NULL flag is not recurring)."""
    return F.when(flag, money(amount)).otherwise(dec(0))


def share_at_least(part: Column, whole: Column, share) -> Column:
    """``part / whole >= share`` without dividing; false when whole is 0 or NULL."""
    return exceeds_share(part, whole, share)


def booking_by_period(deals: DataFrame, key=BONUS_DEAL_KEY) -> DataFrame:
    """Per period: unique-deal count, company booking and recurring booking (decimals)."""
    return unique_deals(deals, key).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("unique_deals"),
        sum_money(F.col("deal_amount")).alias("booking"),
        F.sum(recurring_amount(F.col("is_recurring_business"), F.col("deal_amount"))).alias("recurring"),
    )


def satisfaction_by_period(surveys: DataFrame) -> DataFrame:
    """Per period: sum and count of non-NULL stars and their mean (duplicates count)."""
    return surveys.groupBy(*PERIOD).agg(
        F.sum("satisfaction_stars").alias("stars_sum"),
        F.count("satisfaction_stars").alias("stars_n"),
        F.avg("satisfaction_stars").alias("customer_satisfaction_score"),
    )


def satisfaction_achieved(stars_sum: Column, stars_n: Column, rules: BonusRules) -> Column:
    """Mean stars strictly above the threshold, tested as ``sum > threshold * n``."""
    return exceeds_share(stars_sum, stars_n, rules.satisfaction_threshold, strict=True)


def booking_bonus(booking: Column, target: Column, rules: BonusRules) -> Column:
    """First-match booking ladder at multiples of the target; NULL booking or target pays 0."""
    expr = None
    for multiplier, value, _ in rules.booking_multipliers:
        cond = booking >= target * dec(multiplier)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(0.0))


def booking_tier_label(booking: Column, target: Column, rules: BonusRules) -> Column:
    expr = None
    for multiplier, _, label in rules.booking_multipliers:
        cond = booking >= target * dec(multiplier)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.booking_default_label))


def company_metrics(periods: DataFrame, deals: DataFrame, surveys: DataFrame,
                    rules: BonusRules = DEFAULT_RULES, period_targets: bool = False) -> DataFrame:
    """Company metrics for every row of ``periods``, even periods without deals.

    ``periods`` holds ``year, quarter`` and, when ``period_targets`` is set,
    ``company_booking_target`` and ``recurring_target_pct`` that replace the
    fixed target and recurring share of ``rules``.
    """
    booking = booking_by_period(deals)
    stars = satisfaction_by_period(surveys)
    m = periods.join(booking, PERIOD, "left").join(stars, PERIOD, "left")
    if period_targets:
        target = F.col("company_booking_target").cast("decimal(38,6)")
        share = F.col("recurring_target_pct").cast("decimal(38,12)")
    else:
        target = dec(rules.company_target)
        share = rules.recurring_share
    b, r = F.col("booking"), F.col("recurring")
    return m.select(
        *PERIOD,
        as_double(target).alias("company_target"),
        as_double(b).alias("company_booking_total"),
        ratio_half_up(b * dec(100), target, 2).alias("company_target_achievement_pct"),
        booking_bonus(b, target, rules).alias("company_booking_bonus"),
        booking_tier_label(b, target, rules).alias("company_bonus_tier"),
        as_double(r).alias("recurring_booking"),
        ratio_half_up(r * dec(100), b, 2).alias("recurring_business_pct"),
        F.when(share_at_least(r, b, share), F.lit(rules.recurring_bonus))
        .otherwise(F.lit(0.0)).alias("recurring_business_bonus"),
        F.when(share_at_least(r, b, share), F.lit(rules.recurring_labels[0]))
        .otherwise(F.lit(rules.recurring_labels[1])).alias("recurring_bonus_status"),
        F.col("customer_satisfaction_score"),
        satisfaction_achieved(F.col("stars_sum"), F.col("stars_n"), rules).alias("satisfaction_achieved"),
        F.coalesce(F.col("unique_deals"), F.lit(0)).alias("unique_deals"),
    )


def company_metrics_by_period(time_master: DataFrame, deals: DataFrame, surveys: DataFrame,
                              rules: BonusRules = DEFAULT_RULES) -> DataFrame:
    """One row per ``time_master`` period: booking, recurring share, satisfaction, tiers."""
    periods = time_master.select(*PERIOD).distinct()
    return company_metrics(periods, deals, surveys, rules).select(
        "year", "quarter", "company_booking_total", "company_target_achievement_pct",
        "company_booking_bonus", "recurring_booking", "recurring_business_pct",
        "recurring_business_bonus", "customer_satisfaction_score", "satisfaction_achieved",
    )


def company_booking_summary(deals: DataFrame, rules: BonusRules = DEFAULT_RULES) -> DataFrame:
    """Finance view per period present in deals: summary-basis booking and tier labels."""
    agg = booking_by_period(deals, SUMMARY_DEAL_KEY)
    target = dec(rules.company_target)
    b, r = F.col("booking"), F.col("recurring")
    return agg.select(
        *PERIOD,
        F.col("unique_deals").alias("total_unique_deals"),
        as_double(b).alias("company_booking_total"),
        as_double(r).alias("recurring_booking"),
        F.when(b != 0, ratio_half_up(r * dec(100), b, 2)).alias("recurring_percentage"),
        as_double(target).alias("company_target"),
        ratio_half_up(b * dec(100), target, 2).alias("target_achievement_pct"),
        booking_tier_label(b, target, rules).alias("company_bonus_tier"),
        F.when(share_at_least(r, b, rules.recurring_share), F.lit(rules.recurring_labels[0]))
        .otherwise(F.lit(rules.recurring_labels[1])).alias("recurring_bonus_status"),
    )


def booking_reconciliation(deals: DataFrame) -> DataFrame:
    """Per period: distinct deals, participant rows, sum of distinct amounts, credited TCV."""
    return deals.groupBy(*PERIOD).agg(
        F.count_distinct("deal_id").alias("unique_deals"),
        F.count(F.lit(1)).alias("total_rows_with_collaborators"),
        as_double(F.sum_distinct(money(F.col("deal_amount")))).alias("company_booking_total"),
        as_double(sum_money(F.col("deal_amount"))).alias("tcv_total_all_consultants"),
    )


def booking_definition_drift(deals: DataFrame) -> DataFrame:
    """Per period, the three company-booking figures and whether they disagree."""
    bonus = booking_by_period(deals, BONUS_DEAL_KEY).select(*PERIOD, F.col("booking").alias("a"))
    summary = booking_by_period(deals, SUMMARY_DEAL_KEY).select(*PERIOD, F.col("booking").alias("b"))
    distinct_amounts = deals.groupBy(*PERIOD).agg(F.sum_distinct(money(F.col("deal_amount"))).alias("c"))
    m = bonus.join(summary, PERIOD, "full").join(distinct_amounts, PERIOD, "full")
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    return m.select(
        *PERIOD,
        as_double(a).alias("booking_bonus_basis"),
        as_double(b).alias("booking_summary_basis"),
        as_double(c).alias("booking_distinct_amounts"),
        (~(a.eqNullSafe(b) & b.eqNullSafe(c))).alias("differs"),
    )


def channel_bookings(deals: DataFrame) -> DataFrame:
    """Per period and channel: distinct deals, booking and recurring booking, each deal once.

    Channel compares exactly; NULL and '' are separate groups.
    """
    keys = [*PERIOD, "channel"]
    u = deals.select(*keys, *BONUS_DEAL_KEY).distinct()
    return u.groupBy(*keys).agg(
        F.count_distinct("deal_id").alias("deals"),
        as_double(sum_money(F.col("deal_amount"))).alias("booking"),
        as_double(F.coalesce(
            F.sum(F.when(F.col("is_recurring_business"), money(F.col("deal_amount")))), dec(0)
        )).alias("recurring_booking"),
    )


def period_list(periods: DataFrame) -> list[tuple[int, int]]:
    """The distinct ``(year, quarter)`` pairs of a period spine, on the driver.

    Spines come from the fixed-size calendar table or an explicit list, so
    the collected list is bounded (four entries per calendar year).
    """
    rows = periods.select("year", "quarter").distinct().collect()
    return sorted((int(r[0]), int(r[1])) for r in rows if r[0] is not None and r[1] is not None)


def with_periods(df: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Each row of ``df`` once per listed period (``year``, ``quarter`` added), without a join."""
    items = [F.struct(F.lit(y).cast("bigint").alias("year"), F.lit(q).cast("bigint").alias("quarter"))
             for y, q in periods]
    arr = F.array(*items) if items else F.array().cast("array<struct<year:bigint,quarter:bigint>>")
    return df.select("*", F.inline(arr))


def active_periods(time_master: DataFrame) -> DataFrame:
    return time_master.where(F.coalesce(F.col("active"), F.lit(False))).select(*PERIOD).distinct()


def period_literal_frame(spark, periods) -> DataFrame:
    """A spine of explicit ``(year, quarter)`` pairs given by the caller."""
    return spark.createDataFrame([(int(y), int(q)) for y, q in periods], "year bigint, quarter bigint")



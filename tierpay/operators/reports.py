"""Review reports over the typed tables, one per finance or delivery listing.

Reports that join facts to the consultant master aggregate the facts first
(one row per consultant and period), then join the master reduced to one row
per ``(id, name, plan)`` with its multiplicity ``m``. An id listed ``m``
times in the master multiplies its rows exactly as a row-level join would,
without shuffling every fact row through the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.functions.numbers import (
    as_double, dec, hours, money, plain_number, ratio_half_up, round_half_up, sum_hours, sum_money, times_count,
)
from tierpay.operators.company import period_list, with_periods
from tierpay.operators.individual import eligible_consultants
from tierpay.rules import DELIVERY, HOURS_TIER_LABELS, HYBRID, SALES, TCV_TIER_LABELS

PERIOD = ["year", "quarter"]
IDENTITY = ["consultant_id", "consultant_name", "plan_type"]


def master_multiplicity(master: DataFrame) -> DataFrame:
    """Master reduced to ``(id, name, plan)`` with the number of rows ``m`` behind each."""
    return master.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("m"))


def consultant_roster(master: DataFrame) -> DataFrame:
    """Every master row unchanged, by plan (NULL first) then name, byte order."""
    return master.orderBy(F.col("plan_type").asc_nulls_first(), F.col("consultant_name").asc_nulls_first())


def consultant_status(master: DataFrame) -> DataFrame:
    """Status listing: the five master columns, no flag filter, by plan then name."""
    return consultant_roster(master.select(*IDENTITY, "eligible_for_comp", "active"))


def tcv_by_consultant(deals: DataFrame) -> DataFrame:
    """Per consultant and period (no master join): distinct deals and credited value."""
    return (
        deals.groupBy("consultant_id", *PERIOD)
        .agg(F.count_distinct("deal_id").alias("deals_participated"),
             as_double(sum_money(F.col("deal_amount"))).alias("tcv_total"))
        .orderBy("year", "quarter", F.col("tcv_total").desc_nulls_last())
    )


def _hours_by_consultant(report: DataFrame, master: DataFrame, with_weeks: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(hours(F.col("logged_hours"))).alias("h"),
        F.count("logged_hours").alias("hn"),
    ]
    if with_weeks:
        aggs += [F.min("week_start_date").alias("first_week"), F.max("week_end_date").alias("last_week")]
    per = report.groupBy("consultant_id", *PERIOD).agg(*aggs)
    j = per.join(master_multiplicity(master), "consultant_id")
    m = F.col("m")
    g = j.groupBy(*IDENTITY, *PERIOD).agg(
        F.sum(F.col("rows") * m).alias("weeks_reported"),
        F.sum(times_count(F.col("h"), m)).alias("h"),
        F.sum(F.col("hn") * m).alias("hn"),
        *([F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week")] if with_weeks else []),
    )
    cols = [
        *IDENTITY, *PERIOD, F.col("weeks_reported").cast(T.LongType()).alias("weeks_reported"),
        as_double(F.round(F.col("h"), 6)).alias("total_hours"),
        ratio_half_up(F.col("h"), F.col("hn"), 1).alias("avg_hours_per_week"),
    ]
    if with_weeks:
        cols += ["first_week", "last_week"]
    return g.select(*cols).orderBy(F.col("total_hours").desc_nulls_last())


def hours_by_consultant(report: DataFrame, master: DataFrame) -> DataFrame:
    """Per master consultant and period: time rows, total hours, mean hours per row (1 dp)."""
    return _hours_by_consultant(report, master, with_weeks=False)


def hours_detail(report: DataFrame, master: DataFrame) -> DataFrame:
    """``hours_by_consultant`` plus the first week start and last week end reported."""
    return _hours_by_consultant(report, master, with_weeks=True)


ASSIGNMENT_GROUP = ["year", "quarter", "project_id", "consultant_id", "project_name", "assigned_sow_hours"]


def pair_hours(report: DataFrame) -> DataFrame:
    """Hours per (project, consultant) over all periods: exact sum, NULL when no hours."""
    return report.groupBy("project_id", "consultant_id").agg(F.sum(hours(F.col("logged_hours"))).alias("pair_h"))


def strict_least(a: Column, b: Column) -> Column:
    """The lesser of two values, NULL if either is NULL."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def project_hours_vs_sow(projects: DataFrame, report: DataFrame) -> DataFrame:
    """Per assignment group: hours of the pair from any period against the SOW.

    Each assignment row pairs with all the pair's hour rows, so a group of k
    rows logs ``k × pair hours``.
    """
    groups = projects.groupBy(*ASSIGNMENT_GROUP).agg(F.count(F.lit(1)).alias("k"))
    j = groups.join(pair_hours(report), ["project_id", "consultant_id"], "left")
    logged = as_double(F.round(times_count(F.col("pair_h"), F.col("k")), 6))
    return j.select(
        *ASSIGNMENT_GROUP,
        logged.alias("hours_logged"),
        strict_least(logged, F.col("assigned_sow_hours")).alias("effective_hours"),
    ).orderBy("consultant_id", "project_id")


def sow_status(projects: DataFrame, master: DataFrame, report: DataFrame) -> DataFrame:
    """Per assignment group with the consultant's name: hours against SOW and a warning text."""
    group = ["year", "quarter", "project_id", "consultant_id", "project_name", "assigned_sow_hours"]
    groups = projects.groupBy(*group).agg(F.count(F.lit(1)).alias("k"))
    names = master.groupBy("consultant_id", "consultant_name").agg(F.count(F.lit(1)).alias("m"))
    j = groups.join(names, "consultant_id").join(pair_hours(report), ["project_id", "consultant_id"], "left")
    logged_dec = F.coalesce(F.round(times_count(F.col("pair_h"), F.col("k") * F.col("m")), 6), dec(0))
    sow = F.col("assigned_sow_hours")
    over = logged_dec > sow.cast("decimal(38,12)")
    excess = as_double(logged_dec - sow.cast("decimal(38,12)"))
    out = j.select(
        "year", "quarter", "project_id", "consultant_id", "consultant_name", "project_name",
        "assigned_sow_hours",
        as_double(logged_dec).alias("hours_logged"),
        F.when(sow.isNotNull(), F.least(as_double(logged_dec), sow)).alias("effective_hours"),
        F.when(F.coalesce(over, F.lit(False)),
               F.concat(F.lit("OVER SOW by "), plain_number(excess), F.lit(" hours")))
        .otherwise(F.lit("Within SOW limits")).alias("sow_status"),
    )
    return out.orderBy("consultant_id", "project_id")


def satisfaction_listing(surveys: DataFrame) -> DataFrame:
    """Every survey row, by period then stars descending (NULL last)."""
    return surveys.orderBy("year", "quarter", F.col("satisfaction_stars").desc_nulls_last())


def _sorted_text(items: Column) -> Column:
    return F.transform(F.array_sort(items), lambda x: x["text"])


def tcv_detail(deals: DataFrame, master: DataFrame) -> DataFrame:
    """Per master consultant and period: credited TCV, recurring part and the deals behind it.

    Items read ``<deal name> ($<amount>) - <participation>``, largest amount
    first then by text; items with a NULL part are left out.
    """
    amount = money(F.col("deal_amount"))
    item = F.concat(F.col("deal_name"), F.lit(" ($"), plain_number(F.col("deal_amount")), F.lit(") - "),
                    F.col("participation_type"))
    # Ids absent from the master (such as the UNKNOWN placeholder) drop out before their lists are built.
    listed = deals.join(master.select("consultant_id").distinct(), "consultant_id", "left_semi")
    per = listed.groupBy("consultant_id", *PERIOD).agg(
        F.count_distinct("deal_id").alias("deals_participated"),
        F.sum(amount).alias("tcv"),
        F.sum(F.when(F.col("is_recurring_business"), amount).otherwise(dec(0))).alias("rec"),
        F.collect_list(F.when(item.isNotNull(), F.struct((-amount).alias("k"), item.alias("text")))).alias("items"),
    )
    j = per.join(master_multiplicity(master), "consultant_id")
    m = F.col("m")
    repeated = F.flatten(F.transform(_sorted_text(F.col("items")), lambda x: F.array_repeat(x, m.cast("int"))))
    return j.select(
        *IDENTITY, *PERIOD, "deals_participated",
        as_double(F.col("tcv") * m).alias("tcv_individual"),
        as_double(F.col("rec") * m).alias("recurring_tcv"),
        F.when(F.size("items") > 0, F.array_join(repeated, "; ")).alias("deals_detail"),
    ).orderBy(F.col("tcv_individual").desc_nulls_last())


def deal_participants(deals: DataFrame) -> DataFrame:
    """Per deal variant and period: its value and the participants, collaborators first."""
    ptype = F.col("participation_type")
    prefix = (F.when(ptype == "Owner", F.lit("OWNER: ")).when(ptype == "Collaborator", F.lit("COLLAB: "))
              .otherwise(F.lit("OTHER: ")))
    key = F.struct(ptype.isNotNull().alias("has_type"), F.coalesce(ptype, F.lit("")).alias("type"),
                   F.col("consultant_id").alias("id"),
                   F.concat(prefix, F.col("consultant_id")).alias("text"))
    g = deals.groupBy("deal_id", "deal_name", "deal_amount", *PERIOD).agg(
        F.collect_list(key).alias("items"), F.count(F.lit(1)).alias("participant_count"),
    )
    return g.select(
        "deal_id", "deal_name", "year", "quarter",
        F.concat(F.lit("$"), plain_number(F.col("deal_amount"))).alias("deal_value"),
        F.array_join(_sorted_text(F.col("items")), ", ").alias("participants"),
        "participant_count", "deal_amount",
    ).orderBy(F.col("participant_count").desc(), F.col("deal_amount").desc_nulls_last()).drop("deal_amount")


def _commission_text(tcv: Column, rate: str) -> Column:
    return F.round(tcv * dec(rate), 0).cast(T.LongType()).cast(T.StringType())


def executive_summary(master: DataFrame, deals: DataFrame, report: DataFrame, time_master: DataFrame) -> DataFrame:
    """Per eligible consultant × period: TCV, deals, all hours and the expected primary tier.

    The hours tier reads all logged hours, assigned or not, unlike the bonus,
    which counts matched project hours only.
    """
    periods = period_list(time_master)
    tcv = deals.groupBy("consultant_id", *PERIOD).agg(
        sum_money(F.col("deal_amount")).alias("tcv"), F.count_distinct("deal_id").alias("deals_count"))
    hrs = report.groupBy("consultant_id", *PERIOD).agg(sum_hours(F.col("logged_hours")).alias("h"))
    # The period spine comes from the fixed-size calendar table, so it is attached per row.
    base = (with_periods(eligible_consultants(master), periods)
            .join(tcv, ["consultant_id", *PERIOD], "left").join(hrs, ["consultant_id", *PERIOD], "left"))
    plan = F.col("plan_type")
    t = F.coalesce(F.col("tcv"), dec(0))
    h = F.coalesce(F.col("h"), dec(0))
    *tcv_steps, tcv_floor = TCV_TIER_LABELS
    sales = None
    for threshold, rate, prefix in tcv_steps:
        text = F.concat(F.lit(prefix), _commission_text(t, rate), F.lit(" commission"))
        cond = t >= dec(threshold)
        sales = F.when(cond, text) if sales is None else sales.when(cond, text)
    sales = sales.otherwise(F.lit(tcv_floor))

    def hours_label(plan_name):
        *steps, floor = HOURS_TIER_LABELS[plan_name]
        out = None
        for threshold, strict, text in steps:
            cond = h > dec(threshold) if strict else h >= dec(threshold)
            out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
        return out.otherwise(F.lit(floor))

    hybrid, delivery = hours_label(HYBRID), hours_label(DELIVERY)
    label = F.when(plan == SALES, sales).when(plan == HYBRID, hybrid).when(plan == DELIVERY, delivery)
    return base.select(
        *IDENTITY, *PERIOD,
        as_double(t).alias("tcv"),
        F.coalesce(F.col("deals_count"), F.lit(0)).cast(T.LongType()).alias("deals_count"),
        F.when(plan.isin(HYBRID, DELIVERY), as_double(h)).alias("hours_logged"),
        label.alias("expected_primary_bonus"),
    ).orderBy(F.col("plan_type").asc_nulls_first(), F.col("tcv").desc(), F.col("hours_logged").desc_nulls_last())


def table_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``table_name, total_rows`` for each named frame, by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
             for name, df in sorted(frames.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


PAYOUT_ROUNDED = [
    ("company_booking_bonus", "company_bonus"), ("recurring_business_bonus", "recurring_bonus"),
    ("individual_commission", "tcv_commission"), ("project_hours", "project_hrs"),
]
PAYOUT_TAIL = [
    ("utilization_bonus", "utilization_bonus"), ("efficiency_bonus", "efficiency_bonus"),
    ("timeline_bonus", "timeline_bonus"), ("customer_satisfaction_bonus", "satisfaction_bonus"),
    ("mbo_bonus", "mbo_bonus"), ("total_bonus", "total_bonus"),
]


def payout_report(results: DataFrame) -> DataFrame:
    """Rounded payout sheet per result row, by period, plan and total descending."""
    cols = ["consultant_id", "consultant_name", "plan_type", "year", "quarter"]
    cols += [round_half_up(F.col(src), 0).alias(dst) for src, dst in PAYOUT_ROUNDED]
    cols += [round_half_up(F.col("project_hours_percentage"), 1).alias("efficiency_pct")]
    cols += [round_half_up(F.col(src), 0).alias(dst) for src, dst in PAYOUT_TAIL]
    return results.select(*cols).orderBy(
        "year", "quarter", F.col("plan_type").asc_nulls_first(), F.col("total_bonus").desc_nulls_last())


def tcv_by_participation(deals: DataFrame) -> DataFrame:
    """Per consultant and period: credited value and distinct deals as owner and as collaborator.

    Shows how much of a consultant's commission base comes from deals others
    own; rows of other participation types count in neither split.
    """
    amount = money(F.col("deal_amount"))
    ptype = F.col("participation_type")
    g = deals.groupBy("consultant_id", *PERIOD).agg(
        F.sum(F.when(ptype == "Owner", amount)).alias("owner"),
        F.sum(F.when(ptype == "Collaborator", amount)).alias("collab"),
        F.count_distinct(F.when(ptype == "Owner", F.col("deal_id"))).alias("owner_deals"),
        F.count_distinct(F.when(ptype == "Collaborator", F.col("deal_id"))).alias("collaborator_deals"),
    )
    return g.select(
        "consultant_id", *PERIOD,
        as_double(F.coalesce(F.col("owner"), dec(0))).alias("owner_tcv"),
        as_double(F.coalesce(F.col("collab"), dec(0))).alias("collaborator_tcv"),
        "owner_deals", "collaborator_deals",
    )


def deal_delivery_value(deals: DataFrame, projects: DataFrame, report: DataFrame) -> DataFrame:
    """Each deal's value against the work delivered on it: people assigned, contracted and logged hours, revenue per hour.

    A deal counts once at its largest amount, and an assignment (project and
    consultant) once per deal at its largest SOW. Logged hours are those of the
    assigned pairs in all periods; a pair assigned to two deals counts for both.
    Every table is reduced to its key before it is joined, so a project with
    most of the hours is one row by then.
    """
    pair = ["project_id", "consultant_id"]
    value = deals.groupBy("deal_id").agg(F.max("deal_amount").alias("deal_amount"))
    assigned = projects.where(F.col("deal_id").isNotNull()).groupBy("deal_id", *pair).agg(F.max("assigned_sow_hours").alias("sow"))
    logged = report.groupBy(*pair).agg(F.sum(hours(F.col("logged_hours"))).alias("logged"))
    work = assigned.join(logged, pair, "left").groupBy("deal_id").agg(
        F.count_distinct("consultant_id").alias("people"), sum_hours(F.col("sow")).alias("sow"), F.round(F.sum("logged"), 6).alias("logged"))
    out = value.join(work, "deal_id", "left").select(
        "deal_id", "deal_amount", F.coalesce("people", F.lit(0)).alias("people"),
        F.coalesce(as_double(F.col("sow")), F.lit(0.0)).alias("sow_hours"), F.coalesce(as_double(F.col("logged")), F.lit(0.0)).alias("logged_hours"))
    return out.withColumn("revenue_per_hour", F.when(F.col("logged_hours") > 0, F.col("deal_amount") / F.col("logged_hours")))

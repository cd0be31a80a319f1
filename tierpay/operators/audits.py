"""Data-quality audits that explain why a payout looks wrong.

Each audit aggregates its fact table by the audited key first, so hot keys
(``UNKNOWN``, ``PROJ_UNKNOWN``) are combined map-side. Distinct counts are
taken over structs, so that NULL counts as a value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.functions.numbers import as_double, hours, sum_hours
from tierpay.operators.company import active_periods, period_list, with_periods
from tierpay.operators.individual import eligible_consultants
from tierpay.rules import DELIVERY, HYBRID, PLANS
from tierpay.sources.payloads import deal_records, time_entry_records

PERIOD = ["year", "quarter"]
UNKNOWN_CONSULTANT = "UNKNOWN"
UNKNOWN_PROJECT = "PROJ_UNKNOWN"


def distinct_values(*cols: str) -> Column:
    """Number of distinct values of the columns, NULL counted as a value."""
    return F.count_distinct(F.struct(*cols))


def unassigned_hours(report: DataFrame, projects: DataFrame) -> DataFrame:
    """Per consultant and period: hours on projects the consultant is never assigned to."""
    pairs = projects.select("project_id", "consultant_id").distinct().withColumn("assigned", F.lit(True))
    per = report.groupBy("consultant_id", "project_id", *PERIOD).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hours(F.col("logged_hours"))).alias("h"))
    j = per.join(pairs, ["project_id", "consultant_id"], "left")
    un = F.col("assigned").isNull()
    g = j.groupBy("consultant_id", *PERIOD).agg(
        F.sum(F.when(un, F.col("rows")).otherwise(F.lit(0))).alias("unassigned_rows"),
        F.round(F.coalesce(F.sum(F.when(un, F.col("h"))), F.lit(0)), 6).alias("uh"),
        F.round(F.sum("h"), 6).alias("th"),
    ).where(F.col("unassigned_rows") > 0)
    return g.select(
        "consultant_id", *PERIOD, F.col("unassigned_rows").cast(T.LongType()).alias("unassigned_rows"),
        as_double(F.col("uh")).alias("unassigned_hours"), as_double(F.col("th")).alias("total_hours"),
        F.when(F.col("th") != 0, as_double(F.col("uh")) / as_double(F.col("th"))).alias("unassigned_share"),
    )


def unknown_id_share(report: DataFrame, deals: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per fact table and period: rows carrying the placeholder consultant or project id."""
    def count_eq(col: str, value: str) -> Column:
        return F.count_if(F.col(col) == F.lit(value)).cast(T.LongType())

    none = F.lit(None).cast(T.LongType())
    r = report.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("total_rows"),
                                    count_eq("consultant_id", UNKNOWN_CONSULTANT).alias("unknown_consultant_rows"),
                                    count_eq("project_id", UNKNOWN_PROJECT).alias("unknown_project_rows"))
    d = deals.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("total_rows"),
                                   count_eq("consultant_id", UNKNOWN_CONSULTANT).alias("unknown_consultant_rows"),
                                   none.alias("unknown_project_rows"))
    s = surveys.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("total_rows"),
                                     none.alias("unknown_consultant_rows"),
                                     count_eq("project_id", UNKNOWN_PROJECT).alias("unknown_project_rows"))
    cols = ["source_table", *PERIOD, "total_rows", "unknown_consultant_rows", "unknown_project_rows"]
    return (r.withColumn("source_table", F.lit("consultant_report")).select(*cols)
            .unionByName(d.withColumn("source_table", F.lit("deals_report")).select(*cols))
            .unionByName(s.withColumn("source_table", F.lit("customer_satisfaction")).select(*cols)))


def orphan_consultant_ids(master: DataFrame, deals: DataFrame, report: DataFrame, projects: DataFrame) -> DataFrame:
    """Consultant ids used in a fact table that the master does not list."""
    known = master.select("consultant_id").distinct()
    parts = []
    for name, df in (("deals_report", deals), ("consultant_report", report), ("consultant_projects_master", projects)):
        counts = df.groupBy("consultant_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(known, "consultant_id", "left_anti")
                     .select("consultant_id", F.lit(name).alias("source_table"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_time_entries(report: DataFrame) -> DataFrame:
    """Report ids stored more than once, how many versions exist and the hours double counting adds."""
    cols = report.columns
    # Most ids occur once: find the repeated ones with a cheap count, then build
    # the per-id value sets only for those rows.
    repeated = report.groupBy("report_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    g = report.join(repeated.select("report_id"), "report_id", "left_semi").groupBy("report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        distinct_values(*cols).alias("versions"),
        distinct_values("logged_hours").alias("hour_values"),
        F.sum(hours(F.col("logged_hours"))).alias("h"),
        F.max(hours(F.col("logged_hours"))).alias("hmax"),
    ).where(F.col("copies") > 1)
    return g.select(
        "report_id", "copies", "versions", (F.col("hour_values") > 1).alias("hours_differ"),
        as_double(F.round(F.col("h") - F.col("hmax"), 6)).alias("extra_hours"),
    )


def duplicate_assignments(projects: DataFrame) -> DataFrame:
    """Project and consultant pairs listed more than once, across all periods."""
    g = projects.groupBy("project_id", "consultant_id").agg(
        F.count(F.lit(1)).alias("listings"),
        distinct_values(*PERIOD).alias("periods"),
        distinct_values(*projects.columns).alias("versions"),
    ).where(F.col("listings") > 1)
    return g.select("project_id", "consultant_id", "listings", "periods", (F.col("versions") == 1).alias("identical"))


def deal_amount_conflicts(deals: DataFrame) -> DataFrame:
    """Deals whose participant rows disagree on amount, flag, name, close date or period."""
    g = deals.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_values("deal_amount").alias("amounts"),
        distinct_values("is_recurring_business").alias("flags"),
        distinct_values("deal_name").alias("names"),
        distinct_values("close_date").alias("dates"),
        distinct_values(*PERIOD).alias("periods"),
    )
    return g.where((F.col("amounts") > 1) | (F.col("flags") > 1) | (F.col("names") > 1)
                   | (F.col("dates") > 1) | (F.col("periods") > 1))


def master_plan_conflicts(master: DataFrame) -> DataFrame:
    """Master ids listed more than once, and ids with a plan outside the three known plans."""
    known = F.col("plan_type").isin(*PLANS)
    g = master.groupBy("consultant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_values("plan_type").alias("plans"),
        F.max(~F.coalesce(known, F.lit(False))).alias("unknown"),
    )
    issues = F.filter(F.array(F.when(F.col("rows") > 1, F.lit("duplicate_id")),
                              F.when(F.col("unknown"), F.lit("unknown_plan"))), lambda x: x.isNotNull())
    return g.select("consultant_id", F.explode(issues).alias("issue"), "rows", "plans")


def inactive_eligible_consultants(master: DataFrame, deals: DataFrame, report: DataFrame,
                                  time_master: DataFrame) -> DataFrame:
    """Eligible, active consultants with neither deals nor hours in an active period."""
    people = eligible_consultants(master).groupBy("consultant_id").agg(F.min("plan_type").alias("plan_type"))
    # Active periods come from the fixed-size calendar table, so they are attached per row.
    grid = with_periods(people, period_list(active_periods(time_master)))
    keys = ["consultant_id", *PERIOD]
    with_deals = deals.select(*keys).distinct()
    with_hours = report.select(*keys).distinct()
    out = grid.join(with_deals, keys, "left_anti").join(with_hours, keys, "left_anti")
    return out.select("consultant_id", "year", "quarter", "plan_type")


def missing_timesheet_weeks(spark, master: DataFrame, report: DataFrame, time_master: DataFrame) -> DataFrame:
    """Mondays of active periods (up to the latest reported week) with no time from an
    eligible Hybrid or Delivery consultant.

    The Mondays are few (about 13 per period of a fixed calendar table), so
    they are computed on the driver and exploded per consultant; the fact
    side is reduced to distinct (consultant, week) before the anti-join.
    """
    latest = report.agg(F.max("week_start_date").alias("d")).first()["d"]
    spans = active_periods_bounds(time_master)
    mondays = sorted({d for start, end in spans for d in _mondays(start, end) if latest is not None and d <= latest})
    people = eligible_consultants(master).where(F.col("plan_type").isin(HYBRID, DELIVERY)) \
        .select("consultant_id").distinct()
    weeks = F.array(*[F.lit(d) for d in mondays]) if mondays else F.array().cast("array<date>")
    grid = people.select("consultant_id", F.explode(weeks).alias("week_start_date"))
    seen = report.select("consultant_id", "week_start_date").distinct()
    return grid.join(seen, ["consultant_id", "week_start_date"], "left_anti")


def active_periods_bounds(time_master: DataFrame) -> list:
    rows = time_master.where(F.coalesce(F.col("active"), F.lit(False))) \
        .select("start_quarter_date", "end_quarter_date").distinct().collect()
    return [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]


def _mondays(start: _dt.date, end: _dt.date):
    d = start + _dt.timedelta(days=(7 - start.weekday()) % 7)
    while d <= end:
        yield d
        d += _dt.timedelta(days=7)


def projects_at_risk(projects: DataFrame, report: DataFrame, as_of) -> DataFrame:
    """Unfinished assignments past their planned end or over their SOW hours as of a date."""
    open_rows = projects.where(F.col("actual_end_date").isNull()).groupBy("project_id", "consultant_id").agg(
        F.max("planned_end_date").alias("planned_end"), F.max("assigned_sow_hours").alias("sow"))
    h = report.groupBy("project_id", "consultant_id").agg(sum_hours(F.col("logged_hours")).alias("h"))
    j = open_rows.join(h, ["project_id", "consultant_id"], "left")
    logged = as_double(F.coalesce(F.col("h"), F.lit(0)))
    overdue = F.coalesce(F.col("planned_end") < F.lit(as_of).cast(T.DateType()), F.lit(False))
    over = F.coalesce(logged > F.col("sow"), F.lit(False))
    out = j.select("project_id", "consultant_id", "planned_end", "sow", logged.alias("hours_logged"),
                   overdue.alias("overdue"), over.alias("over_sow"))
    return out.where(F.col("overdue") | F.col("over_sow"))


def weekly_timesheet_completeness(report: DataFrame, standard_hours: float = 40.0) -> DataFrame:
    """Hours per consultant and week (across quarters), flagging weeks under the standard."""
    g = report.groupBy("consultant_id", "week_start_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(sum_hours(F.col("logged_hours")), F.lit(0)).alias("h"))
    return g.select("consultant_id", "week_start_date", "entries", as_double(F.col("h")).alias("hours"),
                    (F.col("h") < F.lit(standard_hours)).alias("under_standard"))


def project_hours_by_period(report: DataFrame) -> DataFrame:
    """Hours per project and period with entries and distinct people logging."""
    g = report.groupBy("project_id", *PERIOD).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(sum_hours(F.col("logged_hours")), F.lit(0)).alias("h"),
        F.count_distinct("consultant_id").alias("consultants"))
    return g.select("project_id", *PERIOD, "entries", as_double(F.col("h")).alias("hours"), "consultants")


def lookup_rule_gaps(time_pages: DataFrame, deal_pages: DataFrame, collaborators: DataFrame, rules: DataFrame) -> DataFrame:
    """Landed e-mails and CRM ids without an exactly equal lookup rule: ``rule_set, key, records, suggested_id``.

    ``records`` counts the distinct time entries or won deals that name the key.
    ``suggested_id`` is the consultant of the rules whose key differs only in
    case or outer blanks, if these rules agree. Keys are reduced to one row
    each before they meet the rules, so a key in most records costs no more
    than a rare one.
    """
    entries = time_entry_records(time_pages).select(F.lit("email").alias("rule_set"), F.col("email").alias("key"), F.col("entry_id").alias("record"))
    won = deal_records(deal_pages).where("dealstage = 'closedwon'").select(F.col("deal_id").alias("record"), F.col("hubspot_owner_id").alias("key"))
    named = collaborators.select(F.col("id").alias("record"), F.explode(F.split("properties.deal_collaborators", ";")).alias("key")) \
        .select("record", F.trim("key").alias("key")).where("key <> ''").join(won.select("record").distinct(), "record", "left_semi")
    owners = won.select("record", "key").unionByName(named).select(F.lit("owner").alias("rule_set"), "key", "record")
    keys = entries.unionByName(owners).where(F.col("key").isNotNull()).distinct().groupBy("rule_set", "key").agg(F.count("record").alias("records"))
    plain = F.lower(F.trim("key"))
    alike = rules.where(F.col("rule_set").isin("email", "owner")).groupBy("rule_set", plain.alias("plain")).agg(
        F.when(F.min("value") == F.max("value"), F.min("value")).alias("suggested_id"))
    return keys.join(rules.select("rule_set", "key"), ["rule_set", "key"], "left_anti").withColumn("plain", plain) \
        .join(alike, ["rule_set", "plain"], "left").select("rule_set", "key", "records", "suggested_id")

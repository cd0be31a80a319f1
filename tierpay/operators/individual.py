"""Per-consultant metrics that feed the individual bonus components.

Fact tables are aggregated to one row per consultant and period before any
join, so a hot key (the ``UNKNOWN`` consultant or ``PROJ_UNKNOWN`` project)
is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.numbers import as_double, hours, money, sum_hours, sum_money, times_count

PERIOD = ["year", "quarter"]
CONSULTANT_PERIOD = ["consultant_id", "year", "quarter"]


def eligible_consultants(master: DataFrame, *further: str) -> DataFrame:
    """Master rows eligible for compensation and active; a NULL flag excludes.

    Rows are kept as they are: an id listed twice yields two rows. ``further``
    names columns to keep besides id, name and plan.
    """
    keep = F.coalesce(F.col("eligible_for_comp"), F.lit(False)) & F.coalesce(F.col("active"), F.lit(False))
    return master.where(keep).select("consultant_id", "consultant_name", "plan_type", *further)


def individual_tcv_exact(deals: DataFrame) -> DataFrame:
    """Per consultant and period: decimal TCV (owners and collaborators at full amount)."""
    return deals.groupBy(*CONSULTANT_PERIOD).agg(
        sum_money(F.col("deal_amount")).alias("tcv"),
        F.count(F.lit(1)).alias("deal_rows"),
        F.count_distinct("deal_id").alias("deals"),
    )


def individual_tcv(deals: DataFrame) -> DataFrame:
    """Contract value credited per consultant and period, every row at full amount."""
    return individual_tcv_exact(deals).select(
        *CONSULTANT_PERIOD, as_double(F.col("tcv")).alias("tcv_total"), "deal_rows"
    )


def assignment_multiplicity(projects: DataFrame) -> DataFrame:
    """``n(project, consultant)``: assignment rows per pair over all periods."""
    return projects.groupBy("project_id", "consultant_id").agg(F.count(F.lit(1)).alias("n"))


def project_utilization_exact(report: DataFrame, projects: DataFrame) -> DataFrame:
    """Per consultant and period: matched project hours (× n) and all hours, in decimals.

    Hours are first summed per (consultant, project, period), then joined to
    the assignment multiplicity, so duplicate pairs multiply hours exactly as
    the bonus rules count them and skewed keys collapse before the shuffle.
    """
    per_project = report.groupBy("consultant_id", "project_id", *PERIOD).agg(
        F.sum(hours(F.col("logged_hours"))).alias("h")
    )
    n = assignment_multiplicity(projects)
    j = per_project.join(n, ["project_id", "consultant_id"], "left")
    return j.groupBy(*CONSULTANT_PERIOD).agg(
        F.round(F.sum(times_count(F.col("h"), F.col("n"))), 6).alias("project_hours"),
        F.round(F.sum("h"), 6).alias("total_quarter_hours"),
        F.max(F.col("n").isNotNull()).alias("matched"),
    )


def project_utilization(report: DataFrame, projects: DataFrame) -> DataFrame:
    """Per consultant and period with at least one assigned row: project and all hours."""
    u = project_utilization_exact(report, projects).where("matched")
    return u.select(
        *CONSULTANT_PERIOD,
        as_double(F.col("project_hours")).alias("project_hours"),
        as_double(F.col("total_quarter_hours")).alias("total_quarter_hours"),
    )


def timeline_counts(projects: DataFrame) -> DataFrame:
    """Per consultant and period: finished assignments and those finished on time."""
    return projects.where(F.col("actual_end_date").isNotNull()).groupBy(*CONSULTANT_PERIOD).agg(
        F.count(F.lit(1)).alias("completed_projects"),
        F.count_if(F.coalesce(F.col("actual_end_date") <= F.col("planned_end_date"), F.lit(False)))
        .alias("on_time_projects"),
    )


def timeline_adherence(projects: DataFrame) -> DataFrame:
    """Finished assignments per consultant and period and the unrounded on-time percent."""
    c = timeline_counts(projects)
    return c.select(
        *CONSULTANT_PERIOD, "completed_projects", "on_time_projects",
        (F.col("on_time_projects") / F.col("completed_projects") * F.lit(100.0)).alias("timeline_adherence_pct"),
    )


__all__ = [
    "eligible_consultants", "individual_tcv", "individual_tcv_exact", "project_utilization",
    "project_utilization_exact", "timeline_adherence", "timeline_counts", "assignment_multiplicity",
    "money", "sum_hours", "sum_money",
]

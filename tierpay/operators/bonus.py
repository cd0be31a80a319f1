"""Quarterly bonus calculation: eight components per eligible consultant and period.

Plan of the job: the eligible consultants are paired with the company
metrics of every requested period (a handful of rows, broadcast), then
left-joined to three per-consultant aggregates that are all hash-partitioned
on ``(consultant_id, year, quarter)``, so the joins reuse one partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.functions.numbers import as_double, dec, exceeds_share, ratio_half_up
from tierpay.operators.company import PERIOD, company_metrics, with_periods
from tierpay.operators.company import period_list as _period_list
from tierpay.operators.individual import (
    eligible_consultants, individual_tcv_exact, project_utilization_exact, timeline_counts,
)
from tierpay.rules import DELIVERY, DEFAULT_RULES, HYBRID, SALES, BonusRules
from tierpay.sources.schemas import QUARTERLY_BONUS_RESULTS

RESULT_COLUMNS = QUARTERLY_BONUS_RESULTS.fieldNames()
CONSULTANT_PERIOD = ["consultant_id", "year", "quarter"]


def _by_plan(plan: Column, amounts: dict, otherwise=None) -> Column:
    """``CASE plan WHEN ... END`` over exact plan names; other plans get ``otherwise``."""
    expr = None
    for name, amount in amounts.items():
        cond = plan == F.lit(name)
        expr = F.when(cond, F.lit(amount)) if expr is None else expr.when(cond, F.lit(amount))
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr.cast(T.DoubleType())


def _in_periods(df: DataFrame, periods) -> DataFrame:
    """Keep rows of the listed periods (a literal predicate the scan can prune on)."""
    if periods is None:
        return df
    cond = F.lit(False)
    for y, q in periods:
        cond = cond | ((F.col("year") == F.lit(int(y))) & (F.col("quarter") == F.lit(int(q))))
    return df.where(cond)


def sales_commission(plan: Column, tcv: Column, rules: BonusRules) -> Column:
    """Commission on the whole TCV for Sales (first-match rate ladder); 0 for other plans."""
    rate = rules.commission.value(tcv, as_literal=lambda v: dec(v))
    return F.when(plan == F.lit(SALES), tcv * rate).otherwise(dec(0))


def utilization_bonus(plan: Column, project_hours: Column, rules: BonusRules) -> Column:
    """Utilization ladder on matched project hours, per hours plan; 0 otherwise."""
    return (F.when(plan == F.lit(HYBRID), rules.utilization[HYBRID].value(project_hours))
            .when(plan == F.lit(DELIVERY), rules.utilization[DELIVERY].value(project_hours))
            .otherwise(F.lit(0.0)))


def efficiency_bonus(plan: Column, project_hours: Column, total_hours: Column, rules: BonusRules) -> Column:
    """Paid when project hours are at least the efficiency share of all hours (unrounded)."""
    efficient = exceeds_share(project_hours, total_hours, rules.efficiency_share)
    return (F.when((plan == F.lit(HYBRID)) & efficient, F.lit(rules.efficiency_bonus[HYBRID]))
            .when((plan == F.lit(DELIVERY)) & efficient, F.lit(rules.efficiency_bonus[DELIVERY]))
            .otherwise(F.lit(0.0)))


def timeline_bonus(plan: Column, on_time: Column, done: Column, rules: BonusRules) -> Column:
    """Paid when the on-time share of finished assignments reaches the plan's percentage."""
    def reached(p):
        return exceeds_share(on_time * F.lit(100), done, rules.timeline_pct[p])
    return (F.when((plan == F.lit(HYBRID)) & reached(HYBRID), F.lit(rules.timeline_bonus[HYBRID]))
            .when((plan == F.lit(DELIVERY)) & reached(DELIVERY), F.lit(rules.timeline_bonus[DELIVERY]))
            .otherwise(F.lit(0.0)))


def satisfaction_bonus(plan: Column, achieved: Column, rules: BonusRules) -> Column:
    """Per-plan amount when company satisfaction is achieved (NULL for unknown plans), else 0."""
    return F.when(achieved, _by_plan(plan, rules.satisfaction_bonus)).otherwise(F.lit(0.0))


def mbo_bonus(plan: Column, rules: BonusRules) -> Column:
    """Objectives are always marked complete: the plan's amount, NULL for unknown plans."""
    return _by_plan(plan, rules.mbo_bonus)


def bonus_components(base: DataFrame, rules: BonusRules):
    """Apply the plan rules to a frame of identity, company metrics and raw aggregates.

    Returns the frame with the component columns and the expression of the total.
    Expects ``plan_type``, company columns, ``tcv`` (decimal or NULL),
    ``project_hours``/``total_quarter_hours`` (decimal or NULL) and
    ``completed_projects``/``on_time_projects`` (or NULL).
    """
    plan = F.col("plan_type")
    hours_plan = plan.isin(HYBRID, DELIVERY)
    tcv = F.coalesce(F.col("tcv"), dec(0))
    ph = F.coalesce(F.col("project_hours"), dec(0))
    th = F.coalesce(F.col("total_quarter_hours"), dec(0))
    done = F.coalesce(F.col("completed_projects"), F.lit(0))
    on_time = F.coalesce(F.col("on_time_projects"), F.lit(0))
    timeline_pct = F.when(done > 0, on_time / done * F.lit(100.0)).otherwise(F.lit(0.0))
    commission = sales_commission(plan, tcv, rules)
    utilization = utilization_bonus(plan, ph, rules)
    efficiency = efficiency_bonus(plan, ph, th, rules)
    timeline = timeline_bonus(plan, on_time, done, rules)
    satisfaction = satisfaction_bonus(plan, F.col("satisfaction_achieved"), rules)
    mbo = mbo_bonus(plan, rules)

    company = ["company_booking_total", "company_target_achievement_pct", "company_booking_bonus",
               "recurring_business_pct", "recurring_business_bonus"]
    keep = [c for c in base.columns if c not in (
        "tcv", "project_hours", "total_quarter_hours", "completed_projects", "on_time_projects",
        "customer_satisfaction_score", "satisfaction_achieved", *company)]
    components = base.select(
        *keep, *company,
        as_double(tcv).alias("individual_tcv"),
        as_double(commission).alias("individual_commission"),
        F.when(hours_plan, as_double(ph)).alias("project_hours"),
        F.when(hours_plan, as_double(th)).alias("total_quarter_hours"),
        F.when(hours_plan, ratio_half_up(ph * dec(100), th, 2)).alias("project_hours_percentage"),
        utilization.alias("utilization_bonus"),
        efficiency.alias("efficiency_bonus"),
        F.when(hours_plan, timeline_pct).alias("timeline_adherence_percentage"),
        timeline.alias("timeline_bonus"),
        F.coalesce(F.col("customer_satisfaction_score"), F.lit(0.0)).alias("customer_satisfaction_score"),
        satisfaction.alias("customer_satisfaction_bonus"),
        F.lit(True).alias("mbo_completed"),
        mbo.alias("mbo_bonus"),
    )
    total = (
        F.col("company_booking_bonus") + F.col("recurring_business_bonus") + F.col("individual_commission")
        + F.col("utilization_bonus") + F.col("efficiency_bonus") + F.col("timeline_bonus")
        + F.col("customer_satisfaction_bonus") + F.col("mbo_bonus")
    )
    return components, total


def quarterly_bonuses(master: DataFrame, deals: DataFrame, report: DataFrame, projects: DataFrame,
                      surveys: DataFrame, periods: DataFrame, rules: BonusRules = DEFAULT_RULES,
                      as_of=None, period_list=None, period_targets: bool = False,
                      extra_columns: tuple = (), master_by_period: bool = False) -> DataFrame:
    """The 25-column bonus results for every eligible consultant × row of ``periods``.

    ``periods`` is the spine (``year, quarter`` and, with ``period_targets``,
    the period's own booking and recurring targets); it is a handful of rows
    and is collected to pair each consultant with each period without a
    join. The fact scans prune to the spine's periods (or ``period_list``);
    the assignment multiplicity always reads every period, as the rules require.
    ``as_of`` becomes ``calculation_date`` (the current time when omitted).
    ``extra_columns`` keeps further company columns (such as ``company_target``) after the 25.
    With ``master_by_period``, each row of ``master`` holds for its own ``year`` and ``quarter`` only.
    """
    spine = _period_list(periods)
    if period_list is None:
        period_list = spine
    company = company_metrics(periods, _in_periods(deals, period_list), _in_periods(surveys, period_list),
                              rules, period_targets=period_targets)
    eligible = eligible_consultants(master, *PERIOD) if master_by_period else with_periods(eligible_consultants(master), spine)
    tcv = individual_tcv_exact(_in_periods(deals, period_list)).select(*CONSULTANT_PERIOD, "tcv")
    util = project_utilization_exact(_in_periods(report, period_list), projects).select(
        *CONSULTANT_PERIOD,
        F.when(F.col("matched"), F.col("project_hours")).alias("project_hours"),
        F.when(F.col("matched"), F.col("total_quarter_hours")).alias("total_quarter_hours"),
    )
    timeline = timeline_counts(_in_periods(projects, period_list))
    # Company metrics have one row per period of the bounded calendar spine: broadcasting them is safe.
    base = (
        eligible.join(F.broadcast(company), PERIOD)
        .join(tcv, CONSULTANT_PERIOD, "left")
        .join(util, CONSULTANT_PERIOD, "left")
        .join(timeline, CONSULTANT_PERIOD, "left")
    )
    calc = F.current_timestamp() if as_of is None else F.lit(_as_timestamp(as_of))
    components, total = bonus_components(base, rules)
    out = components.select(
        *[total.alias(c) if c == "total_bonus" else calc.cast(T.TimestampType()).alias(c)
          if c == "calculation_date" else F.col(c) for c in RESULT_COLUMNS],
        *[c for c in components.columns if c not in RESULT_COLUMNS and c in extra_columns],
    )
    return out


def _as_timestamp(value):
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


__all__ = ["quarterly_bonuses", "bonus_components", "RESULT_COLUMNS", "PERIOD"]

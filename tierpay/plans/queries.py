"""Named queries over a folder of tables: each takes ``(spark, root)``.

``root`` holds one ``<table>.parquet`` per table. Parameters that a real run
would pass (periods, ``as_of``) default to values derived from the tables
themselves, so every query works on whatever data the folder holds. Queries
that write go to the bonus store named by the session (see ``store_root``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tierpay.operators import audits as _audits
from tierpay.operators import bonus as _bonus
from tierpay.operators import company as _company
from tierpay.operators import graph as _graph
from tierpay.operators import individual as _individual
from tierpay.operators import payouts as _payouts
from tierpay.operators import reports as _reports
from tierpay.operators import stats as _stats
from tierpay.plans import ingest as _ingest
from tierpay.session import checkpoint_root
from tierpay.sources import payloads as _payloads
from tierpay.sources.tables import read_table, tables
from tierpay.streaming import bookings as _bookings
from tierpay.streaming.landing import table_landing

STORE_SETTING = "spark.tierpay.store"


# ---------------------------------------------------------------- parameters


def store_root(spark: SparkSession, root: str) -> str:
    """Store for results computed from ``root``: a folder per input root under ``spark.tierpay.store``.

    A session without that setting stores under its checkpoint directory,
    which the whole cluster shares but the next session does not find again;
    on a cluster a warning says so.
    """
    base = spark.conf.get(STORE_SETTING, None)
    if not base:
        base = f"{checkpoint_root(spark).rstrip('/')}/tierpay-store"
        if not spark.sparkContext.master.startswith("local"):
            warnings.warn(f"later sessions will not find what is stored under {base}: set {STORE_SETTING} to a lasting shared folder", stacklevel=2)
    return f"{base.rstrip('/')}/{hashlib.sha1(root.encode()).hexdigest()[:12]}"


def utc_instant(micros: int | None) -> _dt.datetime | None:
    """Epoch microseconds as a UTC time, whatever the driver's own time zone."""
    return None if micros is None else _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def default_as_of(spark: SparkSession, root: str) -> _dt.datetime:
    """Midnight UTC after the last active period ends: when that period's bonuses are run.

    Reads one aggregate of ``time_master`` (a fixed-size calendar table).
    """
    t = tables(spark, root).time_master
    row = t.where(F.coalesce("active", F.lit(False))).agg(F.max("end_quarter_date").alias("d")).first()
    d = row["d"] if row and row["d"] else _dt.date(1970, 1, 1)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)


def latest_active_period(spark: SparkSession, root: str) -> tuple[int, int]:
    """``(year, quarter)`` of the newest active period in ``time_master``."""
    t = tables(spark, root).time_master
    row = _company.active_periods(t).orderBy(F.col("year").desc(), F.col("quarter").desc()).first()
    return (int(row["year"]), int(row["quarter"])) if row else (1970, 1)


def _results(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """Bonus results the advisor analytics read.

    They are computed from the tables under ``root``, or with ``stored`` read
    as the last bonus runs left them, which is what people were paid.
    """
    if stored:
        return read_table(spark, store_root(spark, root), "quarterly_bonus_results")
    return quarterly_bonuses(spark, root)


def _one_period(spark: SparkSession, root: str, quarter=None, year=None, stored: bool = False) -> DataFrame:
    """Bonus results of one active period, the newest unless both parts are given.

    Every eligible consultant has a row in every active period, so the newest
    row of each lies in the newest period. Stored runs need not cover every
    consultant in the newest period, so with ``stored`` all of them are returned.
    """
    if stored:
        return _results(spark, root, stored)
    if quarter is None or year is None:
        year, quarter = latest_active_period(spark, root)
    t = tables(spark, root)
    period = _company.active_periods(t.time_master).where((F.col("year") == int(year)) & (F.col("quarter") == int(quarter)))
    return _bonus.quarterly_bonuses(
        t.consultant_master, t.deals_report, t.consultant_report, t.consultant_projects_master,
        t.customer_satisfaction, period, as_of=default_as_of(spark, root), period_list=[(int(year), int(quarter))])


# ---------------------------------------------------------------- bonus


def quarterly_bonuses(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bonus results of every eligible consultant in every active period."""
    t = tables(spark, root)
    as_of = default_as_of(spark, root) if as_of is None else as_of
    return _bonus.quarterly_bonuses(
        t.consultant_master, t.deals_report, t.consultant_report, t.consultant_projects_master,
        t.customer_satisfaction, _company.active_periods(t.time_master), as_of=as_of,
    )


def bonus_with_period_targets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What-if: company bonuses and totals with each period's own targets from ``time_master``."""
    t = tables(spark, root)
    as_of = default_as_of(spark, root) if as_of is None else as_of
    spine = t.time_master.where(F.coalesce("active", F.lit(False))).select(
        "year", "quarter", "company_booking_target", "recurring_target_pct")
    r = _bonus.quarterly_bonuses(
        t.consultant_master, t.deals_report, t.consultant_report, t.consultant_projects_master,
        t.customer_satisfaction, spine, as_of=as_of, period_targets=True, extra_columns=("company_target",),
    )
    return r.select(
        "consultant_id", "plan_type", "year", "quarter", "company_target", "company_target_achievement_pct",
        "company_booking_bonus", "recurring_business_bonus", "total_bonus")


def company_metrics_by_period(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``time_master`` period: booking, recurring share, satisfaction, tiers."""
    t = tables(spark, root)
    return _company.company_metrics_by_period(t.time_master, t.deals_report, t.customer_satisfaction)


def individual_tcv(spark: SparkSession, root: str) -> DataFrame:
    """Contract value credited per consultant and period, every row at full amount."""
    return _individual.individual_tcv(tables(spark, root).deals_report)


def project_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per consultant and period with at least one assigned row: project and all hours."""
    t = tables(spark, root)
    return _individual.project_utilization(t.consultant_report, t.consultant_projects_master)


def timeline_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Finished assignments per consultant and period and the unrounded on-time percent."""
    return _individual.timeline_adherence(tables(spark, root).consultant_projects_master)


def eligible_consultants(spark: SparkSession, root: str) -> DataFrame:
    """Master rows eligible for compensation and active; a NULL flag excludes."""
    return _individual.eligible_consultants(tables(spark, root).consultant_master)


def latest_fetch(spark: SparkSession, root: str) -> _dt.datetime:
    """Latest ``fetched_at`` over the landed deal, time-entry and survey documents."""
    t = tables(spark, root)
    parts = [t.deal_pages, t.time_entry_pages, t.survey_responses]
    union = parts[0].select("fetched_at").unionByName(parts[1].select("fetched_at")) \
        .unionByName(parts[2].select("fetched_at"))
    return utc_instant(union.agg(F.unix_micros(F.max("fetched_at")).alias("m")).first()["m"])


# ---------------------------------------------------------------- advisor


def bonus_run_diff(spark: SparkSession, root: str, older=None, newer=None) -> DataFrame:
    """Bonus components that changed between two stored runs of a period, by default its two newest."""
    return _payouts.bonus_run_diff(tables(spark, root).bonus_run_log, older, newer)


def plan_change_impact(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each consultant's total bonus per period under each of the other plans."""
    t = tables(spark, root)
    as_of = default_as_of(spark, root) if as_of is None else as_of

    def bonuses(master: DataFrame) -> DataFrame:
        return _bonus.quarterly_bonuses(master, t.deals_report, t.consultant_report, t.consultant_projects_master,
                                        t.customer_satisfaction, _company.active_periods(t.time_master), as_of=as_of)

    return _payouts.plan_change_impact(t.consultant_master, bonuses)


def payout_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Back pay or overpayment per consultant and past period, by the plan in force at its end."""
    t = tables(spark, root)

    def bonuses(listed: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
        return _bonus.quarterly_bonuses(
            listed, t.deals_report, t.consultant_report, t.consultant_projects_master, t.customer_satisfaction,
            _company.period_literal_frame(spark, periods), as_of=default_as_of(spark, root), master_by_period=True)

    return _payouts.payout_adjustments(t.bonus_run_log, t.consultant_history, t.time_master, bonuses)


def deal_delivery_value(spark: SparkSession, root: str) -> DataFrame:
    """Won deals against the work delivered on them, with revenue per logged hour."""
    t = tables(spark, root)
    return _reports.deal_delivery_value(t.deals_report, t.consultant_projects_master, t.consultant_report)


def lookup_rule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Landed e-mails and CRM ids that no lookup rule matches, with a suggested consultant."""
    t = tables(spark, root)
    return _audits.lookup_rule_gaps(t.time_entry_pages, t.deal_pages, t.deal_collaborators, t.lookup_rules)


def tcv_by_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per consultant and period: credited value and distinct deals as owner and as collaborator."""
    return _reports.tcv_by_participation(tables(spark, root).deals_report)


def payout_report(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    """Rounded payout sheet per result row, by period, plan and total descending."""
    return _reports.payout_report(_results(spark, root, stored))


# ---------------------------------------------------------------- reports


def consultant_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every master row unchanged, by plan (NULL first) then name, byte order."""
    return _reports.consultant_roster(tables(spark, root).consultant_master)


def consultant_status(spark: SparkSession, root: str) -> DataFrame:
    """Status listing: the five master columns, no flag filter, by plan then name."""
    return _reports.consultant_status(tables(spark, root).consultant_master)


def tcv_by_consultant(spark: SparkSession, root: str) -> DataFrame:
    """Per consultant and period (no master join): distinct deals and credited value."""
    return _reports.tcv_by_consultant(tables(spark, root).deals_report)


def hours_by_consultant(spark: SparkSession, root: str) -> DataFrame:
    """Per master consultant and period: time rows, total hours, mean hours per row (1 dp)."""
    t = tables(spark, root)
    return _reports.hours_by_consultant(t.consultant_report, t.consultant_master)


def hours_detail(spark: SparkSession, root: str) -> DataFrame:
    """``hours_by_consultant`` plus the first week start and last week end reported."""
    t = tables(spark, root)
    return _reports.hours_detail(t.consultant_report, t.consultant_master)


def project_hours_vs_sow(spark: SparkSession, root: str) -> DataFrame:
    """Per assignment group: hours of the pair from any period against the SOW."""
    t = tables(spark, root)
    return _reports.project_hours_vs_sow(t.consultant_projects_master, t.consultant_report)


def sow_status(spark: SparkSession, root: str) -> DataFrame:
    """Per assignment group with the consultant's name: hours against SOW and a warning text."""
    t = tables(spark, root)
    return _reports.sow_status(t.consultant_projects_master, t.consultant_master, t.consultant_report)


def booking_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per period: distinct deals, participant rows, sum of distinct amounts, credited TCV."""
    return _company.booking_reconciliation(tables(spark, root).deals_report)


def satisfaction_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every survey row, by period then stars descending (NULL last)."""
    return _reports.satisfaction_listing(tables(spark, root).customer_satisfaction)


def tcv_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per master consultant and period: credited TCV, recurring part and the deals behind it."""
    t = tables(spark, root)
    return _reports.tcv_detail(t.deals_report, t.consultant_master)


def company_booking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finance view per period present in deals: summary-basis booking and tier labels."""
    return _company.company_booking_summary(tables(spark, root).deals_report)


def deal_participants(spark: SparkSession, root: str) -> DataFrame:
    """Per deal variant and period: its value and the participants, collaborators first."""
    return _reports.deal_participants(tables(spark, root).deals_report)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible consultant × period: TCV, deals, all hours and the expected primary tier."""
    t = tables(spark, root)
    return _reports.executive_summary(t.consultant_master, t.deals_report, t.consultant_report, t.time_master)


BONUS_STORE_INPUTS = ["deals_report", "consultant_master", "consultant_report",
                      "consultant_projects_master", "customer_satisfaction", "time_master"]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, total_rows`` for each named frame, by name."""
    t = tables(spark, root)
    return _reports.table_row_counts({name: getattr(t, name) for name in BONUS_STORE_INPUTS})


# ---------------------------------------------------------------- audits and statistics


def unassigned_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per consultant and period: hours on projects the consultant is never assigned to."""
    t = tables(spark, root)
    return _audits.unassigned_hours(t.consultant_report, t.consultant_projects_master)


def unknown_id_share(spark: SparkSession, root: str) -> DataFrame:
    """Per fact table and period: rows carrying the placeholder consultant or project id."""
    t = tables(spark, root)
    return _audits.unknown_id_share(t.consultant_report, t.deals_report, t.customer_satisfaction)


def orphan_consultant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consultant ids used in a fact table that the master does not list."""
    t = tables(spark, root)
    return _audits.orphan_consultant_ids(t.consultant_master, t.deals_report, t.consultant_report,
                                         t.consultant_projects_master)


def duplicate_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Report ids stored more than once, how many versions exist and the hours double counting adds."""
    return _audits.duplicate_time_entries(tables(spark, root).consultant_report)


def duplicate_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Project and consultant pairs listed more than once, across all periods."""
    return _audits.duplicate_assignments(tables(spark, root).consultant_projects_master)


def deal_amount_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose participant rows disagree on amount, flag, name, close date or period."""
    return _audits.deal_amount_conflicts(tables(spark, root).deals_report)


def master_plan_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Master ids listed more than once, and ids with a plan outside the three known plans."""
    return _audits.master_plan_conflicts(tables(spark, root).consultant_master)


def inactive_eligible_consultants(spark: SparkSession, root: str) -> DataFrame:
    """Eligible, active consultants with neither deals nor hours in an active period."""
    t = tables(spark, root)
    return _audits.inactive_eligible_consultants(t.consultant_master, t.deals_report, t.consultant_report,
                                                 t.time_master)


def missing_timesheet_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Mondays of active periods (up to the latest reported week) with no time from an eligible Hybrid or Delivery consultant."""
    t = tables(spark, root)
    return _audits.missing_timesheet_weeks(spark, t.consultant_master, t.consultant_report, t.time_master)


def projects_at_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unfinished assignments past their planned end or over their SOW hours as of a date."""
    t = tables(spark, root)
    as_of = default_as_of(spark, root) - _dt.timedelta(days=1) if as_of is None else as_of
    as_of = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    return _audits.projects_at_risk(t.consultant_projects_master, t.consultant_report, as_of)


def weekly_timesheet_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Hours per consultant and week (across quarters), flagging weeks under the standard."""
    return _audits.weekly_timesheet_completeness(tables(spark, root).consultant_report)


def project_hours_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Hours per project and period with entries and distinct people logging."""
    return _audits.project_hours_by_period(tables(spark, root).consultant_report)


def project_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Per project and period: responses, rated responses, mean stars and low ratings."""
    return _stats.project_satisfaction(tables(spark, root).customer_satisfaction)


def client_satisfaction_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per client (case and surrounding blanks ignored) and period: responses, mean stars, change."""
    return _stats.client_satisfaction_trend(tables(spark, root).customer_satisfaction)


def survey_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per period and stars value (NULL its own group): responses and share of the period."""
    return _stats.survey_rating_distribution(tables(spark, root).customer_satisfaction)


def top_clients_by_booking(spark: SparkSession, root: str) -> DataFrame:
    """The k clients with the largest booking per period (each deal variant once), ties kept."""
    return _stats.top_clients_by_booking(tables(spark, root).deals_report)


def top_sellers_per_period(spark: SparkSession, root: str) -> DataFrame:
    """The k consultants with the most credited value per period, ties kept."""
    return _stats.top_sellers_per_period(tables(spark, root).deals_report)


def hours_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of per-consultant hours per period."""
    return _stats.hours_quantiles_approx(tables(spark, root).consultant_report)


def distinct_deals_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per period and channel: rows, estimated distinct deals and distinct consultants."""
    return _stats.distinct_deals_approx(tables(spark, root).deals_report)


def channel_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Per period and channel: distinct deals, booking and recurring booking, each deal once."""
    return _company.channel_bookings(tables(spark, root).deals_report)


def booking_definition_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per period, the three company-booking figures and whether they disagree."""
    return _company.booking_definition_drift(tables(spark, root).deals_report)


def collaboration_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per consultant: smallest id of its group, group size and the group's deals."""
    checkpoint_root(spark)
    return _graph.collaboration_groups(tables(spark, root).deals_report)


# ---------------------------------------------------------------- landed payloads


def deal_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per deal record of every page; a record on two pages gives two rows."""
    return _payloads.deal_records(tables(spark, root).deal_pages)


def time_entry_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per time entry of every fetch, fields as text."""
    return _payloads.time_entry_records(tables(spark, root).time_entry_pages)


def survey_question_map(spark: SparkSession, root: str) -> DataFrame:
    """Answerable questions of each form with their 0-based item position and title."""
    return _payloads.survey_question_map(tables(spark, root).survey_forms)


def survey_answer_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per answered question of every response, with the value a sync would read."""
    return _payloads.survey_answer_records(tables(spark, root).survey_responses)


def ingestion_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record the syncs would refuse, with the reason, no time window."""
    t = tables(spark, root)
    return _ingest.ingestion_rejects(t.deal_pages, t.time_entry_pages, t.survey_responses, t.survey_forms)


def overlapping_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of time entries of one user whose spans overlap, and for how long."""
    from tierpay.operators.overlaps import overlapping_entries
    return overlapping_entries(_payloads.time_entry_records(tables(spark, root).time_entry_pages))


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    dst = store_root(spark, root)
    return dst, f"{dst}/_checkpoints/{name}"


def bookings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the bookings stream over the landed deal pages until caught up; read its table."""
    dst, cp = _stream_paths(spark, root, "bookings")
    folder, pattern = table_landing(spark, root, "deal_pages")
    _bookings.bookings_stream(spark, folder, dst, cp, pattern=pattern)
    return _bookings.read_bookings(spark, dst)

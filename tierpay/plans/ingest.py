"""Normalisation of landed payloads into typed rows, with rejects.

Each ``normalize_*`` function returns ``(rows, rejects)``: typed rows in the
target table's column order, and a ``source, record_id, reason`` frame of the
records the sync refuses. Lookups are joins (see ``tierpay.functions.matching``);
nothing is collected except the handful of keyword lengths.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.functions.calendar import calendar_columns
from tierpay.functions.matching import map_ids, map_by_keyword
from tierpay.functions.text import epoch_value, integer_value, is_integer_text, iso_instant, number_value
from tierpay.sources.payloads import (
    answer_kind_value, deal_records, spread, survey_question_map, survey_response_records, time_entry_records,
)
from tierpay.sources.schemas import CONSULTANT_REPORT, CUSTOMER_SATISFACTION, DEALS_REPORT
from tierpay.operators.stats import strip_unicode

UNKNOWN_CONSULTANT = "UNKNOWN"
UNKNOWN_PROJECT = "PROJ_UNKNOWN"
# A deal is recurring business when its lower-cased name contains one of these words.
RECURRING_KEYWORDS = ("renewal", "subscription", "recurring", "maintenance")
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Survey questions read by title (first question whose title contains it, ignoring case):
# target column → (title text, value when unanswered).
SURVEY_TITLES = {
    "project_name": ("Nombre del Proyecto", ""),
    "client_name": ("Cliente", ""),
    "stars_text": ("Calificación General", "0"),
}


def _reject(df: DataFrame, source: str, id_col: str, reasons: list[tuple[Column, str]]) -> DataFrame:
    """Rejects frame: one row per (record, failed check)."""
    arr = F.filter(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in reasons]), lambda r: r.isNotNull())
    return df.select(F.lit(source).alias("source"), F.col(id_col).alias("record_id"),
                     F.explode(arr).alias("reason"))


def latest_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (NULLs smallest).

    An aggregate (``max_by``) rather than a window, so copies of one key are
    combined map-side and even a key with a large share of the rows is never
    sorted in a single task.
    """
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def not_yet_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is absent from ``stored``, probing the large table with the small key set.

    The stored table is first semi-joined to the candidate keys (the small
    side can be broadcast), so the whole table is scanned but never shuffled.
    """
    keys = rows.select(key).distinct()
    present = stored.select(key).join(keys, key, "left_semi")
    return rows.join(present, key, "left_anti")


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast(T.IntegerType()))


def utc_date_of_instant(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast(T.IntegerType()))


def is_recurring(name: Column, keywords=RECURRING_KEYWORDS) -> Column:
    """True if the lower-cased name contains a recurring-business keyword (NULL name: false)."""
    lowered = F.lower(F.coalesce(name, F.lit("")))
    out = F.lit(False)
    for k in keywords:
        out = out | lowered.contains(k)
    return out


def flag_recurring(df: DataFrame, name_col: str, out: str = "is_recurring_business",
                   keywords=RECURRING_KEYWORDS) -> DataFrame:
    """Add the recurring-business flag computed from a deal-name column."""
    return df.withColumn(out, is_recurring(F.col(name_col), keywords))


# ---------------------------------------------------------------- deals


def deal_checks(rec: DataFrame):
    amount_ok = F.col("amount").isNull() | (F.col("amount") == "") | number_value(F.col("amount")).isNotNull()
    close_ok = iso_instant(F.col("closedate")).isNotNull()
    return [(~amount_ok, "bad_amount"), (~close_ok, "bad_close_time")]


def latest_deals(pages: DataFrame) -> DataFrame:
    """Each distinct deal id once: the record from the latest fetch."""
    return latest_per_key(deal_records(spread(pages)), "deal_id", ["fetched_at", "closedate"])


def closed_won_deals(pages: DataFrame, start=None, end=None) -> DataFrame:
    """Latest record of each deal when it is closed-won with an ISO close time in ``[start, end]``.

    Both bounds are optional and inclusive; ``close_ts`` holds the parsed instant.
    """
    d = latest_deals(pages).where(F.col("dealstage") == "closedwon") \
        .withColumn("close_ts", iso_instant(F.col("closedate"))).where(F.col("close_ts").isNotNull())
    if start is not None:
        d = d.where(F.col("close_ts") >= F.lit(start))
    if end is not None:
        d = d.where(F.col("close_ts") <= F.lit(end))
    return d


def expand_participants(deals: DataFrame, collaborators: DataFrame) -> DataFrame:
    """``deal_id, crm, participation_type``: one Owner row per deal and one Collaborator row
    per distinct CRM id of its collaborator records (split on ';', trimmed; empty ids and
    the owner dropped; several records of a deal united). Solo deals keep their Owner row.
    """
    collab_ids = collaborators.select(
        F.col("id").alias("deal_id"),
        F.explode(F.split(F.coalesce(F.col("properties.deal_collaborators"), F.lit("")), ";")).alias("crm"),
    ).select("deal_id", strip_unicode(F.col("crm")).alias("crm")).where(F.col("crm") != "").distinct()
    owners = deals.select("deal_id", F.col("hubspot_owner_id").alias("crm"), F.lit("Owner").alias("participation_type"))
    collabs = collab_ids.join(deals.select("deal_id", F.col("hubspot_owner_id").alias("owner")), "deal_id") \
        .where(~F.col("crm").eqNullSafe(F.col("owner"))) \
        .select("deal_id", "crm", F.lit("Collaborator").alias("participation_type"))
    return owners.unionByName(collabs)


def normalize_deals(pages: DataFrame, collaborators: DataFrame, rules: DataFrame, start=None, end=None):
    """Closed-won deals with close time in ``[start, end]`` as ``deals_report`` rows.

    One Owner row per deal plus one Collaborator row per collaborator, every
    row at the full amount. Deals with a non-numeric amount are rejected;
    closed-won records whose close time cannot be read are rejected too.
    """
    d = closed_won_deals(pages, start, end)
    bad_time = latest_deals(pages).where((F.col("dealstage") == "closedwon")
                                         & iso_instant(F.col("closedate")).isNull())
    rejects = _reject(d, "deal", "deal_id", deal_checks(d)[:1]).unionByName(
        _reject(bad_time, "deal", "deal_id", deal_checks(bad_time)[1:]))
    ok = d.where(F.col("amount").isNull() | (F.col("amount") == "") | number_value(F.col("amount")).isNotNull())
    people = map_ids(expand_participants(ok, collaborators), F.col("crm"), rules, "owner", "consultant_id",
                     UNKNOWN_CONSULTANT)
    base = flag_recurring(map_ids(ok, F.col("hs_analytics_source"), rules, "channel", "channel", ""), "dealname")
    close_date = utc_date_of_instant(F.col("close_ts"))
    base = base.select(
        "deal_id", F.col("dealname").alias("deal_name"),
        F.coalesce(number_value(F.col("amount")), F.lit(0.0)).alias("deal_amount"),
        close_date.alias("close_date"),
        F.quarter(close_date).cast(T.LongType()).alias("quarter"),
        F.year(close_date).cast(T.LongType()).alias("year"),
        "is_recurring_business",
        F.lit(None).cast(T.StringType()).alias("client_name"), "channel", F.lit("PS").alias("deal_type"),
    )
    rows = people.join(base, "deal_id").select(*DEALS_REPORT.fieldNames())
    return rows, rejects


# ---------------------------------------------------------------- time entries


def entry_checks():
    t, s = F.col("time_ms"), F.col("start_ms")
    return [
        (integer_value(t).isNull(), "bad_time"),
        (F.coalesce(integer_value(t) < 0, F.lit(False)), "running_timer"),
        (epoch_value(s).isNull(), "bad_start"),
    ]


def valid_entry() -> Column:
    t, s = F.col("time_ms"), F.col("start_ms")
    return F.coalesce(integer_value(t) >= 0, F.lit(False)) & epoch_value(s).isNotNull()


def time_entry_rows(entries: DataFrame, rules: DataFrame, start_time: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ``consultant_report`` rows for accepted entries (one per input row), on request with their exact start and columns to ``keep``."""
    start = epoch_value(F.col("start_ms"))
    day = utc_date_of_millis(start)
    mapped = map_ids(entries, F.col("email"), rules, "email", "consultant_id", UNKNOWN_CONSULTANT)
    mapped = map_by_keyword(mapped, F.col("task_name"), rules, "task_project", "project_id", UNKNOWN_PROJECT)
    cal = calendar_columns(day)
    return mapped.select(
        F.concat(F.lit("CLK_"), F.col("entry_id")).alias("report_id"), "consultant_id", "project_id",
        cal["week_start_date"].alias("week_start_date"), cal["week_end_date"].alias("week_end_date"),
        (integer_value(F.col("time_ms")) / F.lit(MS_PER_HOUR)).alias("logged_hours"),
        cal["quarter"].alias("quarter"), cal["year"].alias("year"), cal["week_number"].alias("week_number"),
        F.timestamp_millis(start).alias("start_time"), *keep,
    ).select(*CONSULTANT_REPORT.fieldNames(), *(["start_time"] if start_time else []), *keep)


def time_entry_rejects(entries: DataFrame) -> DataFrame:
    """The reasons why entries are refused; only refused ones go through every check."""
    return _reject(entries.where(~valid_entry()), "time_entry", "entry_id", entry_checks())


def normalize_time_entries(entries: DataFrame, rules: DataFrame, start_time: bool = False):
    """``(rows, rejects)`` for already-deduplicated entry records."""
    return time_entry_rows(entries.where(valid_entry()), rules, start_time), time_entry_rejects(entries)


def time_entries_in_window(pages: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Entry records whose start lies in ``[start_ms, end_ms]``, latest fetch per id.

    Records whose start cannot be read belong to no window and are returned
    too, so that they can be rejected with a reason. They never take the place
    of a readable record of the same id.
    """
    e = time_entry_records(spread(pages))
    s = epoch_value(F.col("start_ms"))
    inside, unreadable = e.where(s.between(start_ms, end_ms)), e.where(s.isNull())
    order = ["fetched_at", "time_ms"]
    return latest_per_key(inside, "entry_id", order).union(latest_per_key(unreadable, "entry_id", order))


def latest_time_entries(pages: DataFrame, email: str | None = None, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """The latest fetched record of each entry, of one user or started in a window if asked for (both ends inclusive).

    Records are chosen before they are filtered: an entry that moved to another
    user or time is found there only.
    """
    latest = latest_per_key(time_entry_records(spread(pages)).where(F.col("entry_id").isNotNull()), "entry_id", ["fetched_at", "time_ms", "start_ms"])
    start = epoch_value(F.col("start_ms"))
    for wanted, value in ((F.col("email") == F.lit(email), email), (start >= F.lit(start_ms), start_ms), (start <= F.lit(end_ms), end_ms)):
        latest = latest if value is None else latest.where(wanted)
    return latest


# ---------------------------------------------------------------- surveys


def extract_answer(answers: Column, question_id: Column, default: str) -> Column:
    """Text value of one question of a response: first text answer, else the scale answer,
    else the first choice answer, else ``default``. A question without an answer, or a
    form without the question, gives ``default``."""
    _, value = answer_kind_value(F.try_element_at(answers, question_id))
    return F.coalesce(value, F.lit(default))


def survey_question_ids(forms: DataFrame) -> DataFrame:
    """Per form, the question id matched for each looked-up title (first item containing it)."""
    q = survey_question_map(forms)
    aggs = []
    for col, (title, _) in SURVEY_TITLES.items():
        hit = F.lower(F.col("title")).contains(title.lower())
        aggs.append(F.min_by(F.when(hit, F.col("question_id")), F.when(hit, F.col("position"))).alias(f"q_{col}"))
    return q.groupBy("form_id").agg(*aggs)


def survey_values(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Latest copy of each response with the text value of each looked-up question.

    Copies fetched at the same time are ranked by the later submission, then
    by how many looked-up questions of their form they answer, then by how
    many answers they hold.
    """
    r = survey_response_records(spread(responses))
    r = r.join(survey_question_ids(forms), "form_id", "left")
    cols, found = [], F.lit(0)
    for col, (_, default) in SURVEY_TITLES.items():
        cols.append(extract_answer(F.col("answers"), F.col(f"q_{col}"), default).alias(col))
        found = found + F.when(F.try_element_at(F.col("answers"), F.col(f"q_{col}")).isNotNull(), 1).otherwise(0)
    v = r.select("form_id", "fetched_at", "response_id", "submitted", *cols,
                 found.alias("n_found"), F.coalesce(F.size("answers"), F.lit(-1)).alias("n_answers"))
    v = latest_per_key(v, "response_id", ["fetched_at", "submitted", "n_found", "n_answers"])
    return v.drop("n_found", "n_answers")


def survey_checks():
    stars = strip_unicode(F.col("stars_text"))
    return [(~is_integer_text(stars), "bad_rating"), (iso_instant(F.col("submitted")).isNull(), "bad_submit_time")]


def normalize_surveys(responses: DataFrame, forms: DataFrame, rules: DataFrame):
    """``(rows, rejects)``: one ``customer_satisfaction`` row per distinct accepted response."""
    v = survey_values(responses, forms)
    rejects = _reject(v, "survey", "response_id", survey_checks())
    stars = strip_unicode(F.col("stars_text"))
    ok = v.where(is_integer_text(stars) & iso_instant(F.col("submitted")).isNotNull())
    ok = map_by_keyword(ok, F.col("project_name"), rules, "survey_project", "project_id", UNKNOWN_PROJECT)
    day = utc_date_of_instant(iso_instant(F.col("submitted")))
    rows = ok.select(
        F.concat(F.lit("SAT_"), F.col("response_id")).alias("satisfaction_id"), "project_id", "client_name",
        "project_name", integer_value(stars).alias("satisfaction_stars"), day.alias("survey_date"),
        F.quarter(day).cast(T.LongType()).alias("quarter"), F.year(day).cast(T.LongType()).alias("year"),
    ).select(*CUSTOMER_SATISFACTION.fieldNames())
    return rows, rejects


# ---------------------------------------------------------------- all sources


def ingestion_rejects(deal_pages: DataFrame, time_pages: DataFrame, responses: DataFrame,
                      forms: DataFrame) -> DataFrame:
    """Every landed record the syncs would refuse, with the reason, no time window."""
    deals = deal_records(deal_pages).where(F.col("dealstage") == "closedwon")
    d = _reject(deals, "deal", "deal_id", deal_checks(deals))
    t = _reject(time_entry_records(time_pages), "time_entry", "entry_id", entry_checks())
    r = survey_response_records(responses).join(survey_question_ids(forms), "form_id", "left")
    vals = [extract_answer(F.col("answers"), F.col(f"q_{col}"), default).alias(col)
            for col, (_, default) in SURVEY_TITLES.items()]
    s = _reject(r.select("response_id", "submitted", *vals), "survey", "response_id", survey_checks())
    return d.unionByName(t).unionByName(s).distinct()


def quarter_start(as_of: _dt.datetime) -> _dt.datetime:
    """First instant (UTC) of the calendar quarter containing ``as_of``."""
    a = as_of.astimezone(_dt.timezone.utc)
    return _dt.datetime(a.year, 3 * ((a.month - 1) // 3) + 1, 1, tzinfo=_dt.timezone.utc)

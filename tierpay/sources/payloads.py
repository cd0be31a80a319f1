"""Flattened views of the landed JSON payloads (one row per fetched document).

The CRM, time-tracking and survey fetchers land each API response as one
row; these readers explode them to one row per record with every field kept
as text, which is what the syncs and the audits start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEAL_FIELDS = ["dealname", "amount", "closedate", "dealstage", "hubspot_owner_id",
               "hs_analytics_source", "deal_currency_code"]


def spread(pages: DataFrame) -> DataFrame:
    """The fetched documents, dealt evenly to all tasks.

    A document holds hundreds of records, so one row group of a Parquet file
    may hold millions, and a single task reads it. Syncs deal the documents out
    before they unpack and compare records.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def deal_records(pages: DataFrame) -> DataFrame:
    """One row per deal record of every page; a record on two pages gives two rows."""
    r = pages.select(F.explode("results").alias("r"), "fetched_at")
    return r.select(F.col("r.id").alias("deal_id"),
                    *[F.col(f"r.properties.{f}").alias(f) for f in DEAL_FIELDS], "fetched_at")


def time_entry_records(pages: DataFrame) -> DataFrame:
    """One row per time entry of every fetch, fields as text."""
    e = pages.select(F.explode("data").alias("e"), "fetched_at")
    return e.select(
        F.col("e.id").alias("entry_id"), F.col("e.time").alias("time_ms"), F.col("e.start").alias("start_ms"),
        F.col("e.user.email").alias("email"), F.col("e.task.name").alias("task_name"), "fetched_at",
    )


def survey_question_map(forms: DataFrame) -> DataFrame:
    """Answerable questions of each form with their 0-based item position and title."""
    items = forms.select("form_id", F.posexplode("items").alias("position", "item"))
    return items.where(F.col("item.questionItem").isNotNull()).select(
        "form_id", "position", F.col("item.questionItem.question.questionId").alias("question_id"),
        F.col("item.title").alias("title"),
    )


def survey_response_records(responses: DataFrame) -> DataFrame:
    """One row per response element of every fetch."""
    r = responses.select("form_id", "fetched_at", F.explode("responses").alias("r"))
    return r.select("form_id", "fetched_at", F.col("r.responseId").alias("response_id"),
                    F.col("r.lastSubmittedTime").alias("submitted"), F.col("r.answers").alias("answers"))


def answer_kind_value(answer):
    """``(kind, value)`` of one answer struct: text, else scale, else first choice."""
    text = answer["textAnswers"]
    scale = answer["scaleAnswer"]
    choice = answer["choiceAnswers"]
    kind = (F.when(text.isNotNull(), F.lit("text")).when(scale.isNotNull(), F.lit("scale"))
            .when(choice.isNotNull(), F.lit("choice")))
    value = (F.when(text.isNotNull(), F.get(text["answers"], 0)["value"])
             .when(scale.isNotNull(), scale["answer"])
             .when(choice.isNotNull(), F.get(choice["answers"], 0)["value"]))
    return kind, value


def survey_answer_records(responses: DataFrame) -> DataFrame:
    """One row per answered question of every response, with the value a sync would read."""
    r = survey_response_records(responses)
    a = r.select("form_id", "fetched_at", "response_id", "submitted",
                 F.explode("answers").alias("question_id", "answer"))
    kind, value = answer_kind_value(F.col("answer"))
    return a.select("form_id", "fetched_at", "response_id", "submitted", "question_id",
                    kind.alias("answer_kind"), value.alias("answer_value"))

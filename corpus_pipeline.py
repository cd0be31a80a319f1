"""Training corpus from raw documents: language, near duplicates, benchmark leaks, token ids.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
stage before kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.llm import decontaminate, language, near_duplicates, tokens
from tierpay.llm.queries import BYTE_RANKS, tokenizer_file
from tierpay.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the labelled languages; a missing language label is filled in.

    Such are NULL and empty texts, texts without a letter, and texts whose
    letters are unlike those of every language that occurs as a label.
    """
    found = language.identify(docs, language.train(docs), prefix="_found").where(~F.col("_found_strange"))
    return found.withColumn("lang", F.coalesce("lang", "_found_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    checkpoint_root(spark)
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with benchmark items, and cut shorter leaks out of the rest."""
    clean = decontaminate.decontaminate(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's byte-level BPE ids, packed as unsigned 32-bit integers."""
    encoded = tokens.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(BYTE_RANKS))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read back."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Named jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as
``<name>.parquet``. Tokenizer files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names. Archives and id files are
written into a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.llm import (archives, decontaminate, id_files, language, licences, near_duplicates, neighbours, packing,
                         shards, tokens, url_filter, whitening)
from tierpay.session import checkpoint_root

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
END_IN_SEQUENCE = 0

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of each document: the families it names, and where each statement stands."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = licences.scan_licences(docs, licences.train(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the byte-level BPE ids of each document and of the bytes decoded from them."""
    docs, ranks = _table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(BYTE_RANKS)
    encoded = tokens.encode_texts(docs, ranks).drop("text")
    return tokens.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into WARC archives that hold each payload once, and list the records read back."""
    path = _new_folder(spark, "archives")
    archives.write_archives(archives.resolve_revisits(_table(spark, root, "pages")), path, "2024-01-01T00:00:00Z")
    return archives.read_headers(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards with equal row counts, equal texts together."""
    placed = shards.assign_shards(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by classifiers that learned from the documents not held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of each document, with its copies and verified links."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def document_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents into id files, and list the documents read back."""
    docs, path = _table(spark, root, "documents"), _new_folder(spark, "token-ids")
    files = id_files.write_id_files(docs, path, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    return id_files.read_id_files(spark, files).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence of 2,048 tokens that holds each document, or each piece of a longer one."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), END_IN_SEQUENCE)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Place of each vector along the 16 main axes, from fixed-point entries with six binary digits, shifted to be positive."""
    white = whitening.whiten(_table(spark, root, "embeddings"), scale=64, origin=1_000_000, axes=16)
    return white.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("value").alias("whitened"), F.col("explained")[F.col("place")].alias("explained"), "identity_error")

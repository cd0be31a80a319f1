"""Similarity join on word n-grams: documents that share at least 0.8 of their five-word shingles.

1. Equal texts collapse to one node, named by their smallest document id.
2. Each node gets a MinHash signature cut into bands; nodes that agree on a
   band share a bucket. Band and row counts follow from the wanted recall.
3. In each bucket, every node is compared with the first and the last node,
   not with all others; each comparison uses the full shingle sets.
4. Verified links give classes of connected nodes. Where a bucket still holds
   several classes, its nodes are described by their differences from the first
   node. Linked nodes of different classes must share rare differences, so
   only pairs that do are compared.
5. Linked texts are always in one class, so links are counted by comparing all
   texts of a class, in blocks: a task counts the shingles that the texts of two
   blocks share with matrix products and returns one number for each text.

So no two candidates of one bucket end in different classes unless they were
compared or proven too far apart, yet a bucket of near copies costs a number
of comparisons in proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierpay.llm.words import BASE, in_small_batches, mix, ngrams, utf8, word_groups
from tierpay.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 128
#: Texts of a class that are compared as one block, and shingles counted by one matrix product.
BLOCK_TEXTS = 1000
PRODUCT_SHINGLES = 2048


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``similarity`` with probability ``recall``.

    More rows mean fewer false candidates, so the most that fit into
    ``hashes`` hash functions are taken.
    """
    choices = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows) for rows in range(1, 17)]
    return next((b, r) for b, r in reversed(choices) if b * r <= hashes)


def _shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Distinct shingles of each text; a text of fewer than ``n`` words is one shingle, no words give none."""
    for g in word_groups(texts):
        for k in range(g.last - g.first):
            words = g.hashes[g.bounds[k]:g.bounds[k + 1]]
            yield np.unique(ngrams(words, min(n, len(words)))) if len(words) else words


def _signatures(docs: DataFrame, text: str, keep: list[str], bands: int, rows: int, n: int) -> DataFrame:
    """``keep`` and the band hashes of each text; texts without words have no bands."""
    rng = np.random.default_rng(11)
    flips = rng.integers(0, 2**64, (bands, rows), np.uint64)
    factors = rng.integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for shingles in _shingle_sets(utf8(batch.column(text)), n):
                if not len(shingles):
                    out.append([])
                    continue
                keys = np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    least = np.array([((shingles ^ flips[b, r]) * factors[b, r]).min() for b in range(bands)])
                    keys = mix(keys * np.uint64(BASE) + least)
                out.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(out, pa.list_(pa.int64()))], [*keep, "bands"])

    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(sign, f"{fields}, bands array<bigint>")


def _compare(pairs: DataFrame, texts: DataFrame, n: int, measure: Callable[[np.ndarray, np.ndarray], tuple], fields: str) -> DataFrame:
    """``pairs`` with what ``measure`` finds between the whole shingle sets of nodes ``a`` and ``b``."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    schema = f"a bigint, b bigint, {fields}"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.empty(0, np.uint64)
        for batch in batches:
            found = []
            for b, text_b, own in zip(batch.column("b").to_pylist(), batch.column("text_b"),
                                      _shingle_sets(utf8(batch.column("text_a")), n)):
                if b != last:
                    last, other = b, next(_shingle_sets([text_b.as_py().encode()], n))
                found.append(measure(own, other))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *(pa.array(x) for x in zip(*found))],
                                             [f.split()[0] for f in schema.split(", ")])

    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(compare, schema)


def _jaccard(own: np.ndarray, other: np.ndarray) -> tuple[float]:
    common = len(np.intersect1d(own, other, assume_unique=True))
    return (common / (len(own) + len(other) - common),)


def _difference(own: np.ndarray, other: np.ndarray) -> tuple[int, np.ndarray]:
    """Size of the own set, and the shingles that only one of both sets has."""
    return len(own), np.setxor1d(own, other, assume_unique=True).view(np.int64)


def _links(sets: list[np.ndarray], first: int, similarity: float) -> np.ndarray:
    """How many others each set is linked to: all with all, or if ``first`` is given, that many with the rest."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    a, b = (slice(0, first), slice(first, None)) if first else (slice(None), slice(None))
    common = np.zeros((len(sizes[a]), len(sizes[b])))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, PRODUCT_SHINGLES):
        low, high = np.searchsorted(column, [start, start + PRODUCT_SHINGLES])
        has = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has[a] @ has[b].T
    linked = common / (sizes[a][:, None] + sizes[b][None, :] - common) >= similarity
    if first:
        return np.concatenate([linked.sum(1), linked.sum(0)])
    return linked.sum(1) - 1


def _link_counts(rows: DataFrame, nodes: DataFrame, classes: DataFrame, similarity: float, n: int) -> DataFrame:
    """``k1, k2, n_links`` of every text in a class: the different texts it is linked to."""
    members = nodes.select("k1", "k2", "node").join(classes, "node").checkpoint()
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("texts"))
    members = members.join(sizes, "class_id")
    large = members.where("texts > 2").withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")) \
        .withColumn("block", F.pmod("k2", "blocks").cast("int"))
    texts = rows.withColumnRenamed("doc_id", "node").withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(1), "text")}) \
        .join(large, ["k1", "k2", "node"]).select("class_id", "k1", "k2", "block", "blocks", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _shingle_sets(utf8(batch.column("text")), n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sets, pa.binary())], [*batch.schema.names[:5], "shingles"])

    def count(table: pa.Table) -> pa.Table:
        found = {}
        for k1, k2, block, shingles in zip(*(table[c].to_pylist() for c in ("k1", "k2", "block", "shingles"))):
            found[block, k1, k2] = np.frombuffer(shingles, np.uint64)  # rows repeated with id and text count once
        keys = sorted(found)
        first = sum(k[0] == keys[0][0] for k in keys)
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        if apart and first == len(keys):  # one of both blocks is empty
            links = np.zeros(len(keys), np.int64)
        else:
            links = _links([found[k] for k in keys], first if apart else 0, similarity)
        return pa.table({"k1": pa.array([k[1] for k in keys], pa.int64()), "k2": pa.array([k[2] for k in keys], pa.int64()),
                         "n_links": pa.array(links, pa.int64())})

    counted = texts.mapInArrow(shingle, "class_id bigint, k1 bigint, k2 bigint, block int, blocks int, shingles binary") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")) \
        .groupBy("class_id", "low", "high").applyInArrow(count, "k1 bigint, k2 bigint, n_links bigint") \
        .groupBy("k1", "k2").agg(F.sum("n_links").alias("n_links"))
    return counted.union(members.where("texts = 2").select("k1", "k2", F.lit(1).cast("bigint")))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    shingle_words: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_copies``, ``n_links``.

    ``class_id`` is the smallest document id among all documents connected by
    links of at least ``similarity``; a document without any is its own class.
    ``n_copies`` counts rows with exactly the same text (itself included) and
    ``n_links`` the different texts its text is linked to.

    NULL texts count as empty ones, and all texts without words are copies of
    one another only where they are equal. Rows that share an id are taken as
    one document; a row whose id is NULL takes the class of its text.
    """
    rows, nodes, classes = _classified(docs, doc_id, text, similarity, shingle_words, recall)
    links = _link_counts(rows, nodes, classes, similarity, shingle_words)
    found = nodes.join(classes, "node", "left").join(links, ["k1", "k2"], "left").select(
        "k1", "k2", "n_copies", F.coalesce("class_id", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return _with_keys(rows).join(found, ["k1", "k2"]).select("doc_id", "class_id", "n_copies", "n_links")


def _with_keys(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))


def _classified(docs: DataFrame, doc_id: str, text: str, similarity: float, shingle_words: int,
                recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows, their different texts (``k1, k2, node, n_copies``), and the class of each node that has links."""
    rows = in_small_batches(docs).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = [F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")]
    bands, band_rows = bands_and_rows(similarity, recall)
    nodes = _signatures(rows.select("doc_id", "text", *key), "text", ["doc_id", "k1", "k2"], bands, band_rows, shingle_words) \
        .groupBy("k1", "k2").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_copies"),
                                 F.first("bands").alias("bands")).checkpoint()

    banded = nodes.where("node IS NOT NULL").select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = banded.join(buckets, "bucket").checkpoint()
    pairs = _ordered_pairs(members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"))).checkpoint()

    def texts_of(wanted: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("doc_id", "node").join(wanted.select("node").distinct(), "node", "left_semi")

    def compare(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select(F.col("b").alias("node")).distinct())
        return _compare(pairs, texts_of(ends), shingle_words, _jaccard, "jaccard double")

    compared = compare(pairs).checkpoint()
    classes = _classes(compared, similarity)
    rest = _open_pairs(members, classes, texts_of, similarity, shingle_words).join(compared, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        compared = compared.union(compare(rest)).checkpoint()
        classes = _classes(compared, similarity)

    return rows, nodes.drop("bands"), classes


def _classes(compared: DataFrame, similarity: float) -> DataFrame:
    return connected_components(compared.where(F.col("jaccard") >= similarity), "a", "b") \
        .select("node", F.col("component").alias("class_id"))


def _open_pairs(members: DataFrame, classes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: float,
                n: int) -> DataFrame:
    """Pairs of nodes that share a bucket, are in different classes and may be linked.

    All nodes of a bucket were compared with its first node, the pivot. Let
    D(x) be the shingles by which x differs from it. Two nodes are linked if

        |D(x)| + |D(y)| - 2 |D(x) & D(y)| <= (|x| + |y|) * (1 - similarity) / (1 + similarity)

    Nodes that satisfy this with nothing in common in D are both linked to the
    pivot, so they are in one class already. All others must share some of
    their differences. The least number follows from the closest partner in
    another class; when each node lists its rarest differences, leaving out one
    less than that number, linked nodes have a listed one in common.
    """
    inner = members.where("node <> low AND node <> high").select("node", "low").distinct() \
        .join(classes, "node", "left").withColumn("class_id", F.coalesce("class_id", "node"))
    split = inner.groupBy("low").agg(F.min("class_id").alias("c1"), F.max("class_id").alias("c2")).where("c1 <> c2").select("low")
    inner = inner.join(split, "low", "left_semi").checkpoint()

    pairs = inner.select(F.col("node").alias("a"), F.col("low").alias("b"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    allowed = (1 - similarity) / (1 + similarity)
    nodes = _compare(pairs, texts_of(ends), n, _difference, "size bigint, changes array<bigint>") \
        .select(F.col("a").alias("node"), F.col("b").alias("low"), "changes", (F.size("changes") - allowed * F.col("size")).alias("excess")) \
        .join(inner, ["low", "node"]).checkpoint()

    best = nodes.groupBy("low", "class_id").agg(F.min("excess").alias("excess"))
    first = best.groupBy("low").agg(F.min("excess").alias("first"), F.min_by("class_id", "excess").alias("first_class"))
    second = best.join(first, "low").where("class_id <> first_class").groupBy("low", "first", "first_class").agg(F.min("excess").alias("second"))
    partner = F.when(F.col("class_id") == F.col("first_class"), F.col("second")).otherwise(F.col("first"))
    least_common = F.greatest(F.lit(1), F.ceil((F.col("excess") + partner) / 2 - 1e-6))

    changes = nodes.join(second, "low").select("low", "node", "class_id", "excess", least_common.alias("least_common"),
                                               F.explode("changes").alias("change"))
    common = changes.groupBy("low", "change").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("low", "node")
    listed = changes.join(common, ["low", "change"]) \
        .withColumn("n_common", F.count(F.lit(1)).over(own)) \
        .withColumn("place", F.row_number().over(own.orderBy("n", "change"))) \
        .where("place <= n_common - least_common + 1").select("low", "change", "node", "class_id", "excess", "n_common").checkpoint()
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    return _ordered_pairs(listed.alias("x").join(listed.alias("y"), (x("low") == y("low")) & (x("change") == y("change"))
                                                 & (x("class_id") < y("class_id"))
                                                 & (x("excess") + y("excess") <= 2 * F.least(x("n_common"), y("n_common")) + 1e-6))
                          .select(x("node").alias("a"), y("node").alias("b")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each class, the document with the smallest id stays.

    Rows repeated under one id are reduced to one; rows without an id are kept.
    """
    rows, nodes, classes = _classified(docs, doc_id, text, SIMILARITY, SHINGLE_WORDS, RECALL)
    texts = nodes.join(classes, "node", "left").select("k1", "k2", F.coalesce("class_id", "node").alias("class_id"))
    found = _with_keys(rows).join(texts, ["k1", "k2"]).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    first, same = found.where("doc_id = class_id"), F.col(doc_id) == F.col("kept_id")
    single = docs.join(first.where("n = 1").select(F.col("doc_id").alias("kept_id")), same, "left_semi")
    repeated = docs.join(first.where("n > 1").select(F.col("doc_id").alias("kept_id")), same, "left_semi")
    return single.union(repeated.dropDuplicates([doc_id])).union(docs.where(F.col(doc_id).isNull()))

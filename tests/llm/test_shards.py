"""Shards are even and gapless, and equal texts stay together."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tierpay.llm import shards
from tierpay.llm.shards import assign_shards


def placed(frame, **options):
    rows = assign_shards(frame, **options).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    for slots in by_shard.values():
        assert sorted(slots) == list(range(len(slots)))
    return rows, {s: len(v) for s, v in by_shard.items()}


def test_even_shards_keep_copies_together(spark):
    frame = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, F.lit("hot")).otherwise(
        F.concat(F.lit("t"), F.pmod(F.xxhash64("id"), F.lit(1500)).cast("string"))).alias("text"), F.lit("x").alias("shard"))
    rows, sizes = placed(frame)
    assert len(rows) == 6000 and set(sizes.values()) == {250}
    texts = {r.doc_id: r.text for r in frame.collect()}
    groups = defaultdict(Counter)
    for r in rows:
        groups[texts[r.doc_id]][r.shard] += 1
    together = sum(max(c.values()) for t, c in groups.items() if t != "hot" and sum(c.values()) > 1)
    linked = sum(sum(c.values()) for t, c in groups.items() if t != "hot" and sum(c.values()) > 1)
    assert together / linked > 0.85


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    """Groups of 500, 480 and 260 fill half a shard and more; the rest are single documents and pairs."""
    n = F.col("id")
    text = F.when(n < 500, "a").when(n < 980, "b").when(n < 1240, "c").when(n < 4000, F.concat(F.lit("p"), F.floor(n / 2))) \
        .otherwise(F.concat(F.lit("s"), n))
    frame = spark.range(12000).select(n.alias("doc_id"), text.alias("text"))
    rows, sizes = placed(frame)
    assert len(rows) == 12000 and set(sizes.values()) == {500}
    texts = {r.doc_id: r.text for r in frame.collect()}
    groups = defaultdict(set)
    for r in rows:
        groups[texts[r.doc_id]].add(r.shard)
    assert [t for t, shards in groups.items() if len(shards) > 1] == []


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    frame = spark.range(12000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2750, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    held = Counter(r.shard for r in placed(frame)[0] if r.doc_id < 2750)
    assert sum(n for _, n in held.most_common(6)) > 0.95 * 2750


def test_shard_edges_cut_few_groups_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKETS", 1)
    monkeypatch.setattr(shards, "CELL_ROWS", 50)
    frame = spark.range(12000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 4).cast("string").alias("text"))
    groups = defaultdict(set)
    for r in placed(frame)[0]:
        groups[r.doc_id // 4].add(r.shard)
    assert sum(len(own) > 1 for own in groups.values()) <= 3 * shards.SHARDS


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "é"), (5, "long " * 10000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out, sizes = placed(frame, shards=3)
    assert sorted(sizes.values()) == [1, 2, 2]
    assert sorted(r.size for r in out) == [8, 8, 8, 10, 50008]
    assert len(placed(frame, shards=24)[0]) == 5 and assign_shards(frame.limit(0)).count() == 0

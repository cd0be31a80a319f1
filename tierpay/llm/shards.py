"""Balanced label propagation: put documents into equally large shards, equal texts together.

Documents with equal texts are linked and form a group. Groups above a
hundredth of a shard are placed first, the largest first: each goes to the
fullest shard that still has room for all of it, and only a group that fits
nowhere fills the emptiest shards one after another. All other documents start
in a shard drawn from a hash, in proportion to the room left. In each round a
group looks where most of its members are, and the members elsewhere move
there as far as that shard's quota allows. Documents without copies do not
count against a quota, since they can go anywhere.

A last pass numbers each shard's rows, groups first. Rows beyond the shard's
even size, which are documents without copies as long as there are any, fill
the places left in other shards. Everything is built from DataFrame functions
on a narrow table without the texts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SHARDS = 24
ROUNDS = 5
#: Groups may exceed a shard's room by this much while they still move.
SLACK = 0.03
#: Parts of a shard that are numbered independently, at least, and about the most rows one task numbers at once.
BUCKETS = 64
CELL_ROWS = 20_000


def _narrow(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value).cast("bigint") + 8).alias("size"),
                       F.crc32(value).alias("text_crc32"), F.xxhash64(value).alias("family"),
                       F.xxhash64(F.lit("draw"), F.col(doc_id), value).alias("draw"))


def _chance(column: str, salt: int) -> F.Column:
    """A number from 0 to 1 drawn from a column's hash."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(column)), F.lit(1 << 30)) / float(1 << 30)


def _of(values: list, index: str) -> F.Column:
    """The value at the position that a column holds."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(index) + 1)


def _interval(value: F.Column, widths: list) -> F.Column:
    """Which of the intervals of these widths, laid end to end from 0, holds the value."""
    ends = list(accumulate(widths))
    last = max((i for i, width in enumerate(widths) if width), default=0)
    return sum(((value >= F.lit(end)).cast("int") for end in ends[:last]), F.lit(0))


def pack(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, float, float, int]]:
    """Places for groups ``(family, members)``: ``family, members, low, high, shard``; ``room`` is reduced.

    The members whose chance lies from ``low`` to ``high`` go to that shard.
    """
    places = []
    for family, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        done = 0
        while done < members:
            left = members - done
            shard = min((s for s in range(len(room)) if room[s] >= left), key=lambda s: room[s], default=None)
            if shard is None:
                shard = max(range(len(room)), key=lambda s: room[s])
            taken = min(left, room[shard])
            places.append((family, members, done / members, (done + taken) / members, shard))
            room[shard] -= taken
            done += taken
    return places


def quotas(flows: list[tuple[int, int, int]], room: list[int]) -> list[float]:
    """The share of those who wish to enter each shard that may, given ``(shard, home, rows)`` of all groups."""
    shards = range(len(room))
    load, coming = [0] * len(room), [0] * len(room)
    for shard, home, n in flows:
        load[shard] += n
        coming[home] += n * (shard != home)
    quota = [1.0] * len(room)
    for _ in shards:  # who may not leave takes up room, which can lower the next quota
        going = [0.0] * len(room)
        for shard, home, n in flows:
            going[shard] += n * quota[home] * (shard != home)
        quota = [min(1.0, max(0.0, room[s] * (1 + SLACK) - load[s] + going[s]) / max(1, coming[s])) for s in shards]
    return quota


def _gathered(cells: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """Members of each group by first shard (``start``), moved towards the group's most common shard."""
    for turn in range(rounds):
        votes = cells.groupBy("family", "shard").agg(F.sum("n").alias("votes"))
        homes = votes.groupBy("family").agg(
            F.max_by("shard", F.struct("votes", F.xxhash64(F.lit(turn), "family", "shard"))).alias("home"))
        wishes = cells.join(homes, "family").checkpoint()
        flows = [tuple(r) for r in wishes.groupBy("shard", "home").agg(F.sum("n")).collect()]  # at most shards squared
        if all(shard == home for shard, home, _ in flows):
            break
        moves = _chance("family", turn) < _of(quotas(flows, room), "home")
        cells = wishes.withColumn("shard", F.when(moves, F.col("home")).otherwise(F.col("shard"))).drop("home")
    return cells


def _numbered(placed: DataFrame, sizes: list[int]) -> DataFrame:
    """Number each shard's rows from 0, groups first; rows beyond its size fill the places left in others."""
    shards, mean = len(sizes), max(1, sum(sizes) // len(sizes))
    cell = min(CELL_ROWS, -(-mean // BUCKETS))
    # A group larger than a cell gets cells of its own, so that every group stays in one piece of the order.
    large = F.col("members") > cell
    pieces = F.ceil(F.least("members", F.lit(mean)) / cell)
    keys = ["shard", "level", "bucket", "own", "piece"]
    placed = placed.withColumn("bucket", F.pmod("family", F.lit(-(-mean // cell)))) \
        .withColumn("own", F.when(large, F.col("family")).otherwise(0)) \
        .withColumn("piece", F.when(large, F.pmod("draw", pieces)).otherwise(0)).checkpoint()
    cells = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
    load = [totals.get(s, 0) for s in range(shards)]
    earlier = F.sum("n").over(W.partitionBy("shard").orderBy(*keys[1:]).rowsBetween(W.unboundedPreceding, -1))
    starts = cells.withColumn("start", F.coalesce(earlier, F.lit(0))).drop("n")
    at = placed.join(starts, keys).withColumn(
        "at", F.col("start") + F.row_number().over(W.partitionBy(*keys).orderBy("family", "doc_id")) - 1)

    beyond = [max(0, n - size) for n, size in zip(load, sizes)]
    gaps = [max(0, size - n) for n, size in zip(load, sizes)]
    before = [total - own for total, own in zip(accumulate(beyond), beyond)]
    first = [n - (total - own) for n, total, own in zip(load, accumulate(gaps), gaps)]
    return at.withColumn("over", F.col("at") - _of(sizes, "shard")) \
        .withColumn("spare", F.when(F.col("over") >= 0, F.col("over") + _of(before, "shard"))) \
        .withColumn("shard", F.when(F.col("spare").isNull(), F.col("shard")).otherwise(_interval(F.col("spare"), gaps))) \
        .withColumn("slot", F.when(F.col("spare").isNull(), F.col("at")).otherwise(F.col("spare") + _of(first, "shard")).cast("bigint"))


def assign_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS,
                  rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``shard`` counts from 0 and shards differ by at most one row; ``slot``
    numbers the rows of a shard from 0 without gaps. ``size`` is the text's
    UTF-8 length plus eight bytes. A NULL text counts as an empty one, a row
    without an id as a row like any other, and repeated rows get a slot each.
    """
    rows = _narrow(docs, doc_id, text).checkpoint()
    small, larger = divmod(rows.count(), shards)
    sizes = [small + (s < larger) for s in range(shards)]
    groups = rows.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()

    room = list(sizes)
    hundredth = groups.where(F.col("members") > small / 100)  # at most a hundred for each shard
    places = F.broadcast(docs.sparkSession.createDataFrame(
        pack([tuple(r) for r in hundredth.collect()], room), "family long, members long, low double, high double, shard int"))
    chance = _chance("draw", 0)
    placed = rows.join(places, "family").where((chance >= F.col("low")) & (chance < F.col("high"))) \
        .withColumn("level", F.when(F.col("high") - F.col("low") == 1, 0).otherwise(1))

    others = rows.join(places, "family", "left_anti").withColumn("start", _interval(_chance("draw", 1) * sum(room), room))
    cells = others.groupBy("family", "start").agg(F.count(F.lit(1)).alias("n")).join(groups, "family") \
        .withColumn("shard", F.col("start"))
    others = others.join(_gathered(cells, room, rounds).drop("n"), ["family", "start"], "left") \
        .withColumn("shard", F.coalesce("shard", "start")).withColumn("level", F.when(F.col("members").isNull(), 3).otherwise(2)) \
        .withColumn("members", F.coalesce("members", F.lit(1)))
    columns = [*rows.columns, "members", "shard", "level"]
    return _numbered(placed.select(columns).union(others.select(columns)), sizes).select("doc_id", "size", "text_crc32", "shard", "slot")

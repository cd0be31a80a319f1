"""URL rules looked up in a cascade of Bloom filters, exactly and without a join.

A rule is a host and the beginning of a path, like ``example.org/es/``; it
fits the host, its subdomains and every path that starts so, and the longest
fitting rule wins. Each URL has a handful of keys that a rule could equal.
The first filter of a cascade holds the listed keys; the second holds the
keys of the corpus that the first takes for listed by mistake; the third the
listed keys that the second takes for such mistakes; and so on until a level
makes no mistake. Since the levels cover every key of the corpus, the answer
is exact for all of them. A second cascade tells blocking from allowing rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Listed keys per cascade. A longer list is spread over several cascades by a hash of the key,
#: so that each broadcast stays under about 100 MB.
CASCADE_KEYS = 50_000_000
BLOCK_BITS = 1 << 15


@dataclass
class BloomLevel:
    """One Bloom filter over keys that are given by two 64-bit hashes."""

    seed: int
    bits: int
    hashes: int
    data: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint8))

    def positions(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Bit positions, one row per hash function."""
        start = (one ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        start ^= start >> np.uint64(32)
        step = (two + np.uint64(self.seed)) * np.uint64(0xC2B2AE3D27D4EB4F) | np.uint64(1)
        return (start + np.arange(self.hashes, dtype=np.uint64)[:, None] * (step ^ (step >> np.uint64(31)))) % np.uint64(self.bits)

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        at = self.positions(one, two)
        return ((self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)


@dataclass
class Cascade:
    levels: list[BloomLevel] = field(default_factory=list)

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first level that rejects it decides."""
        listed, open_keys = np.zeros(len(one), bool), np.arange(len(one))
        for depth, level in enumerate(self.levels):
            passed = level.contains(one[open_keys], two[open_keys])
            listed[open_keys] = passed if depth % 2 == 0 else ~passed
            open_keys = open_keys[passed]
        return listed


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"))


def _filled(level: BloomLevel, keys: DataFrame) -> BloomLevel:
    """Set the bits of all keys: tasks make blocks of bits, Spark merges them block by block."""
    def blocks(batches):
        for batch in batches:
            one, two = (batch[c].to_numpy().view(np.uint64) for c in ("one", "two"))
            at = np.unique(level.positions(one, two))
            names, begins = np.unique(at // np.uint64(BLOCK_BITS), return_index=True)
            made = []
            for inside in np.split(at % np.uint64(BLOCK_BITS), begins[1:]) if len(at) else []:
                flags = np.zeros(BLOCK_BITS, np.uint8)
                flags[inside] = 1
                made.append(np.packbits(flags, bitorder="little").tobytes())
            yield pd.DataFrame({"block": names.astype(np.int64), "bits": made})

    data = np.zeros(-(-level.bits // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
    merged = keys.mapInPandas(blocks, "block bigint, bits binary").groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    for row in merged.toLocalIterator():  # the filter itself, whose size the number of listed keys bounds
        data[row["block"] * BLOCK_BITS // 8:][:BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    level.data = data
    return level


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that accepts every ``key`` of ``listed`` and rejects every one of ``others``.

    The two must not share a key. Keys of neither table may get any answer.
    """
    inside, outside = _hashed(listed).distinct().checkpoint(), _hashed(others).distinct().checkpoint()
    cascade, wrong = Cascade(), max(1, outside.count())
    while count := inside.count():
        # The first level lets through about as many other keys as there are listed ones; later ones halve.
        rate = min(0.5, count / wrong) if not cascade.levels else 0.5
        bits = max(64, math.ceil(count * math.log2(1 / rate) / math.log(2)))
        level = _filled(BloomLevel(len(cascade.levels) + 1, bits, max(1, round(math.log2(1 / rate)))), inside)
        cascade.levels.append(level)
        mistaken = F.pandas_udf(lambda a, b, level=level: pd.Series(level.contains(
            a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64))), "boolean")
        wrong = count
        inside, outside = outside.where(mistaken("one", "two")).checkpoint(), inside
    return cascade


def _contained(cascades: list[Cascade], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which keys are listed; a key belongs to the cascade that its hash names."""
    found, part = np.zeros(len(one), bool), one.view(np.int64) % len(cascades)
    for i, cascade in enumerate(cascades):
        own = part == i
        found[own] = cascade.contains(one[own], two[own])
    return found


def _cascades(listed: DataFrame, others: DataFrame) -> list[Cascade]:
    parts = max(1, -(-listed.count() // CASCADE_KEYS))
    own = lambda keys, i: keys.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == i) if parts > 1 else keys
    return [build_cascade(own(listed, i), own(others, i)) for i in range(parts)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _candidate_keys(labels: list[int], lengths: list[int]) -> Column:
    """The texts a fitting rule can have: ends of the host joined to beginnings of the path."""
    parts = F.split("host", "\\.")
    hosts = F.transform(F.filter(F.array(*map(F.lit, labels)), lambda n: (n <= F.size(parts)) & (F.col("host") != "")),
                        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of those names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    The longest rule wins, of equally long ones the one with the longer host;
    a rule given with both verdicts blocks. A URL that no rule fits is not on
    the list: its ``rule`` is NULL and it is allowed.
    """
    host, path = host_and_path(F.col(url))
    rules = rules.select("host", "path", "verdict", F.concat("host", "path").alias("key")).where("key IS NOT NULL").checkpoint()
    shapes = rules.select(F.size(F.split("host", "\\.")), F.length("path")).distinct().collect()
    keyed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    if not shapes:
        return keyed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    keys = _candidate_keys(*(sorted({s[i] for s in shapes}) for i in (0, 1)))
    listed = rules.select("key").distinct()
    universe = keyed.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    blocking = rules.where(F.col("verdict") == BLOCK).select("key").distinct()
    member = _cascades(listed, universe.join(listed, "key", "left_anti"))
    blocks = _cascades(blocking, listed.join(blocking, "key", "left_anti"))

    kept = keyed.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["keys"].offsets.to_numpy() - batch["keys"].offsets[0].as_py()
            one, two = (batch[c].flatten().to_numpy().view(np.uint64) for c in ("ones", "twos"))
            listed, blocked = (_contained(c, one, two) for c in (member, blocks))
            best = [max(((len(k), k.find("/"), k, begin + i) for i, k in enumerate(own) if listed[begin + i]), default=None)
                    for begin, own in zip(ends.tolist(), batch["keys"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([b and b[2] for b in best], pa.string()),
                 pa.array([BLOCK if b and blocked[b[3]] else ALLOW for b in best])], [*kept, "rule", "verdict"])

    schema = keyed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).schema
    return keyed.withColumn("keys", keys).withColumns({"ones": F.transform("keys", lambda k: F.xxhash64(k)),
                              "twos": F.transform("keys", lambda k: F.xxhash64(F.lit(1), k))}).mapInArrow(judge, schema)

"""Overlapping time entries of the same user (double booking).

Pairs are found without comparing every entry of a user with every other.
Time is cut into buckets of several sizes, each twice as long as the last. An
entry covers at most two buckets of the smallest size that is as long as
itself, and meets the entries that start in them; a pair is kept only from its
earlier-starting entry. So a pair meets once, and a very long entry costs no
more rows than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The smallest buckets are 2**22 milliseconds long, about 70 minutes.
BUCKET_BITS = 22
#: No start or length beyond this; it keeps sums within 64 bits.
FAR = 1 << 61
_INT = r"^[+-]?[0-9]+$"


def overlapping_entries(records: DataFrame) -> DataFrame:
    """One row per unordered pair of entries with equal e-mail whose spans overlap.

    ``records`` is the flattened fetch log (``entry_id, time_ms, start_ms,
    email, fetched_at``). Each id is taken from its latest fetch (ties: the
    larger time); entries need integer start, integer time > 0 and an e-mail.
    Spans are ``[start, start + time)``, so touching spans do not overlap.
    """
    r = records.select(
        "entry_id", "email", "fetched_at",
        F.when(F.col("start_ms").rlike(_INT), F.col("start_ms").try_cast("long")).alias("s"),
        F.when(F.col("time_ms").rlike(_INT), F.col("time_ms").try_cast("long")).alias("t"),
    )
    latest = r.groupBy("entry_id").agg(F.max_by(F.struct("email", "s", "t"), F.struct("fetched_at", "t")).alias("x"))
    e = latest.select("entry_id", F.col("x.email").alias("email"), F.col("x.s").alias("s"),
                      F.when(F.col("x.t") > 0, F.least("x.t", F.lit(FAR))).alias("t")) \
        .where(F.col("email").isNotNull() & F.col("s").between(-FAR, FAR) & F.col("t").isNotNull()) \
        .withColumn("e", F.col("s") + F.col("t")) \
        .withColumn("bits", F.greatest(F.length(F.bin("t")), F.lit(BUCKET_BITS)))
    sizes = sorted(r[0] for r in e.select("bits").distinct().collect())  # at most 40 bucket sizes
    covering = e.select(F.col("entry_id").alias("a_id"), "email", F.col("s").alias("a_s"), F.col("e").alias("a_e"), "bits",
                        F.explode(F.expr("sequence(shiftright(s, bits), shiftright(e - 1, bits))")).alias("bucket"))
    starting = e.select(F.col("entry_id").alias("b_id"), "email", F.col("s").alias("b_s"), F.col("e").alias("b_e"),
                        F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("bits")) \
        .withColumn("bucket", F.expr("shiftright(b_s, bits)"))
    earlier = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_id") < F.col("b_id")))
    pairs = covering.join(starting, ["email", "bits", "bucket"]).where(earlier & (F.col("b_s") < F.col("a_e")))
    return pairs.select(
        "email",
        F.least("a_id", "b_id").alias("entry_a"), F.greatest("a_id", "b_id").alias("entry_b"),
        (F.least("a_e", "b_e") - F.col("b_s")).alias("overlap_ms"),
    )

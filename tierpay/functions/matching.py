"""Lookups from raw identifiers and free text to consultant and project ids.

Exact lookups are equi-joins against a rule set reduced to one value per key.
Keyword lookups ("the first rule, by position, whose keyword occurs in the
text, ignoring case") are also equi-joins: each distinct text is cut into its
substrings of every keyword length, and those substrings join the keywords.
That is exact, needs no broadcast of the rule set, and costs work in
proportion to the text, not to the number of rules. Only substrings with the
shape of a keyword, such as three letters, a dash and five digits, are joined:
few places of a text look like a keyword.

One missing or very common key may carry a large share of all rows. Where the
rules are too many to broadcast, adaptive execution splits such a key's rows;
see ``joinable``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keywords of more different shapes than this are joined to all substrings of their lengths.
MAX_SHAPES = 2000


def rule_set(rules: DataFrame, name: str) -> DataFrame:
    return rules.where(F.col("rule_set") == F.lit(name))


def exact_lookup(rules: DataFrame, name: str) -> DataFrame:
    """``key → value`` of one rule set, one row per key (lowest position wins a clash)."""
    return rule_set(rules, name).groupBy("key").agg(
        F.min_by("value", F.struct(F.coalesce(F.col("position"), F.lit(0)), F.col("value"))).alias("value"))


def joinable(key: Column) -> Column:
    """The text ``key`` of an aggregated table, as an equal value that is shuffled again when joined.

    Adaptive execution splits the rows of a hot key only if both sides of a
    join come straight from a shuffle. An aggregate that is joined on its own
    key keeps its partitions, which rules that out; a computed key does not.
    The extra shuffle moves one row per key.
    """
    return F.concat(key, F.lit(""))


def map_ids(df: DataFrame, key: Column, rules: DataFrame, name: str, out: str, default: str | None) -> DataFrame:
    """Add ``out``: the rule value whose key equals ``key`` exactly, else ``default``."""
    lookup = exact_lookup(rules, name).select(joinable(F.col("key")).alias("_k"), F.col("value").alias("_v"))
    j = df.withColumn("_key", key).join(lookup, F.col("_key") == F.col("_k"), "left")
    value = F.coalesce(F.col("_v"), F.lit(default)) if default is not None else F.col("_v")
    return j.withColumn(out, value).drop("_key", "_k", "_v")


def shape(text: Column) -> Column:
    """The text with every letter replaced by ``a`` and every digit by ``0``, one character for one."""
    return F.translate(F.regexp_replace(text, r"\p{L}", "a"), "123456789", "000000000")


def _anywhere(length: int, shapes: list[str] | None) -> Column:
    """Regular expression that captures the substring of one length at every place of a text, or only those with one of the ``shapes``."""
    if shapes is None:
        return F.lit(rf"(?s)(?![\x{{DC00}}-\x{{DFFF}}])(?=(.{{{length}}}))")  # never from the middle of a character
    signs = {"a": r"\p{L}", "0": "[0-9]"}
    return F.lit("(?=(" + "|".join("".join(signs.get(c) or (c if ord(c) > 127 else "\\" + c) for c in s) for s in sorted(shapes)) + "))")


def keyword_candidates(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``t, kw``: the substrings of each text ``t`` that have the length and shape of one of the keywords ``kw``."""
    keys = keywords.where(F.col("kw").isNotNull())
    shapes = [r[0] for r in keys.select(shape(F.col("kw"))).distinct().limit(MAX_SHAPES + 1).collect()]
    if len(shapes) > MAX_SHAPES:
        by_length = {n: None for n, in keys.select(F.length("kw")).distinct().collect()}
    else:
        by_length = {n: [s for s in shapes if len(s) == n] for n in {len(s) for s in shapes}}
    found = [F.regexp_extract_all("t", _anywhere(n, by_length[n]), F.lit(1)) if n else F.array(F.lit("")) for n in sorted(by_length)]
    return texts.where(F.col("t").isNotNull()).select("t", F.explode(F.concat(F.array().cast("array<string>"), *found)).alias("kw"))


def keyword_matches(texts: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """For each distinct lower-cased text ``t``: value of the lowest-position rule it contains.

    ``texts`` has one column ``t``. The keyword shapes are read from the rule
    set (one small aggregate); only substrings of those shapes are
    joined.
    """
    kw = rule_set(rules, name).select(F.lower("key").alias("kw"), "position", "value")
    best = kw.groupBy("kw").agg(F.min_by(F.struct("position", "value"), F.struct("position", "value")).alias("b"))
    best = best.select("kw", F.col("b.position").alias("position"), F.col("b.value").alias("value"))
    hits = keyword_candidates(texts, kw).join(best, "kw")
    return hits.groupBy("t").agg(F.min_by("value", F.struct("position", "value")).alias("match"))


def map_by_keyword(df: DataFrame, text: Column, rules: DataFrame, name: str, out: str, default: str) -> DataFrame:
    """Add ``out``: value of the first rule (by position) whose keyword occurs in ``text``.

    Case is ignored on both sides; a NULL text or no match gives ``default``.
    """
    with_t = df.withColumn("_t", F.lower(text))
    texts = with_t.select(F.col("_t").alias("t")).distinct()
    matches = keyword_matches(texts, rules, name).select(joinable(F.col("t")).alias("_mt"), "match")
    j = with_t.join(matches, F.col("_t") == F.col("_mt"), "left")
    return j.withColumn(out, F.coalesce(F.col("match"), F.lit(default))).drop("_t", "_mt", "match")

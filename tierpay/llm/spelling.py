"""Groups of spelling variants: words one character apart, each led to its most frequent form.

Near words are found with PartEnum signatures. The letters of a word are a set
of (letter, how often it came before) pairs, so one inserted or deleted letter
changes one member, and a replaced one two. The members are dealt over
``PARTS`` parts; where at most two of them changed, all but two parts are
equal. A signature is a choice of parts with their contents, and near words
share one exactly. They also share the first or the second half, which is part
of the signature and keeps words of the same letters in another order apart.
Words that share a signature are joined and verified by edit distance.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.session import checkpoint_root

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_LETTERS = "[^a-zÀ-ÿ]+"
PARTS = 4
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as the word it corrects.
LEAD = 2
_SPREAD, _BITS = 0x9E3779B97F4A7C15, (1 << 64) - 1


def lower_runs(text: str | Column) -> Column:
    """The maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text, with A-Z lower-cased."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.filter(F.split(small, NO_LETTERS), lambda run: run != "")


def word_counts(texts: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words long and frequent enough."""
    return texts.select(F.explode(lower_runs(F.col(text))).alias("word")).where(F.length("word") >= least_length) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _mixed(*numbers: int) -> int:
    """One signed 64-bit number made of several."""
    out = 0
    for number in numbers:
        out = (out ^ number) * _SPREAD & _BITS
        out ^= out >> 29
    return out - (1 << 63)


def letter_parts(word: str) -> list[int]:
    """For each part, the sum of the hashes of the word's letter occurrences that belong to it."""
    seen: dict[str, int] = {}
    parts = [0] * PARTS
    for letter in word:
        before = seen[letter] = seen.get(letter, -1) + 1
        member = (ord(letter) + 256 * before) * _SPREAD & _BITS
        parts[(member >> 40) % PARTS] += member
    return parts


def signatures(word: str, changes: int, length: int) -> list[int]:
    """Signatures shared with every word that has ``changes`` other letter occurrences and the same half, if ``length`` is the shorter one's."""
    parts, half = letter_parts(word), length // 2
    ends = zlib.crc32(word[:half].encode()), zlib.crc32(word[len(word) - half:].encode())
    return [_mixed(length, side, end, *kept, *(parts[k] for k in kept))
            for kept in combinations(range(PARTS), PARTS - changes) for side, end in enumerate(ends)]


def _signed(words: DataFrame, changes: int, longer: int = 0) -> DataFrame:
    """One row per word and signature; ``longer`` is by how many letters the words exceed the partner they look for."""
    @F.pandas_udf("array<bigint>")
    def made(column: pd.Series) -> pd.Series:
        return column.map(lambda w: signatures(w, changes, len(w) - longer))

    return words.select("word", "n", F.explode(made("word")).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character, both ways round: ``word, n, near, near_n``."""
    other = {"word": "near", "n": "near_n"}
    replaced = _signed(words, 2)
    pairs = replaced.join(replaced.withColumnsRenamed(other), "signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    longer = _signed(words, 1, longer=1).withColumnsRenamed(other)
    inserted = _signed(words, 1).join(longer, "signature").where(F.levenshtein("word", "near", 1) == 1)
    both = pairs.union(inserted).drop("signature")
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return both.select(F.inline(ways)).distinct()  # a pair can share several signatures


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word's preferred form and the root of its group: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct ``word`` values and their counts ``n``. ``form`` is
    the most frequent near word (of equals the first in code-point order) if it
    is ``LEAD`` times as frequent, else NULL. ``root`` is where the forms lead
    in the end, the word itself if it has none. No words give no rows.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """The last form of every word that has one. Each step doubles the distance covered; counts grow along the way, so it ends."""
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        moved = not step.where("moved").isEmpty()
        roots = step.drop("moved")
    return roots

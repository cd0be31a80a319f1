"""Keyword lookups against a plain search, and how many substrings they join."""

from __future__ import annotations

import random

import pytest

from tierpay.functions import matching


def test_only_substrings_that_look_like_a_keyword_are_joined(spark):
    texts = spark.createDataFrame([("[lon-00042] weekly review of the billing service",), ("no code at all, 12 hours",)], "t string")
    keywords = spark.createDataFrame([("lon-00042",), ("ber-10000",), (None,)], "kw string")
    assert [tuple(r) for r in matching.keyword_candidates(texts, keywords).collect()] == [(texts.first()[0], "lon-00042")]


@pytest.mark.parametrize("max_shapes", [matching.MAX_SHAPES, 1])
def test_first_keyword_in_the_text(spark, monkeypatch, max_shapes):
    monkeypatch.setattr(matching, "MAX_SHAPES", max_shapes)
    draw = random.Random(7)
    signs = "aBñ7 -\n😀"

    def words(count, longest):
        return ["".join(draw.choices(signs, k=draw.randint(0, longest))) for _ in range(count)]

    keys = [k for k in words(60, 5) if len(k) > 1] + [None]
    rules = [("task", key, f"P{i}", i) for i, key in enumerate(keys)]
    texts = words(300, 12) + [None]
    found = matching.map_by_keyword(spark.createDataFrame([(t,) for t in texts], "text string"), matching.F.col("text"),
                                    spark.createDataFrame(rules, "rule_set string, key string, value string, position long"), "task", "project", "none")
    want = [next((value for _, key, value, _ in rules if key and t is not None and key.lower() in t.lower()), "none") for t in texts]
    assert sorted(map(str, found.select("text", "project").collect())) == sorted(
        map(str, spark.createDataFrame(list(zip(texts, want)), "text string, project string").collect()))

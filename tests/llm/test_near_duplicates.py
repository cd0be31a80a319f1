"""Classes equal the connected groups that comparing all pairs of shingle sets gives."""

import random

import pytest

from tierpay.llm import near_duplicates as near_duplicates_module
from tierpay.llm.near_duplicates import bands_and_rows, keep_one_of_each, near_duplicates
from tests.llm.test_decontaminate import words


def shingles(text):
    own = words(text)
    n = min(5, len(own))
    return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    text = {i: t or "" for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and (text[i] == text[j] or common and common >= 0.8 * len(sets[i] | sets[j])):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in sets}


def edited(rng, base, edits):
    own = list(base)
    for _ in range(edits):
        own[rng.randrange(len(own))] = f"e{rng.randrange(10**6)}"
    return " ".join(own)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    out = []
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 250]))]
        out += [edited(rng, base, rng.choice([0, 0, 1, 2, 4, 9])) for _ in range(rng.choice([1, 2, 5, 30]))]
    out += ["", None, "", "?!", "one two", "One, two.", "one two three"]
    rng.shuffle(out)
    return list(enumerate(out, 1))


def test_same_classes_as_all_pairs(spark, docs):
    frame = spark.createDataFrame(docs + [docs[0]], "doc_id long, text string").selectExpr("*", "1 AS class_id", "2 AS node")
    got = near_duplicates(frame).collect()
    assert len(got) == len(docs) + 1
    assert {r.doc_id: r.class_id for r in got} == brute_force(docs)


@pytest.mark.parametrize("block", [1000, 7])
def test_every_link_is_counted(spark, monkeypatch, docs, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", block)
    sets = {t or "": shingles(t) for _, t in docs}
    want = {t: sum(t != u and 5 * len(own & other) >= 4 * len(own | other) > 0 for u, other in sets.items()) for t, own in sets.items()}
    got = near_duplicates(spark.createDataFrame(docs + [docs[0]], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: want[t or ""] for i, t in docs}


def test_one_document_of_each_class_stays(spark, docs):
    frame = spark.createDataFrame(docs + [docs[0]], "doc_id long, text string").selectExpr("*", "'x' AS n")
    kept = keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_force(docs).values()))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_band_choice_reaches_the_wanted_recall():
    bands, rows = bands_and_rows(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999

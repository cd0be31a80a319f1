"""Leaked items are found exactly as a brute-force search over windows finds them."""

import random
import re

import pytest

from tierpay.llm.decontaminate import decontaminate, find_leaks, hit_words, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(len(own), window)
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("window,blocks", [(3, False), (13, False), (4, True)])
def test_matches_brute_force(spark, monkeypatch, window, blocks):
    if blocks:
        monkeypatch.setattr("tierpay.llm.decontaminate.BLOCK_BYTES", 40)
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d9", "E"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 2 * window))) for i in range(25)] + [(90, None), (91, "..."), (7, "a a a a a")]
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(120)]
    docs += [(500, None, "x"), (501, "", None), (502, "?!", "x"), (1, docs[1][1], "x")]
    docs += [(503, f"zzz {items[3][1]}, {items[4][1]} zzz", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    got = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"), window=window) \
        .select("text", "n_words", hit_words().alias("hit"), "items").collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.n_words, row.hit, list(row["items"])) == brute_force(row.text, items, window), row.text


def test_short_overlaps_are_cut_and_contaminated_documents_go(spark):
    item = " ".join(f"w{i}" for i in range(15))
    filler = " ".join(f"f{i}" for i in range(400))
    docs = spark.createDataFrame([
        (1, f"Ünder {filler}. {item.upper()}! end", "keep"), (2, f"{item} and little else", "keep"),
        (3, "clean", "keep"), (4, None, "keep")], "doc_id long, text string, n_words string")
    out = {r.doc_id: r for r in decontaminate(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1].text == f"Ünder {filler}. ! end" and out[1].n_words == "keep"
    assert out[3].text == "clean" and out[4].text is None


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, none).select("n_words", is_contaminated()).collect()] == [(2, False)]
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_long_texts_of_one_word(spark):
    rows = [(1, "the " * 100_000), (2, "the " * 12), (3, f"{'x ' * 50}{'the ' * 13}"), (4, "the end " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, rows[0][1]), (8, rows[3][1])], "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.select("*", hit_words().alias("hit")).collect()} == {
        1: (100_000, 100_000, ["7"]), 2: (12, 0, []), 3: (63, 13, ["7"]), 4: (100_000, 100_000, ["8"])}

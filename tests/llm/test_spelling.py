"""Near words, forms and roots equal those of a brute-force comparison of all words."""

import random
import re
from collections import Counter

import pytest

from tierpay.llm.spelling import signatures, spelling_forms, word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = form[word], root, counts[word], len(near[word]), counts.get(form[word])
    return out


def variants(rng, word, steps):
    letters = "abeinsté÷"
    for _ in range(steps):
        at, kind = rng.randrange(len(word)), rng.randrange(3)
        word = word[:at] + ("" if kind == 0 else rng.choice(letters)) + word[at + (kind < 2):]
    return word


def test_forms_of_random_words(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abeinsté", k=rng.randint(5, 12))) for _ in range(60)]
    words = {variants(rng, rng.choice(bases), rng.randint(0, 4)) for _ in range(1200)}
    counts = {w: rng.choice([3, 4, 5, 8, 16, 30, 100, 300]) for w in words if len(w) > 4}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(frame).collect()}
    want = brute_force(counts)
    assert got == want
    assert len({w for w, r in want.items() if r[1] not in (w, r[0])}) > 10  # chains of more than one form


def test_counts_of_whole_texts(spark):
    texts = ["Hello hello HELLO, hÉllo× hÉllo×-hÉllo×", None, "", "1234 !?", "abcd abcd abcd abcd", "hello_world world,world " * 5000,
             "x" * 100000, "āhelloā 中world中"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    want = {w: n for w, n in runs.items() if n >= 3 and len(w) >= 5}
    assert {r.word: r.n for r in word_counts(frame).collect()} == want and "hÉllo×" in want


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("a, b", [("aabba", "aabbb"), ("aaaaa", "aaaaaa"), ("abcde", "xabcde"), ("abcde", "abcdex"), ("abcdef", "abcxef"), ("aaaaab", "baaaab")])
def test_near_words_share_a_signature(a, b):
    changes, length = 2 - (len(a) != len(b)), min(len(a), len(b))
    assert set(signatures(a, changes, length)) & set(signatures(b, changes, length))

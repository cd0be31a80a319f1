"""Held-out texts get their language; odd texts get a defined answer."""

import random

from tierpay.llm.language import codewords, fit, held_out, identify, train

# Made up for the test: syllables that are typical of each language.
SYLLABLES = {"en": "the ing and sh th ea ou wh".split(), "de": "sch ung der ein ü ß ch ge".split(),
             "fr": "eau que les é ou ment ê ai".split(), "es": "ción ñ los que ar ó ll os".split()}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words)).capitalize()


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang) for i in range(800) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, None, "en"), (1001, "", "de"), (1002, "12 ?! 34", None), (1003, text(rng, "fr", 50000), None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS lang_score")
    got = identify(frame, train(frame)).withColumn("held", held_out("doc_id")).collect()
    assert len(got) == len(rows) and all(0 <= r.lang_score <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 1000]
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.98
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 1000} == {1000: "und", 1001: "und", 1002: "und", 1003: "fr"}


def test_strange_texts():
    """Texts in unlearned languages and random letters stand out; held-out, short and mixed texts do not."""
    rng = random.Random(3)
    model = fit([text(rng, lang) for lang in SYLLABLES for _ in range(200)], [lang for lang in SYLLABLES for _ in range(200)])
    strange = ["吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。", "Все счастливые семьи похожи друг на друга, каждая несчастливая семья",
               " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)), None, "12"]
    assert [model.predict(t)[3] for t in strange] == [True] * len(strange)
    usual = [text(rng, lang, n) for lang in SYLLABLES for n in (1, 2, 3, 10, 60, 3000) for _ in range(20)]
    assert not any(model.predict(t)[3] for t in usual + [f"{a} {b}" for a, b in zip(usual, reversed(usual))])


def test_a_text_between_two_languages_is_ambiguous():
    rng = random.Random(2)
    model = fit([text(rng, lang) for lang in ("en", "de") for _ in range(100)], ["en"] * 100 + ["de"] * 100)
    assert not any(model.predict(text(rng, lang))[2] for lang in ("en", "de") for _ in range(50))
    mixed = [f"{text(rng, 'en', n)} {text(rng, 'de', 200 - n)}" for n in range(60, 140)]
    assert any(model.predict(t)[2] for t in mixed)


def test_no_and_one_language(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify(none, train(none)).count() == 0
    assert fit([], []).predict("text")[0] == "und" and fit(["text"], ["en"]).predict("words")[0] == "en"


def test_codewords_differ():
    for classes in (2, 4, 6, 7, 40):
        codes = codewords(classes)
        apart = min((codes[i] != codes[j]).sum() for i in range(classes) for j in range(i))
        assert apart >= max(1, codes.shape[1] // 5)

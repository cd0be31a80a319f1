"""The pipeline drops what its stages reject and keeps clean documents as they are."""

import random

import corpus_pipeline
from tierpay.llm.tokens import decode_ids
from tierpay.llm.queries import BYTE_RANKS, tokenizer_file
from tests.llm.test_language import SYLLABLES, text


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(9)
    clean = [(i, text(rng, lang, 80), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    item = text(rng, "en", 30)
    extra = [(1000, None, "en"), (1001, "12 34", "en"), (1002, clean[5][1], "x"), (1003, clean[7][1] + " more", None), (1004, item, "en"),
             (1005, "Все счастливые семьи похожи друг на друга", None), (1006, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in clean + extra], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = decode_ids(corpus_pipeline.run(spark, str(tmp_path)), tokenizer_file(BYTE_RANKS)).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in out} == {i: t for i, t, _ in clean}

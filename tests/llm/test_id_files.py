"""Ids read back from files equal the tokenizer's own on whole texts, in order and without gaps."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierpay.llm.id_files import EliasFano, WordEncoder, read_id_files, write_id_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", None, "Plain text, isn't it?", "A" * 3000, "  \n\n two  blanks \t\r\n tab", "é漢字 🙂 é ́x ΣΑΣ",
         "<|endoftext|> 12345 a<|startoftext|>", "dup", "dup", " odd blanks　", "İstanbul they're " * 400]


def test_word_by_word_equals_whole_text():
    whole = Tokenizer.from_file(FILE)
    whole.encode_special_tokens = True
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), 1)
    for text, ids in zip(TEXTS * 2, encoder.encode(TEXTS) + encoder.encode(TEXTS)):
        assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1], text


def test_random_texts_get_the_ids_of_whole_texts():
    """Letters that normalisation turns into a letter and a mark stand before punctuation, blanks and digits."""
    whole = Tokenizer.from_file(FILE)
    whole.encode_special_tokens = True
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), 1)
    odd = [chr(c) for c in (0x130, *range(0x958, 0x960), 0xFB2A, 0xFB2B, 0x1E9E, 0x3A3, 0x301, 0x307, 0x338, 0xAA, 0x1C5, 0x2160, 0x4E2D, 0x3000, 0xA0, 0x1F642)]
    pool, rng = list("abcdeIST") * 3 + odd * 2 + list(".,;:!?'\"()=<>-_") + list("019 \n\t") * 2 + ["'s", "'ll", "<|endoftext|>"], random.Random(6)
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(20000)] + ["ANKARA İLİ, TÜRKİYE."]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == whole.encode(text, add_special_tokens=False).ids + [1], ascii(text)


def test_round_trip(spark, tmp_path):
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(TEXTS * 30)] + [(None, "no id", "x"), (8, "repeated", "x"), (8, "repeated", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = write_id_files(frame, str(tmp_path / "ids"), FILE, 1)
    got = read_id_files(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), 1)
    texts, at = {r[0]: r[1] for r in rows}, 0
    for r in got:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.start == at and (r.doc_id == 8 or ids == np.frombuffer(encoder.encode([texts[r.doc_id]])[0], f"<u{encoder.width}").tolist())
        at += len(ids)
    assert len(list((tmp_path / "ids").iterdir())) == files.count()


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_id_files(spark, write_id_files(none, str(tmp_path / "ids"), FILE, 1)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], list(range(3000)), [3, 3, 10**12, 10**12 + 1], [2**40 * i for i in range(700)]])
def test_select_returns_every_value(values):
    made = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    for first in {0, 1, 255, 256, 257, len(values) // 2}:
        for end in {first, first + 1, 300, len(values)}:
            if first <= end <= len(values):
                assert made.select(first, end).tolist() == values[first:end]
    if len(values) > 1000:
        assert len(made.to_bytes()) < len(values)

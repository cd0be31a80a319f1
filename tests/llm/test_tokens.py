"""Token ids equal the library's own on whole texts, and decoding gives the text back."""

import os

import numpy as np
import tiktoken

from tierpay.llm import tokens

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")

TEXTS = ["", None, "Plain text, isn't it?", "a" * 5000, " " * 5000 + "x", "é漢字 🙂 \n\n\t tabs", "<|endoftext|>",
         "dup", "dup", "they're  here \n now 12345 " * 400, "x y z ́ '" * 300]


def test_pieces_change_no_token():
    ranks = tokens.read_ranks(RANKS)
    whole = tiktoken.Encoding("whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in filter(None, TEXTS):
        for size in (1, 7, 100):
            parts = list(tokens.pieces(text, size))
            assert "".join(parts) == text
            assert [i for p in parts for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)


def test_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'own' AS decoded")
    back = tokens.decode_ids(tokens.encode_texts(docs, RANKS), RANKS).collect()
    assert len(back) == len(TEXTS)
    for row in back:
        assert bytes(row.decoded).decode() == (row.text or "")
        assert len(row.token_ids) % 4 == 0 and bool(row.text) == bool(len(np.frombuffer(row.token_ids, "<u4")))
    assert tokens.encode_texts(docs.limit(0), RANKS).count() == 0

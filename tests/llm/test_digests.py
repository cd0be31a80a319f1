"""Counts and digests that the jobs return equal those of the tokenizers' own ids of whole texts."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.conftest import data_root
from tierpay.llm import queries
from tierpay.llm.tokens import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return [made.ids for made in tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_round_trip(spark, folder, texts):
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(queries.tokenizer_file(queries.BYTE_RANKS)), special_tokens={})
    want = [(doc, len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
            for doc, text in texts for ids in [encoding.encode_ordinary(text)]]
    assert sorted(map(tuple, queries.token_round_trip(spark, folder).collect())) == sorted(want)


def test_document_id_files(spark, folder, texts, word_ids):
    got = queries.document_id_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [doc for doc, _ in texts]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    want = [(doc, len(ids) + 1, zlib.crc32(packed([*ids, 1]))) for (doc, _), ids in zip(texts, word_ids)]
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)


def test_packed_documents(spark, folder, texts, word_ids):
    want = [(doc, at // 2048, at, len(part), zlib.crc32(packed(part))) for (doc, _), ids in zip(texts, word_ids)
            for at in range(0, len(ids) + 1, 2048) for part in [[*ids, 0][at:at + 2048]]]
    got = queries.packed_documents(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= 1.02 * sum(ends.values()) / 2048 + 1

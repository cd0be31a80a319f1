"""Byte-level BPE token ids of texts, and the bytes back from ids.

The ranks come from a local file in the ``.tiktoken`` format. It is read once
by the driver and shipped with the task, so executors need no copy. Ids
travel as packed little-endian unsigned 32-bit integers: four bytes a token,
hashed or stored as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tierpay.llm.words import in_small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of the split pattern has white space after another character, so
#: a text may be cut between the two without changing any token.
SAFE_BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n\t])")
PIECE_CHARS = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: base64 text, a blank, the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of at least ``size`` characters."""
    at = 0
    while len(text) - at > size and (cut := SAFE_BOUNDARY.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class ByteBpe:
    """Encoder and decoder over one set of ranks; special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return b"".join(np.array(self._encoding.encode_ordinary(p), "<u4").tobytes() for p in pieces(text))

    def decode(self, ids: bytes) -> bytes:
        return self._encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _with_column(docs: DataFrame, ranks_path: str, source: str, column: str, step: str) -> DataFrame:
    """Add the binary ``column`` that ``ByteBpe.<step>`` makes of ``source``; a column of that name is replaced."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in docs.columns if c != column]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(column, T.BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = getattr(ByteBpe(ranks.value), step)
        for batch in batches:
            made = pa.array([change(v) for v in _values(batch.column(source), step)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], [*kept, column])

    return in_small_batches(docs).mapInArrow(convert, schema)


def _values(column: pa.Array, step: str) -> Iterator:
    empty = "" if step == "encode" else b""
    return (v.as_py() or empty for v in column)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as packed unsigned 32-bit integers.

    A NULL or empty text has no ids (an empty value, never NULL). All rows and
    other columns stay as they are.
    """
    return _with_column(docs, ranks_path, text, ids, "encode")


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for.

    They are raw bytes: a slice of ids may begin or end inside a character.
    NULL ids give no bytes.
    """
    return _with_column(docs, ranks_path, ids, decoded, "decode")

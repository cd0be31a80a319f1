"""Words and word n-grams of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of ASCII letters and digits and of non-ASCII characters, with
A-Z lower-cased. Because every character outside ASCII is part of a word, the
rule works on UTF-8 bytes and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BYTE = np.arange(256)
IS_WORD = (_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39)) \
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
GROUP_BYTES = 1 << 20
BATCH_ROWS = 500


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n."""
    steps = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    steps[:, :1] = 1
    up, down = np.multiply.accumulate(steps, axis=1)
    return up, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _word_spans(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and end bytes of the words in one run of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = IS_WORD[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = powers if len(data) < len(powers[0]) else _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data] + np.uint64(1)) * up[:len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts]), starts, ends


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a run of bytes into pieces of about GROUP_BYTES, never inside a word."""
    at = 0
    while len(data) - at > 2 * GROUP_BYTES:
        gaps = np.flatnonzero(~IS_WORD[data[at + GROUP_BYTES:at + 2 * GROUP_BYTES]])
        if not len(gaps):  # one word of more than GROUP_BYTES: look for its end
            gaps = np.flatnonzero(~IS_WORD[data[at + GROUP_BYTES:]])
            if not len(gaps):
                break
        end = at + GROUP_BYTES + int(gaps[0])
        yield at, data[at:end]
        at = end
    yield at, data[at:]


@dataclass
class Words:
    """Words of the texts ``first`` to ``last - 1`` of a batch.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``; ``starts``
    and ``ends`` are byte offsets within the word's own text.
    """

    first: int
    last: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def word_groups(texts: list[bytes]) -> Iterator[Words]:
    """Words of all texts, in groups whose bytes stay near GROUP_BYTES (or one longer text)."""
    lo, powers = 0, _power_tables(min(2 * GROUP_BYTES, sum(map(len, texts)) + len(texts)) + 1)
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and (hi == lo or size + len(texts[hi]) < GROUP_BYTES):
            size += len(texts[hi]) + 1
            hi += 1
        data = np.frombuffer(b"\n".join(texts[lo:hi]), np.uint8)
        found = [(h, s + at, e + at) for at, piece in _pieces(data) for h, s, e in [_word_spans(piece, powers)]]
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts[lo:hi]])))
        bounds = np.searchsorted(starts, begins)
        own = np.repeat(begins[:-1], np.diff(bounds))
        yield Words(lo, hi, hashes, starts - own, ends - own, bounds)
        lo = hi


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; position i covers words i to i + n - 1."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k:len(hashes) - n + 1 + k]
    return mix(total)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands Python workers few texts at a time.

    Spark's usual batch of 10,000 rows can hold gigabytes of text. A smaller
    setting of the session's own stays.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name, "0") or 0) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL is the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]

"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A file holds the documents of one range of document ids, in ascending order:

* the ids of all its documents, one after another, two or four bytes each;
* where each document ends, as an Elias-Fano sequence;
* the document ids, less the smallest, as another one.

An Elias-Fano sequence of n ascending numbers below u takes about
2 + log2(u / n) bits a number: the low bits are packed as they are, the high
bits are counted in unary. The position of every 256th one-bit is kept, so a
single boundary is found by reading a short stretch (``select``) instead of a
table of 64-bit offsets.
"""

from __future__ import annotations

import posixpath
import struct
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierpay.llm.shared import Shared
from tierpay.llm.words import in_small_batches

MAGIC = b"IDFILE01"
#: Magic, documents, documents without an id, ids, bytes per id, smallest document id, bytes of the two sequences.
HEADER = "<8sQQQQqQQ"
SAMPLE_EVERY = 256
CACHED_WORDS = 400_000
READ_DOCUMENTS = 500


class EliasFano:
    """An ascending sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE_EVERY].astype("<u8"))

    def to_bytes(self) -> bytes:
        return struct.pack("<5Q", self.count, self.low_bits, len(self.low), len(self.high), len(self.samples)) \
            + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high, samples = struct.unpack_from("<5Q", data)
        return cls(count, low_bits, np.frombuffer(data, np.uint8, low, 40), np.frombuffer(data, np.uint8, high, 40 + low),
                   np.frombuffer(data, "<u8", samples, 40 + low + high))

    def select(self, first: int, end: int) -> np.ndarray:
        """The values at positions ``first`` to ``end - 1``."""
        if first >= end:
            return np.empty(0, np.int64)
        start = int(self.samples[first // SAMPLE_EVERY])
        stop = int(self.samples[-(-end // SAMPLE_EVERY)]) if -(-end // SAMPLE_EVERY) < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8:stop // 8 + 1], bitorder="little")
        bits[:start % 8] = 0
        skip = first % SAMPLE_EVERY
        ones = np.flatnonzero(bits)[skip:skip + end - first] + start // 8 * 8
        begin, width = first * self.low_bits, (end - first) * self.low_bits
        low = np.unpackbits(self.low[begin // 8:(begin + width) // 8 + 1], bitorder="little")[begin % 8:][:width]
        low = low.reshape(end - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(first, end) << self.low_bits) + low


def stays_letters(word: str) -> bool:
    """Whether a word of letters has only letters after normalisation, too: the capital I with a dot, for one, becomes a letter and a mark."""
    return word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha()


def _lowered(text: str) -> str:
    """The text with A-Z lower-cased, or as it is if it may hold combining marks, which join capitals and small letters differently."""
    data = text.encode()
    return text if b"\xcc" in data or b"\xcd" in data else data.lower().decode()


class WordEncoder:
    """Ids of whole texts from a tokenizer that lower-cases and whose tokens never span a blank or a line end.

    Texts are encoded word by word: known words are looked up, and new ones are
    encoded many at a time.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.width = 2 if max(end_id, *vocabulary.values()) < 1 << 16 else 4
        self._end = end_id.to_bytes(self.width, "little")
        self._known: dict[str, bytes] = {}
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._tokenizer.encode_special_tokens = True  # a pickled tokenizer loses this setting

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, ``width`` bytes each, followed by the end id."""
        split = [_lowered(t or "").replace("\n", " ").split(" ") for t in texts]
        known = self._known
        new = self._encoded(set().union(*split).difference(known))
        known.update(new)
        ids = [b"".join(map(known.__getitem__, words)) + self._end for words in split]
        if len(known) > CACHED_WORDS:  # frequent words came first and stay
            for word in new:
                del known[word]
        return ids

    def _encoded(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word and of its parts: marks after the last letter never share a token with the letters."""
        stems = {w: w.rstrip(punctuation) for w in words if not w.isalpha()}
        marked = {w: (stem, w[len(stem):]) for w, stem in stems.items() if stem.isalpha() and stays_letters(stem)}
        parts = {part for pair in marked.values() for part in pair}
        missing = (words - marked.keys()) | {p for p in parts if p not in self._known}
        out = self._letters([w for w in missing if w.isalpha()])
        other = [w for w in missing if w not in out]
        for word, made in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            out[word] = self._packed(made.ids)
        for word, pair in marked.items():
            out[word] = b"".join(out[p] if p in out else self._known[p] for p in pair)
        return out

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters only, encoded many at a time: each ends with the one token that marks an end."""
        chunks, out = [words[i:i + 500] for i in range(0, len(words), 500)], {}
        for chunk, made in zip(chunks, self._tokenizer.encode_batch_fast([" ".join(c) for c in chunks], add_special_tokens=False)):
            ends = (np.flatnonzero(self._ends_word[made.ids]) + 1) * self.width
            if len(ends) == len(chunk):
                packed, ends = self._packed(made.ids), ends.tolist()
                out.update((w, packed[a:b]) for w, a, b in zip(chunk, [0, *ends], ends))
        return out

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_id_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Encode every whole text, write the ids under ``path`` and list the files: ``file, documents, ids, start``.

    Files follow one another in ascending order of document id; ``start`` is
    the number of ids in all files before. Each document's ids end with
    ``end_id``, also those of an empty or NULL text. Documents without an id
    come first; repeated ids stand side by side. A task that runs twice
    replaces its file by an equal one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = Shared(docs.sparkSession, WordEncoder(file.read(), end_id))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = shared.value, TaskContext.get().partitionId()
        system, folder = _file_system(path)
        name = posixpath.join(folder, f"part-{number:06d}.ids")
        system.create_dir(folder, recursive=True)
        trial = f"{name}.{uuid.uuid4().hex}"
        doc_ids, lengths, missing = [], [], 0
        with system.open_output_stream(trial) as out:
            for batch in batches:
                for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                    out.write(ids)
                    lengths.append(len(ids) // encoder.width)
                    missing += doc is None
                    if doc is not None:
                        doc_ids.append(doc)
            ends = EliasFano.encode(np.cumsum(lengths, dtype=np.int64)).to_bytes()
            least = min(doc_ids, default=0)
            names = EliasFano.encode(np.array([d - least for d in doc_ids], np.uint64)).to_bytes()
            out.write(ends + names + struct.pack(HEADER, MAGIC, len(lengths), missing, sum(lengths), encoder.width, least, len(ends), len(names)))
        if lengths:
            system.move(trial, name)
            yield pa.RecordBatch.from_pydict({"number": [number], "file": [posixpath.basename(name)], "documents": [len(lengths)], "ids": [sum(lengths)]})
        else:
            system.delete_file(trial)

    rows = in_small_batches(docs).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    files = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")) \
        .mapInArrow(write, "number bigint, file string, documents bigint, ids bigint").collect()  # one row per file
    listed, start = [], 0
    for f in sorted(files):
        listed.append((f"{path.rstrip('/')}/{f['file']}", f["documents"], f["ids"], start))
        start += f["ids"]
    return docs.sparkSession.createDataFrame(listed, "file string, documents bigint, ids bigint, start bigint")


def read_id_file(path: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Documents of one file, a few at a time: their ids, their boundaries in the file, their token ids."""
    system, name = _file_system(path)
    with system.open_input_file(name) as file:
        size = file.size()
        magic, count, missing, _, width, least, ends_size, names_size = struct.unpack(HEADER, file.read_at(struct.calcsize(HEADER), size - struct.calcsize(HEADER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token-id file")
        names = EliasFano.from_bytes(file.read_at(names_size, size - struct.calcsize(HEADER) - names_size))
        ends = EliasFano.from_bytes(file.read_at(ends_size, size - struct.calcsize(HEADER) - names_size - ends_size))
        begin = 0
        for first in range(0, count, READ_DOCUMENTS):
            last = min(count, first + READ_DOCUMENTS)
            bounds = np.concatenate(([begin], ends.select(first, last)))
            docs = [None] * max(0, min(last, missing) - first) \
                + (names.select(max(first, missing) - missing, max(last, missing) - missing) + least).tolist()
            yield docs, bounds, np.frombuffer(file.read_at(int(bounds[-1] - begin) * width, begin * width), f"<u{width}")
            begin = int(bounds[-1])


def read_id_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` over all files, ``token_ids`` packed as 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for docs, bounds, ids in read_id_file(path):
                    inside = bounds - bounds[0]
                    packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(inside[:-1], inside[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(bounds[:-1] + start, pa.int64()),
                                                      pa.array(packed, pa.binary())], ["doc_id", "start", "token_ids"])

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, token_ids binary")

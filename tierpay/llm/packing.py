"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are packed by best-fit decreasing: longest first, each into the open
sequence that it fills best. Documents of equal length are interchangeable, so
the packing is planned on the number of documents of each length alone: the
plan takes whole groups of them at a time, stays the same size for any number
of documents, and yet puts every document where packing them one by one would.
Tasks number the documents of each length, and a document's number says which
sequence of the plan is its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tierpay.llm.id_files import WordEncoder
from tierpay.llm.shared import Shared
from tierpay.llm.words import in_small_batches
from tierpay.session import checkpoint_root

CAPACITY = 2048
#: More documents of one length than this cannot be numbered.
NUMBERS = 1 << 44


class OpenSequences:
    """Open sequences by the room left in them, under a segment tree that finds the tightest fit in logarithmic time.

    A leaf stands for an amount of room, and holds runs ``(first, count)`` of
    sequences with consecutive numbers that have this much left.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int, count: int) -> tuple[int, int]:
        """Up to ``count`` sequences with this much room, as one run."""
        first, held = self.runs[room].pop()
        if held > count:
            self.runs[room].append((first + count, held - count))
        elif not self.runs[room]:
            self._mark(room, False)
        return first, min(held, count)

    def tightest(self, length: int) -> int | None:
        """The least room that is at least ``length`` and left in some sequence."""
        node = length + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:  # up, until a filled subtree lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node >>= 1
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]


@dataclass
class Plan:
    """Where the documents of each length go, in runs of consecutive document numbers.

    Each sequence of a run takes ``each`` documents, the first of them at
    ``offset``; ``keys`` orders the runs by length and first document number.
    """

    keys: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    sequences: int

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence of each document and its offset there."""
        keys = lengths * NUMBERS + numbers
        run = np.searchsorted(self.keys, keys, "right") - 1
        along, inside = np.divmod(keys - self.keys[run], self.each[run])
        return self.first[run] + along, self.offset[run] + inside * lengths


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts[length]`` documents of each length into sequences of ``capacity`` tokens."""
    sequences, runs, made = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        number = 0
        while left := counts[length] - number:
            room = sequences.tightest(length)
            each = (room or capacity) // length  # a sequence stays the tightest fit until it has no room for another one
            if room is None:
                room, first, count = capacity, made, -(-left // each)
                made += count
            else:
                first, count = sequences.take(room, -(-left // each))
            placed = min(left, count * each)
            runs.append((length * NUMBERS + number, first, capacity - room, each))
            whole, rest = divmod(placed, each)
            sequences.add(room - each * length, first, whole)
            if rest:
                sequences.add(room - rest * length, first + whole, 1)
            number += placed
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(*columns, made)


def _token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Token ids of each document, cut where they exceed the capacity; ``number`` counts a task's pieces of equal length."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = Shared(docs.sparkSession, WordEncoder(file.read(), end_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, numbers = shared.value, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            size = encoder.width * capacity
            ids = encoder.encode(batch["text"].to_pylist())
            rows = np.repeat(np.arange(len(ids)), [-(-len(i) // size) for i in ids])
            pieces = np.concatenate([np.arange(-(-len(i) // size)) for i in ids] or [np.zeros(0, np.int64)]).astype(np.int64)
            parts = [ids[row][piece * size:(piece + 1) * size] for row, piece in zip(rows.tolist(), pieces.tolist())]
            lengths = np.array([len(p) // encoder.width for p in parts], np.int64)
            order = np.argsort(lengths, kind="stable")
            _, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
            number = np.empty(len(parts), np.int64)
            number[order] = np.arange(len(parts)) - np.repeat(first, count) + numbers[lengths[order]]
            np.add.at(numbers, lengths, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(pieces * capacity), pa.array(lengths),
                 pa.array(parts, pa.binary()), pa.array(np.full(len(parts), encoder.width), pa.int32()), pa.array(np.full(len(parts), task)), pa.array(number)],
                ["doc_id", "piece", "start", "length", "ids", "width", "task", "number"])

    rows = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
                                   "ids binary, width int, task bigint, number bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack all documents into few sequences: ``doc_id, piece, start, length, token_ids, sequence_id, offset``.

    A document's ids end with ``end_id``, also those of an empty or NULL text.
    Only documents of more than ``capacity`` tokens are cut; all their pieces
    but the last fill a sequence. ``start`` counts the document's ids before the
    piece, ``token_ids`` are packed unsigned 32-bit integers, and the pieces of
    a sequence follow one another from offset 0 without gaps. Repeated rows and
    rows without an id are packed like all others; other columns are ignored.
    The ids are kept in a new folder under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/token-pieces-{uuid.uuid4().hex}"
    _token_pieces(docs, tokenizer_file, end_id, capacity, doc_id, text).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    held = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    tasks = held.select("task", "length", "held", F.coalesce(before, F.lit(0)).alias("before")).checkpoint()
    counts = tasks.groupBy("length").agg(F.sum("held").alias("n")).collect()  # at most one row per possible length
    shared = Shared(spark, best_fit_decreasing({r["length"]: r["n"] for r in counts}, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.places(batch["length"].to_numpy(), batch["number"].to_numpy())
                wide = [np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes() for ids, width in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(wide, pa.binary()), *map(pa.array, found)],
                                                 ["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset"])

    numbered = pieces.join(tasks.drop("held"), ["task", "length"]) \
        .select("doc_id", "piece", "start", "length", "ids", "width", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
                                      "token_ids binary, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``token_ids`` one after another, and where each document ends (``ends``)."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))  # no more of them than a sequence has tokens
    return packed.groupBy("sequence_id").agg(pieces.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids"),
        F.transform("p", lambda p: p["offset"] + p["length"]).alias("ends"))

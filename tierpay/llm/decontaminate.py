"""Benchmark decontamination: find and remove test items that leaked into documents.

All items go into one generalised suffix automaton over words. A document's
words are streamed through it, which gives at each word the length of the
longest run ending there that some item contains. Runs of ``window`` words
(or a whole shorter item) mark their words as hit.

Only words that occur in some item can move the automaton, so a vectorised
look-up finds the stretches of such words first, and stretches shorter than
the shortest window are never walked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierpay.llm.shared import Shared
from tierpay.llm.words import in_small_batches, utf8, word_groups

WINDOW_WORDS = 13
COVERAGE_ONE_IN = 20
#: Items are taken in blocks of about this many bytes of text: one automaton is built, broadcast and
#: held by each Python worker at a time, whatever the number of items.
BLOCK_BYTES = 16 << 20

SPAN = T.StructType([T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
                     T.StructField("first_byte", T.LongType()), T.StructField("end_byte", T.LongType())])
FOUND = ("n_words", "spans", "items")


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, words.tolist()) for item, words in items if len(words)]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.vocabulary = np.unique(np.concatenate([w for _, w in items] or [np.empty(0, np.uint64)]))
        self.shortest = min((min(len(w), window) for _, w in sequences), default=0)
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, tuple[int, set[str]]] = {}
        for item, words in sequences:
            for at, state in self._window_ends(words):
                if len(words) >= window:
                    self.windows.setdefault(state, set()).add(item)
                elif at == len(words) - 1:
                    self.whole.setdefault(state, (len(words), set()))[1].add(item)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; returns the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state, at = self._new(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        clone = self._new(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = clone
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest known run ending at ``word``: its state and its length."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (following, length + 1) if following is not None else (0, 0)

    def _window_state(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a run.

        Walks go on from there. Only windows count, and a run that kept growing
        would make this climb longer with every word of a repetitive text.
        """
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _window_ends(self, words: list[int]) -> Iterator[tuple[int, int]]:
        state = length = 0
        size = min(len(words), self.window)
        for at, word in enumerate(words):
            state, length = self._step(state, length, word)
            if length >= size:
                state, length = self._window_state(state, size), size
                yield at, state

    def matches(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint hit stretches ``(first word, end word)`` of a document, and the items found."""
        spans: list[list[int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return [], items
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.diff((self.vocabulary[at] == words).astype(np.int8), prepend=0, append=0)
        begins, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        long = ends - begins >= self.shortest
        seen: set[int] = set()
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            state = length = 0
            for i, word in enumerate(words[begin:end].tolist(), begin):
                state, length = self._step(state, length, word)
                hit = 0
                if length >= self.window:
                    hit = length = self.window
                    state = self._window_state(state, hit)
                    seen.add(state)
                if self.whole:
                    hit = max(hit, self._whole_items(state, length, items))
                if hit:
                    first = i + 1 - hit
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, i + 1])
        for state in seen:
            items |= self.windows.get(state, set())
        return [(a, b) for a, b in spans], items

    def _whole_items(self, state: int, length: int, items: set[str]) -> int:
        """Collect short items that end here; returns the length of the longest."""
        longest = 0
        while state > 0:
            size, found = self.whole.get(state, (0, ()))
            if found and size <= length:
                items |= found
                longest = max(longest, size)
            state = self.link[state]
            length = self.length[state]
        return longest


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """Items in blocks of bounded size; the driver holds one block at a time."""
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row[0] or "", row[1].encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _automaton(block: list[tuple[str, bytes]], window: int) -> ItemAutomaton:
    texts = [text for _, text in block]
    return ItemAutomaton([(block[i][0], g.hashes[g.bounds[i - g.first]:g.bounds[i - g.first + 1]])
                          for g in word_groups(texts) for i in range(g.first, g.last)], window)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add what each whole document shares with the items.

    New columns (replacing any of the same name): ``n_words``; ``spans``,
    disjoint stretches of hit words with their byte offsets in the UTF-8 text;
    ``items``, the sorted ids of the items with a window in the document.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter. NULL and empty texts, and items without words, have no
    windows. Repeated items and rows count like any other.
    """
    out = in_small_batches(docs).drop(*FOUND).withColumns({
        "n_words": F.lit(None).cast("bigint"), "spans": F.array().cast(T.ArrayType(SPAN)),
        "items": F.array().cast("array<string>")})
    blocks = iter(_item_blocks(items, item_id, item_text))
    block = next(blocks, [])
    while True:
        out = _search(out, _automaton(block, window), text)
        block = next(blocks, None)
        if block is None:
            return out


def _search(docs: DataFrame, automaton: ItemAutomaton, text: str) -> DataFrame:
    """Run one automaton over all documents and add its finds to theirs."""
    shared = Shared(docs.sparkSession, automaton)
    names = [c for c in docs.columns if c not in FOUND]
    schema = T.StructType([docs.schema[c] for c in (*names, *FOUND)])
    arrow_spans = pa.list_(pa.struct([(f.name, pa.int64()) for f in SPAN]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, found = [], [], []
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for g in word_groups(utf8(batch.column(text))):
                for k in range(g.last - g.first):
                    lo, hi = g.bounds[k], g.bounds[k + 1]
                    hit, items = shared.value.matches(g.hashes[lo:hi])
                    old_spans, old_items = next(earlier)
                    merged: list[list[int]] = []
                    for a, b in sorted([*hit, *((s["first_word"], s["end_word"]) for s in old_spans)]):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(b, merged[-1][1])
                        else:
                            merged.append([a, b])
                    counts.append(int(hi - lo))
                    spans.append([{"first_word": a, "end_word": b, "first_byte": int(g.starts[lo + a]),
                                   "end_byte": int(g.ends[lo + b - 1])} for a, b in merged])
                    found.append(sorted(items.union(old_items)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(counts, pa.int64()), pa.array(spans, arrow_spans),
                 pa.array(found, pa.list_(pa.string()))], schema.names)

    return docs.mapInArrow(search, schema)


def hit_words() -> F.Column:
    """Number of words inside the ``spans`` of a row."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])


def is_contaminated(one_in: int = COVERAGE_ONE_IN) -> F.Column:
    """Whether hit words make up at least one in ``one_in`` of a document's words."""
    return (hit_words() > 0) & (hit_words() * one_in >= F.col("n_words"))


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                  one_in: int = COVERAGE_ONE_IN) -> DataFrame:
    """Drop contaminated documents and cut what the rest share with the items.

    A document goes when its hit words reach one in ``one_in``; from the
    others, hit stretches of at least ``window`` words are removed. Documents
    without a hit, also empty and NULL ones, stay untouched. Columns are those
    of ``docs``.
    """
    aside = {c: f"{c} of docs" for c in FOUND if c in docs.columns}
    text = aside.get(text, text)
    marked = find_leaks(docs.withColumnsRenamed(aside), items, text, window=window).where(~is_contaminated(one_in))
    raw = F.col(text).cast("binary")
    long_spans = F.filter("spans", lambda s: s["end_word"] - s["first_word"] >= window)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").cast("binary").alias("kept"))
    cut = F.aggregate(
        long_spans, start,
        lambda done, s: F.struct(s["end_byte"].alias("at"), F.concat(
            done["kept"], F.substring(raw, (done["at"] + 1).cast("int"), (s["first_byte"] - done["at"]).cast("int"))
        ).alias("kept")),
        lambda done: F.concat(done["kept"], F.substring(raw, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))).cast("string"))
    return marked.withColumn(text, F.when(F.size(long_spans) > 0, cut).otherwise(F.col(text))).drop(*FOUND) \
        .withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)

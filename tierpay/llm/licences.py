"""Licence scan: which paragraphs of a document state a licence, and of which family.

A multinomial logistic regression over word 2- and 3-grams judges every
paragraph: a line, or several that were wrapped. Its classes are the licence families, other
licences, and no licence; it is fitted on the driver from altered copies of
known notices and a bounded sample of the corpus's own paragraphs. Everyday
sentences about licences teach it what states none, and whole families left
out of the fit how sure it must be of a family. A family stands only if its probability reaches a calibrated threshold and the
paragraph shares enough 3-grams with one of the family's notices. Licence
statements that fail either test are ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.licence_texts import EVERYDAY, NAMES, NOTICES, OTHER_NOTICES, STATEMENTS
from tierpay.llm.shared import Shared
from tierpay.llm.words import Words, in_small_batches, ngrams, utf8, word_groups

UNKNOWN = "unknown"
#: Documents whose paragraphs teach the classifier what ordinary text looks like, and how many paragraphs at most.
SAMPLE_DOCUMENTS, SAMPLE_PARAGRAPHS = 500, 3000
COPIES = 25
LONE_PHRASES = 600
#: Share of the smaller of paragraph and notice that must agree in 3-grams.
TEMPLATE_OVERLAP = 0.6
#: Share of held-out notices whose family must pass the probability threshold.
CALIBRATED_RECALL = 0.98
#: Share of the notices of unseen families that should stay below the threshold, as far as the recall allows.
REFUSED_UNSEEN = 0.95
FOLDS = 3
#: Lines of so many characters may have been wrapped.
WRAPPED = 40, 120

FOUND = "array<struct<paragraph:bigint,family:string,probability:double,overlap:double>>"


def _hashes(text: str) -> np.ndarray:
    return next(word_groups([text.encode()])).hashes


def _grams(words: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate((ngrams(words, 2), ngrams(words, 3))))


@dataclass
class LicenceModel:
    """Sorted n-grams with one row of weights each; the last two classes are other licences and no licence."""

    families: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    templates: list[tuple[int, np.ndarray]]

    def judge(self, words: np.ndarray) -> tuple[str, float, float] | None:
        """Family, probability and template overlap of one paragraph, or None if it states no licence."""
        grams = _grams(words)
        scores = self.bias + self.weights[np.isin(self.features, grams, assume_unique=True)].sum(0)
        share = np.exp(scores - scores.max())
        share /= share.sum()
        if share[-1] >= 0.5:
            return None
        best = int(share[:-2].argmax())
        own = np.unique(ngrams(words, min(3, len(words))))
        overlap = max((len(np.intersect1d(own, t, assume_unique=True)) / min(len(own), len(t))
                       for family, t in self.templates if family == best), default=0.0)
        known = share[best] >= self.threshold and overlap >= TEMPLATE_OVERLAP
        return (self.families[best], float(share[best]), overlap) if known else (UNKNOWN, float(1 - share[-1]), overlap)

    def find(self, text: bytes, words: Words, k: int) -> list[dict]:
        """Licence statements of text ``k`` of a group, by paragraph."""
        lo, hi = words.bounds[k], words.bounds[k + 1]
        own = words.hashes[lo:hi]
        pairs = ngrams(own, 2)
        at = np.minimum(np.searchsorted(self.features, pairs), len(self.features) - 1)
        hits = np.flatnonzero(self.features[at] == pairs)  # elsewhere the score is the bias, which says no licence
        if not len(hits):
            return []
        lines, ends = paragraph_ends(text)
        paragraph = np.searchsorted(ends, words.starts[lo:hi])
        out = []
        for number in np.unique(paragraph[hits]).tolist():
            begin, end = np.searchsorted(paragraph, [number, number + 1])
            if found := self.judge(own[begin:end]):
                out.append(dict(zip(("paragraph", "family", "probability", "overlap"), (int(np.searchsorted(lines, words.starts[lo + begin])), *found))))
        return out


def paragraph_ends(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All line ends of a text, and those that end a paragraph.

    The others are wraps: they follow a line of usual width that ends in no
    full stop or colon, and no blank line comes next.
    """
    data = np.frombuffer(text, np.uint8)
    lines = np.flatnonzero(data == 10)
    width = np.diff(lines, prepend=-1, append=len(data)) - 1
    last = data[np.maximum(lines - 1, 0)]
    wrapped = (width[:-1] >= WRAPPED[0]) & (width[:-1] <= WRAPPED[1]) & (width[1:] > 1) & ~np.isin(last, np.frombuffer(b".:;!?", np.uint8))
    return lines, lines[~wrapped]


def _altered(notice: np.ndarray, ordinary: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A notice with a few words lost or replaced and ordinary words around it."""
    kept = notice[rng.random(len(notice)) > rng.choice([0, 0, 0.05])].copy()
    swap = rng.random(len(kept)) < rng.choice([0, 0, 0.05])
    kept[swap] = rng.choice(ordinary, swap.sum())
    before, after = (rng.choice(ordinary, rng.choice([0, 0, 0, 3, 12])) for _ in range(2))
    return np.concatenate((before, kept, after))


def _regression(x: np.ndarray, labels: np.ndarray, classes: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression in which all classes present weigh the same."""
    w, b, y = np.zeros((x.shape[1], classes), np.float32), np.zeros(classes, np.float32), np.eye(classes, dtype=np.float32)[labels]
    balance = (1 / y.sum(0).clip(1))[labels][:, None] / classes
    for _ in range(steps):
        pull = balance * (y - _shares(x, w, b))
        w += 8 * (x.T @ pull - 1e-5 * w)
        b += 8 * pull.sum(0)
    return w, b


def _shares(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    scores = np.exp((s := x @ w + b) - s.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def fit(paragraphs: list[str], steps: int = 200) -> LicenceModel:
    """Fit on known notices and ordinary ``paragraphs``; those that repeat a notice's 3-grams are left out."""
    rng, families = np.random.default_rng(5), sorted(NOTICES)
    texts = [(i, t) for i, f in enumerate(families) for t in NOTICES[f] + [s.format(name=n) for n in NAMES[f] for s in STATEMENTS]]
    notices = [(i, _hashes(t)) for i, t in texts]
    templates = [(i, np.unique(ngrams(h, min(3, len(h))))) for i, h in notices]
    known = np.unique(np.concatenate([t for _, t in templates] + [ngrams(_hashes(t.format(name="x")), 3) for t in OTHER_NOTICES]))
    plain = [h for h in map(_hashes, paragraphs) if len(h) and not np.isin(ngrams(h, 3), known).any()]
    ordinary = np.concatenate([*plain, _hashes("the of and to in a is that for it")])
    other, none = len(families), len(families) + 1
    rows, labels, held = [], [], []

    def teach(label: int, text: np.ndarray, hold: bool = False) -> None:
        rows.append(text)
        labels.append(label)
        held.append(hold)

    for label, hashes in notices:
        for copy in range(COPIES):
            teach(label, _altered(hashes, ordinary, rng), copy % 5 == 0)
    for text in OTHER_NOTICES:
        for _ in range(2 * COPIES):
            names = [f"name{n}" for n in rng.integers(0, 10**9, rng.integers(1, 4))]
            teach(other, _altered(_hashes(text.format(name=" ".join(names))), ordinary, rng))
    for text in EVERYDAY:
        for _ in range(2 * COPIES):
            teach(none, _altered(_hashes(text), ordinary, rng))
    for text in plain + [rng.choice(ordinary, rng.integers(1, 60)) for _ in range(200)]:
        teach(none, text)
    phrases = [_hashes(t.replace("{name}", " ")) for t in OTHER_NOTICES]
    for _ in range(LONE_PHRASES):  # two words of a notice among ordinary ones state nothing
        phrase = phrases[rng.integers(len(phrases))]
        at = rng.integers(len(phrase) - 1)
        before, after = (rng.choice(ordinary, rng.integers(0, 30)) for _ in range(2))
        teach(none, np.concatenate((before, phrase[at:at + 2], after)))
    labels, held = np.array(labels), np.array(held)
    features = np.unique(np.concatenate([_grams(h) for _, h in notices] + [_grams(_hashes(t.format(name="x"))) for t in OTHER_NOTICES]
                                        + [_grams(_hashes(t)) for t in EVERYDAY]))
    x = np.stack([np.isin(features, _grams(r), assume_unique=True) for r in rows]).astype(np.float32)
    w, b = _regression(x[~held], labels[~held], none + 1, steps)
    right = _shares(x[held], w, b)[np.arange(held.sum()), labels[held]]
    claimed = []  # how sure of some family the classifier is when it sees notices of a family it never met
    for fold in range(FOLDS):
        unseen = (labels < other) & (labels % FOLDS == fold)
        claimed.append(_shares(x[unseen & held], *_regression(x[~held & ~unseen], labels[~held & ~unseen], none + 1, steps // 4))[:, :other].max(1))
    threshold = float(min(np.quantile(np.concatenate(claimed), REFUSED_UNSEEN), np.quantile(right, 1 - CALIBRATED_RECALL)))
    return LicenceModel(families, features, w, b, threshold, templates)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LicenceModel:
    """Fit with ordinary paragraphs from a bounded sample of ``docs``, chosen by a hash of the document id."""
    share = SAMPLE_DOCUMENTS / max(1, docs.select(doc_id).count())
    sample = docs.where(F.pmod(F.xxhash64(F.lit("licences"), F.col(doc_id)), F.lit(1 << 30)) < share * (1 << 30)) \
        .select(F.explode(F.split(F.col(text), "\n")).alias("p"), F.xxhash64(F.col(doc_id), "p").alias("h"))
    return fit([r["p"] for r in sample.orderBy("h", "p").limit(SAMPLE_PARAGRAPHS).collect()])


def scan_licences(docs: DataFrame, model: LicenceModel, text: str = "text", found: str = "licences") -> DataFrame:
    """Add an array of the licence statements in each whole text, in order.

    Each has its ``paragraph`` (the number of its first line, from 0), ``family`` (or
    ``unknown``), ``probability`` and ``overlap`` with the nearest notice. Texts
    without any, also NULL and empty ones, get an empty array.
    """
    shared = Shared(docs.sparkSession, model)
    kept = [c for c in docs.columns if c != found]
    kind = pa.list_(pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(text))
            rows = [shared.value.find(texts[g.first + k], g, k) for g in word_groups(texts) for k in range(g.last - g.first)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rows, kind)], [*kept, found])

    schema = docs.select(*kept, F.lit(None).cast(FOUND).alias(found)).schema
    return in_small_batches(docs).mapInArrow(scan, schema)

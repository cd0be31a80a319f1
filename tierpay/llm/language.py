"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary logistic
regression over character n-grams predicts whether a text's language has it
set. The text gets the language whose codeword is nearest to the predictions,
each bit's loss weighted by how reliable its classifier is for that language;
a near tie is flagged as ambiguous. A text whose n-grams are far rarer in every
language than those of nearly all texts the model learned from is flagged as
strange: it is in another language, or no language at all.

The classifiers are fitted on the driver from a bounded sample of labelled
texts. Prediction streams over whole texts: the score of a text is the mean
weight of its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.shared import Shared
from tierpay.llm.words import in_small_batches

#: At most about this many labelled texts are used for fitting, spread evenly over the languages.
TRAINING_TEXTS = 1600
#: Hashed n-gram features; n-grams of 1 to 3 characters.
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
CHUNK_CHARS = 1 << 18
UNDETERMINED = "und"
#: A lead over the runner-up of less than this share of the usual lead is a near tie.
TIE_SHARE = 0.05
#: A text is strange if its n-grams are less likely than usual by so many times the gap to the least usual 1 in 500 texts learned from.
STRANGE_GAPS, LEAST_USUAL = 2.5, 0.002
#: Short texts vary more: the limit falls by this much over the square root of the number of n-grams.
SHORT_TEXT_SLACK = 12.0


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter; no letter lies above."""
    letters = ((c := chr(i)).isalpha() and ord(c.lower()[0]) for i in range(0x33000))
    return np.fromiter((i or 32 for i in letters), np.uint32)


LETTERS = _letter_table()


def ngram_counts(text: str | None) -> np.ndarray:
    """How many 1- to 3-grams of a text's lower-cased letters fall into each feature bucket."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(text or ""), CHUNK_CHARS):
        codes = np.frombuffer(text[at:at + CHUNK_CHARS].encode("utf-32-le", "replace"), "<u4")
        one = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
        one = np.concatenate(([32], one[(one != 32) | (np.roll(one, 1) != 32)], [32])).astype(np.uint32)
        if (one == 32).all():
            continue
        two = one[:-1] * np.uint32(0x01000193) ^ one[1:]
        three = two[:-1] * np.uint32(0x01000193) ^ one[2:]
        grams = np.concatenate((one, two + np.uint32(1), three + np.uint32(2))) * np.uint32(0x9E3779B1)
        counts += np.bincount((grams >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), minlength=FEATURES)
    return counts


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 per class.

    Up to six classes get the exhaustive code (every way to split them in two);
    more get random columns, enough that any two codewords differ in many bits.
    """
    if classes <= 6:
        splits = np.arange(1, max(2, 1 << max(0, classes - 1)))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    bits = int(np.ceil(12 * np.log2(classes)))
    return np.random.default_rng(7).choice([-1.0, 1.0], (classes, bits))


@dataclass
class LanguageModel:
    """Languages, their codewords, the weight of each n-gram bucket for each bit, and bit reliabilities.

    ``near_tie`` is the lead below which a prediction is ambiguous. ``likelihoods``
    are the log shares of the buckets over all languages, ``least_likely`` the
    mean of them below which a text is strange.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray
    near_tie: float = 0.0
    likelihoods: np.ndarray | None = None
    least_likely: float = -np.inf

    def predict(self, text: str | None) -> tuple[str, float, bool, bool]:
        """Language, score from 0 to 1, whether the runner-up is about as near, and whether the text is strange."""
        counts = ngram_counts(text)
        total = counts.sum()
        if not total or not self.languages:
            return UNDETERMINED, 0.0, False, True
        loss = self.losses(counts @ self.weights / total + self.bias)
        strange = self.likelihoods @ counts / total < self.least_likely - SHORT_TEXT_SLACK / np.sqrt(total)
        return (self.languages[int(loss.argmin())], float(1 / np.exp(loss.min() - loss).sum()), bool(self.lead(loss) < self.near_tie), bool(strange))

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Distance of each codeword from the predicted bits, reliable bits counting more."""
        return (self.reliability * np.logaddexp(0, -self.codes * margins)).sum(1)

    @staticmethod
    def lead(losses: np.ndarray) -> float:
        """How much farther the second-nearest codeword is than the nearest."""
        return float(np.diff(np.sort(losses)[:2])[0]) if len(losses) > 1 else np.inf


def fit(texts: list[str], langs: list[str], steps: int = 120) -> LanguageModel:
    """Fit one classifier per code bit; texts without letters are left out.

    Without any text the model knows no language and answers ``und``; with one
    language it always answers that one.
    """
    rows, labels, seen = [], [], {}
    for text, lang in zip(texts, langs):
        counts = ngram_counts(text)
        if counts.any():
            rows.append((counts / counts.sum()).astype(np.float32))
            labels.append(lang)
            seen[lang] = seen.get(lang, 0.5) + counts
    languages = sorted(set(labels))
    codes = codewords(len(languages))[:len(languages)]
    if not rows:
        return LanguageModel([], codes, np.zeros((FEATURES, codes.shape[1])), np.zeros(codes.shape[1]), codes)
    x = np.stack(rows)
    scale = 1 / (np.sqrt((x ** 2).mean(0)) + 1e-4)  # rare n-grams count as much as common ones
    x *= scale
    x /= np.sqrt((x ** 2).sum(1).mean())
    factor = scale / np.sqrt(((np.stack(rows) * scale) ** 2).sum(1).mean())
    y = codes[np.searchsorted(languages, labels)]
    share = np.bincount(np.searchsorted(languages, labels)).astype(float)
    balance = (1 / share)[np.searchsorted(languages, labels)][:, None] / len(languages)
    w, b, speed_w, speed_b = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1]), 0.0, 0.0
    for _ in range(steps):
        pull = balance * y / (1 + np.exp(y * (x @ w + b)))
        speed_w = 0.9 * speed_w + x.T @ pull.astype(np.float32) - 1e-5 * w
        speed_b = 0.9 * speed_b + pull.sum(0)
        w, b = w + 2 * speed_w, b + 2 * speed_b
    right = (y * (x @ w + b)) > 0
    accuracy = np.stack([right[np.array(labels) == lang].mean(0) for lang in languages])
    reliability = np.clip(accuracy - 0.5, 0.01, None)
    model = LanguageModel(languages, codes, (w * factor[:, None]).astype(float), b,
                          reliability / reliability.sum(1, keepdims=True) * codes.shape[1])
    model.near_tie = TIE_SHARE * float(np.median([model.lead(model.losses(m)) for m in x @ w + b])) if len(languages) > 1 else 0.0
    model.likelihoods = np.log(np.mean([seen[lang] / seen[lang].sum() for lang in languages], 0))  # mixed texts are no strange ones
    usual, least = np.quantile(np.stack(rows) @ model.likelihoods, [0.5, LEAST_USUAL])
    model.least_likely = float(usual - STRANGE_GAPS * (usual - least))
    return model


def training_sample(labelled: DataFrame, text: str, lang: str, key: str, limit: int = TRAINING_TEXTS) -> DataFrame:
    """About ``limit`` labelled texts, the same share of it for each language, chosen by a hash of ``key``."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    spread = F.pmod(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), F.lit(1 << 40)) / float(1 << 40)
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, limit / len(counts) / count).otherwise(share)
    return known.where(spread < share).select(F.col(text).alias("text"), F.col(lang).alias("lang")).distinct()


def held_out(key: str) -> F.Column:
    """Whether a row belongs to the fifth of all rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on a bounded sample of the labelled rows that are not held out."""
    sample = training_sample(docs.where(~held_out(key)), text, lang, key).orderBy("lang", "text").collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "lang") -> DataFrame:
    """Add ``lang_pred``, ``lang_score``, ``lang_ambiguous`` and ``lang_strange`` for each whole text.

    NULL texts and texts without a letter are ``und`` with score 0, and strange.
    Only the text decides. New columns replace any of the same name; another
    ``prefix`` avoids that.
    """
    shared = Shared(docs.sparkSession, model)
    found = ["pred", "score", "ambiguous", "strange"]

    @F.pandas_udf("pred string, score double, ambiguous boolean, strange boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=found)

    kept = [c for c in docs.columns if c not in [f"{prefix}_{c}" for c in found]]
    return in_small_batches(docs).select(*kept, guess(F.col(text)).alias(f"{prefix}_guess")) \
        .select(*kept, *(F.col(f"{prefix}_guess.{c}").alias(f"{prefix}_{c}") for c in found))

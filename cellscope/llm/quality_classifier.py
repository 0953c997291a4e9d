"""Text quality by logistic regression over hashed word n-grams.

A text is a sparse vector: its words and word pairs, and runs of up to three word
*shapes* (which kinds of characters a word has, and whether it repeats the word
before it), each hashed to one of ``FEATURES`` places.  Weights are learnt with
follow-the-regularised-leader updates: each place has its own learning rate, and
places that tell little stay exactly zero.  A score is one sparse dot product.

Labelled texts are dealt to learners of about ``SHARE_TEXTS`` each, which work at the
same time; the model is the mean of their weights.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import labelled_sample, map_texts, mix, word_hashes

FEATURES = 1 << 18
# Labelled texts to learn from: at most about this many of either label.
FIT_TEXTS = 20_000
SHARE_TEXTS, PASSES = 5_000, 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1

# Kinds of characters, one bit each: a-z, A-Z, digits, non-ASCII, marks within sentences, ! and ?, |, and all others.
_KINDS = np.array([1 if chr(c).islower() and c < 128 else 2 if chr(c).isupper() and c < 128 else 4 if 48 <= c <= 57
                   else 8 if c >= 128 else 16 if chr(c) in "\"'(),-.:;" else 32 if chr(c) in "!?" else 64
                   if chr(c) == "|" else 128 for c in range(256)], np.uint8)
_BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])


def word_shapes(text: str | None) -> np.ndarray:
    """The kinds of characters in each white-space separated word, as bits."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate(([False], ~_BLANK[raw], [False]))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64)
    return np.bitwise_or.reduceat(np.where(_BLANK[raw], np.uint8(0), _KINDS[raw]), starts).astype(np.uint64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's sparse vector; none for a text without words.

    Values are square roots of shares, so words and shapes each have length 1
    whatever the length of the text.
    """
    words, _ = word_hashes(text, letters_only=True)
    exact, _ = word_hashes(text)
    shapes = word_shapes(text)
    if len(exact) > 1:
        shapes[1:] += np.uint64(256) * (exact[1:] == exact[:-1])
    places, values = [], []
    for kind, (units, longest) in enumerate(((words, 2), (shapes, 3))):
        grams = np.zeros(len(units), np.uint64)
        for size in range(min(longest, len(units))):
            grams = mix(grams[:len(units) - size] + units[size:] + np.uint64(10 * kind + size + 1))
            found, counts = np.unique(grams % np.uint64(FEATURES), return_counts=True)
            places.append(found.astype(np.int64))
            values.append(np.sqrt(counts / len(grams)))
    return (np.concatenate(places), np.concatenate(values)) if places else (np.zeros(0, np.int64), np.zeros(0))


class Learner:
    """Follow-the-regularised-leader updates for one stream of labelled vectors."""

    def __init__(self):
        self.leaning, self.squares = np.zeros(FEATURES), np.zeros(FEATURES)
        self.bias = self.bias_squares = 0.0

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.leaning[places]
        kept = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -kept / ((BETA + np.sqrt(self.squares[places])) / ALPHA + L2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        error = 1 / (1 + np.exp(-np.clip(weights @ values + self.bias, -50, 50))) - label
        slope = error * values
        rate = (np.sqrt(self.squares[places] + slope ** 2) - np.sqrt(self.squares[places])) / ALPHA
        np.add.at(self.leaning, places, slope - rate * weights)
        np.add.at(self.squares, places, slope ** 2)
        self.bias_squares += error ** 2
        self.bias -= ALPHA * error / (BETA + self.bias_squares ** 0.5)


@dataclass(frozen=True)
class QualityModel:
    """Places with a weight, their weights, and the score's offset."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def learn_share(rows: pa.Table) -> pa.Table:
    """The weights that one learner finds, as a single row."""
    texts = sorted(zip(rows["text"].to_pylist(), rows["label"].to_pylist(), strict=True),
                   key=lambda r: (zlib.crc32((r[0] or "").encode("utf-8", "surrogatepass")), r))
    vectors = [(*features(text), label) for text, label in texts]
    learner = Learner()
    for _ in range(PASSES):
        for vector in vectors:
            learner.learn(*vector)
    weights = learner.weights()
    places = np.flatnonzero(weights)
    return pa.table({"share": [rows["share"][0].as_py()], "places": [places], "weights": [weights[places]],
                     "bias": [float(learner.bias)]},
                    pa.schema([("share", pa.int32()), ("places", pa.list_(pa.int64())),
                               ("weights", pa.list_(pa.float64())), ("bias", pa.float64())]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_texts: int = FIT_TEXTS) -> QualityModel:
    """Learn from the documents whose ``doc_id`` has a 0 or 1 in ``labels``.

    At most about ``fit_texts`` of either label are drawn by a hash of their id.
    Without labelled rows, every score is one half.
    """
    drawn, rows = labelled_sample(docs, labels, label, fit_texts)
    share = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(max(1, round(rows / SHARE_TEXTS)))).cast("int")
    found = sorted(drawn.select("text", "label", F.coalesce(share, F.lit(0)).alias("share")).groupBy("share").applyInArrow(
        learn_share, "share int, places array<long>, weights array<double>, bias double").collect())
    if not found:
        return QualityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    total = np.zeros(FEATURES)
    for row in found:
        total[row.places] += np.array(row.weights) / len(found)
    places = np.flatnonzero(total)
    return QualityModel(places, total[places], sum(row.bias for row in found) / len(found))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: how likely the label 1 is, from 0 to 1, for every row.

    Null texts and those without words get the model's offset alone; equal texts
    get equal scores.
    """
    def start():
        weights = np.zeros(FEATURES)
        weights[model.places] = model.weights

        def score(text: str | None) -> float:
            places, values = features(text)
            return float(1 / (1 + np.exp(-np.clip(weights[places] @ values + model.bias, -50, 50))))

        return lambda texts: [[score(t) for t in texts]]

    return map_texts(docs, "score double", start)

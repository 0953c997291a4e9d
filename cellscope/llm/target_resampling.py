"""Importance resampling of documents towards a target distribution.

Words and word pairs are hashed to ``BUCKETS`` buckets.  A bucket's *gain* says how
much commoner it is in the target texts than in all documents; a document's weight
is the mean gain of its features.  Documents are then drawn without replacement by
adding a keyed random number to each weight and keeping the greatest sums.

Weights are added up bit by bit.  Bit j of a document's bucket counts is one plane of
``BUCKETS`` bits, and so is bit k of all positive and of all negative gains.  The bits
that two planes share are worth 2 to the power of j + k, so counting them gives the
exact sum in whole numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.texts import collect_per_task, letter_words, map_texts, stage

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT_DRAWN = 25
SEED = 7


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every word and of every pair of consecutive words."""
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_totals(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(bucket, n)``: features of all texts in each bucket that has any."""
    def start():
        totals = np.zeros(BUCKETS, np.int64)

        def take(batch: dict) -> None:
            for value in batch["text"]:
                np.add(totals, np.bincount(feature_buckets(letter_words(value)), minlength=BUCKETS), out=totals)

        return take, lambda: [(bucket, int(totals[bucket])) for bucket in np.flatnonzero(totals).tolist()]

    return collect_per_task(texts.select(F.col(text).cast("string").alias("text")), "bucket int, n long", start).groupBy(
        "bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of every bucket, in thousandths of a natural logarithm, rounded down."""
    counted = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    for name, texts in (("s", docs), ("t", target)):
        counted = counted.join(bucket_totals(texts).withColumnRenamed("n", name), "bucket", "left")
    rows = counted.select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t")).toArrow()
    order = np.argsort(rows["bucket"].to_numpy())
    s, t = (rows[name].to_numpy()[order].astype(np.float64) for name in ("s", "t"))
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def bit_plane(bits: np.ndarray) -> np.ndarray:
    """One bit per bucket, packed into 64-bit numbers."""
    packed = np.packbits(bits.astype(bool))
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


class GainPlanes:
    """The gains as bit planes, positive and negative ones apart."""

    def __init__(self, gains: np.ndarray):
        sizes = range(max(1, int(np.abs(gains).max()).bit_length()))
        parts = [(sign, k) for sign in (1, -1) for k in sizes]
        self.planes = np.stack([bit_plane((sign * gains).clip(0) >> k & 1) for sign, k in parts])
        self.worth = np.array([sign << k if sign > 0 else -(1 << k) for sign, k in parts], np.int64)

    def total(self, counts: np.ndarray) -> int:
        """The sum of gains over all features, given how many lie in each bucket."""
        total = 0
        for j in range(int(counts.max()).bit_length()):
            shared = np.bitwise_count(self.planes & bit_plane(counts >> j & 1)).sum(axis=1, dtype=np.int64)
            total += int(shared @ self.worth) << j
        return total


def document_weights(docs: DataFrame, gains: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep``, then ``n_words``, ``n_features`` and ``weight`` of every row; a text without words weighs 0."""
    def start():
        planes = GainPlanes(gains)

        def values(texts):
            sizes, found, weights = [], [], []
            for text in texts:
                words = letter_words(text)
                buckets = feature_buckets(words)
                sizes.append(len(words))
                found.append(len(buckets))
                weights.append(planes.total(np.bincount(buckets, minlength=BUCKETS)) // max(len(buckets), 1))
            return sizes, found, weights

        return values

    return map_texts(docs, "n_words long, n_features long, weight long", start, keep=keep)


def keyed_noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of ``key`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn and
    ranked from 1 by descending score, equal scores by ascending id; the others have
    no rank.  Null texts have no words.  Repeated rows are drawn as separate
    documents.  With an empty ``target``, gains follow from the documents alone.

    Scores are whole numbers in a range that does not grow with the table, so the
    documents of each score are numbered apart and start where greater scores end.
    """
    scored = stage(document_weights(docs, bucket_gains(docs, target)).withColumn(
        "score", F.col("weight") + keyed_noise(F.col("doc_id"))), "scores")
    able = F.col("n_words") >= LEAST_WORDS
    per_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    wanted = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = per_score.select("score", above.alias("above"), wanted.alias("wanted")).where("above < wanted")
    placed = scored.join(starts, "score", "left")
    drawable = able & F.col("above").isNotNull()
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    near = placed.where(drawable).withColumn("rank", place)
    near = near.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = placed.where(~drawable).withColumn("rank", F.lit(None).cast("long"))
    return near.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")

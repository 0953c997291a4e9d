"""Toxicity by compression distance.

Two zstandard dictionaries are learnt from labelled texts: one holds what is frequent in
ordinary text, the other also what is frequent in toxic text and hardly occurs in
ordinary text.  A text is cut into windows of words and each window is compressed with
both; the bytes that the toxic dictionary saves tell how much of the window it knows.
A logistic curve fitted on labelled texts turns the mean saving per window into a score.

Bytes of plain short words hardly compress, so each letter is written as three
bytes that depend on its whole word: a window shortens only by words that a
dictionary holds in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import collect_per_task, labelled_sample, letter_words, map_texts, mix, stage, word_hashes

# Labelled texts to learn from: at most about this many of either label.
FIT_TEXTS = 6_000
WINDOW_WORDS = 16
# A word is learnt if it follows this many different words (told apart by 64 hash values).
# It is toxic if it does so in toxic texts and follows at most a tenth as many in ordinary ones.
LEAST_CONTEXTS, LEAST_RATIO = 4, 10


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    slope: float
    middle: float


def spelled(text: str | None, window_words: int = WINDOW_WORDS) -> list[bytes]:
    """The text's windows, three bytes a letter; no windows for an empty text."""
    hashes, lengths = word_hashes(text, letters_only=True)
    if not len(hashes):
        return []
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    codes = mix(np.repeat(hashes, lengths) + places.astype(np.uint64))
    spelt = codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3].tobytes()
    cuts = np.concatenate(([0], ends[window_words - 1:-1:window_words], ends[-1:])) * 3
    return [spelt[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b > a]


class Saving:
    """Mean bytes per window that the toxic dictionary saves over the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
            window_log=(len(ordinary) + len(toxic)).bit_length() + 1 if ordinary or toxic else 10)
        self.compressors = []
        # both dictionaries have the same length, so ordinary words lie equally far back in either
        for content in (ordinary + bytes(len(toxic)), ordinary + toxic):
            dictionary = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def __call__(self, text: str | None) -> float:
        plain, toxic = (c.compress for c in self.compressors)
        windows = spelled(text)
        return sum(len(plain(w)) - len(toxic(w)) for w in windows) / max(len(windows), 1)


def word_contexts(labelled: DataFrame) -> DataFrame:
    """``(word, ordinary, toxic)``: how many different words each word follows in texts of either label.

    A passage that is copied into many texts counts once.  Tasks pass on 64 bits per
    word and label, one for each hash value of the word before it.
    """
    def start():
        seen: dict[bytes, list[int]] = {}

        def take(batch: dict) -> None:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                before = b""
                for word in letter_words(text):
                    bits = seen.get(word)
                    if bits is None:
                        bits = seen[word] = [0, 0]
                    bits[label] |= 1 << (crc32(before) & 63)
                    before = word

        def signed(bits: int) -> int:
            return bits - (1 << 64) if bits >> 63 else bits

        return take, lambda: [(w.decode("utf-8", "replace"), signed(o), signed(t)) for w, (o, t) in seen.items()]

    per_task = collect_per_task(labelled, "word string, ordinary long, toxic long", start)
    return per_task.groupBy("word").agg(*[F.bit_count(F.bit_or(c)).alias(c) for c in ("ordinary", "toxic")])


def telling_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """The words of ordinary texts, and those by which toxic texts differ; the sample bounds their number."""
    toxic = (F.col("toxic") >= LEAST_CONTEXTS) & (F.col("toxic") >= LEAST_RATIO * F.col("ordinary"))
    counted = word_contexts(labelled).where(toxic | (F.col("ordinary") >= LEAST_CONTEXTS)).select(
        "word", toxic.alias("is_toxic"), F.greatest("ordinary", "toxic").alias("n")).toPandas()
    # zstandard reaches the end of a dictionary most cheaply: commonest words last
    counted = counted.sort_values(["n", "word"])
    return tuple(counted.word[counted.is_toxic == wanted].tolist() for wanted in (False, True))


def logistic(savings: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the curve that separates the classes, weighed equally."""
    if toxic.all() or not toxic.any():
        return 1.0, 1e6
    low, high = np.quantile(savings[toxic == 0], 0.995), np.quantile(savings[toxic == 1], 0.02)
    middle = (low + high) / 2 if high > low else (np.median(savings[toxic == 0]) + np.median(savings[toxic == 1])) / 2
    return 4.0 / max(abs(high - low), 0.25), float(middle)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from the documents whose ``doc_id`` has a 0 or 1 in ``labels``.

    At most about ``fit_texts`` of either label are drawn by a hash of their id.  With
    rows of one label only, or none, every score is near 0.
    """
    labelled, _ = labelled_sample(docs, labels, label, fit_texts)
    labelled = stage(labelled, "labelled-texts")
    content = [b"".join(spelled(" ".join(words))) for words in telling_words(labelled)]

    def start():
        saving = Saving(*content)
        return lambda texts: [[saving(t) for t in texts]]

    rows = map_texts(labelled, "saving double", start, keep=("label",)).toPandas()
    if not len(rows):
        return ToxicityModel(*content, slope=1.0, middle=1e6)
    slope, middle = logistic(rows.saving.to_numpy(), rows.label.to_numpy())
    return ToxicityModel(*content, slope=slope, middle=middle)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, saving, score)``; higher scores are likelier toxic.

    A null or empty text saves nothing and scores near 0.  Repeated rows each get
    a row; equal texts get equal scores.
    """
    def start():
        saving = Saving(model.ordinary, model.toxic)
        return lambda texts: [[saving(t) for t in texts]]

    def curve(x: Column) -> Column:
        return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -model.slope * (x - model.middle)))))

    return map_texts(docs, "saving double", start).withColumn("score", curve(F.col("saving")))

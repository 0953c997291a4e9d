"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of its
letters' vectors, each rotated by its place (*binding*); a text is the sum of
its trigrams' vectors (*bundling*); a language is the sum of its texts' unit
vectors.  A text gets the language whose vector makes the smallest angle with
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import collect_per_task, map_texts

DIMENSIONS = 512
UNKNOWN = "und"
# Share of an ordinary text's score that prose has at least; texts of random letters stay below it.
PROSE_SHARE = 0.35
# a-z, one symbol for word boundaries, and the rest for all other letters.
SYMBOLS, BOUNDARY, OTHERS = 48, 0, 27


def letter_symbols() -> np.ndarray:
    """The symbol of every character up to U+FFFF; all letters above share one."""
    symbols = np.zeros(0x10000, np.int32)
    for code in range(0x10000):
        character = chr(code)
        if character.isalpha():
            low = character.lower()[0]
            symbols[code] = ord(low) - 96 if "a" <= low <= "z" else OTHERS + ord(low) * 7 % (SYMBOLS - OTHERS)
    return symbols


class Profiler:
    """Turns texts into unit vectors.  The table of trigram vectors is built once
    per task from the seed and has a fixed size."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        self.trigrams = (first[:, None, None, :] * second[None, :, None, :] * letters[None, None, :, :]).reshape(
            -1, dimensions)
        self.symbols = letter_symbols()

    def vector(self, text: str | None) -> np.ndarray | None:
        """None for a null text and one without letters."""
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbols[np.where(codes < 0x10000, codes, 0)]
        if len(codes) and codes.max() >= 0x10000:
            found, places = np.unique(codes, return_inverse=True)
            rare = np.array([c >= 0x10000 and chr(c).isalpha() for c in found.tolist()])
            symbols[rare[places]] = OTHERS
        if not symbols.any():
            return None
        symbols = np.concatenate(([BOUNDARY], symbols, [BOUNDARY]))
        symbols = symbols[(symbols != BOUNDARY) | np.concatenate(([True], symbols[:-1] != BOUNDARY))]
        grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        found, counts = np.unique(grams, return_counts=True)
        total = counts.astype(np.float32) @ self.trigrams[found].astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def texts_per_language(docs: DataFrame, most: int | None = None) -> DataFrame:
    """``(text, lang)`` of all documents with a language, or of about ``most`` of each language."""
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    if most is None:
        return labelled.select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # the id is drawn with the text, so that copies of one text do not all come or all stay away
    return labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("n")) < most).select("text", "lang")


def start_profiles():
    """Adds up the vectors of a task's texts by language."""
    profiler, sums = Profiler(), {}

    def take(batch: dict) -> None:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            vector = profiler.vector(text)
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)

    return take, lambda: [(lang, total.tolist()) for lang, total in sums.items()]


def fit_profiles(docs: DataFrame, fit_texts: int | None = None) -> dict[str, np.ndarray]:
    """One unit vector per ``lang``, learnt from all of its texts.

    With ``fit_texts``, about as many texts of each language are drawn by hash, or all
    where there are fewer.  Rows without a language teach nothing.  The driver receives
    one vector per language.
    """
    parts = collect_per_task(texts_per_language(docs, fit_texts), "lang string, total array<double>", start_profiles)
    sums = parts.select("lang", F.posexplode("total").alias("place", "x")).groupBy("lang", "place").agg(
        F.sum("x").alias("x")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "x"))).alias("total"))
    profiles = {}
    for row in sums.collect():
        total = np.array([cell["x"] for cell in row["total"]])
        profiles[row["lang"]] = total / max(float(np.linalg.norm(total)), 1e-9)
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``: nearest profile and its cosine, at least 0.

    A null text, one without letters and any text when there are no profiles is
    ``und`` with score 0.  Equal cosines go to the language first in the alphabet.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32)

    def start():
        profiler = Profiler()

        def values(texts):
            languages, scores = [], []
            for text in texts:
                vector = profiler.vector(text) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = int(cosines.argmax()) if cosines is not None else -1
                languages.append(names[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            return languages, scores

        return values

    return map_texts(docs, "lang_pred string, score double", start, keep=keep)


def least_score(predicted: DataFrame) -> float:
    """The score below which a text is no prose in any of the languages.

    It is a fixed share of the score that all but a hundredth of the texts with a ``lang``
    reach, so it follows from the texts themselves.  0 without any.  Scores count to
    four decimals, which bounds what the percentile has to hold.
    """
    known = predicted.where(F.col("lang").isNotNull() & (F.col("lang_pred") != UNKNOWN))
    return PROSE_SHARE * (known.agg(F.percentile(F.round("score", 4), 0.01)).first()[0] or 0.0)

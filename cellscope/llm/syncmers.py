"""Text fingerprints from closed syncmers over words.

A text is read as units: words, or single characters in scripts written without
spaces.  Of all runs of ``RUN`` units, those are kept whose smallest unit (by
hash) lies at either edge.  The choice looks only inside the run, so a passage
keeps its anchors wherever it stands and whatever surrounds it.  Anchors carry
their position, which lets two texts be aligned where they agree.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.quality_rules import let

RUN = 5
# Thai, Lao, Burmese, Khmer, kana and the common ideographs.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"


def units(text: Column) -> Column:
    """Words between white space; characters of unspaced scripts stand alone.

    The second pattern gives the same words in texts without such characters but
    is much slower, so it runs only where one occurs.
    """
    return F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(
        text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"), F.lit(0))).otherwise(
            F.array_remove(F.split(text, r"\s+"), ""))


def anchors(text: Column) -> Column:
    """``array<struct<position, hash>>`` in text order; positions count units from 0.

    A text of fewer than ``RUN`` units has one anchor, the whole of it; a null
    text and one without units have none.
    """
    def chosen(h: Column) -> Column:
        def at_edge(i: Column) -> Column:
            inner = F.least(*[F.get(h, i + k) for k in range(1, RUN - 1)])
            return F.least(F.get(h, i), F.get(h, i + (RUN - 1))) <= inner

        starts = F.filter(F.sequence(F.lit(0), F.size(h) - RUN), at_edge)
        whole = F.array(F.struct(F.lit(0).alias("position"), F.hash(h).alias("hash")))
        runs = F.transform(starts, lambda i: F.struct(
            i.alias("position"), F.hash(*[F.get(h, i + k) for k in range(RUN)]).alias("hash")))
        return F.when(F.size(h) == 0, F.slice(whole, 1, 0)).when(F.size(h) < RUN, whole).otherwise(runs)

    return let(F.transform(units(F.coalesce(text.cast("string"), F.lit(""))), lambda u: F.xxhash64(u)), chosen)


def fingerprint(found: Column) -> Column:
    """The anchors' hashes in text order, six hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.substring(F.hex(a["hash"] + F.lit(1 << 40)), -6, 6)), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of anchors that two texts have in common at matching positions, from 0 to 1.

    An anchor matches one of the same hash that stands as far from the anchor behind
    it, so the same words count only where the texts run side by side, wherever in
    each text that is.  Two texts without anchors are alike; one with and one without
    are not.
    """
    def placed(found: Column) -> Column:
        return F.array_distinct(F.transform(found, lambda a, i: F.hash(
            a["hash"], F.get(found, i + 1)["position"] - a["position"])))

    def share(sides: Column) -> Column:
        a, b = sides["a"], sides["b"]
        total = F.size(a) + F.size(b)
        return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)

    return let(F.struct(placed(left).alias("a"), placed(right).alias("b")), share)


def text_anchors(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``anchors``; all other columns stay."""
    return docs.withColumn("anchors", anchors(F.col(text)))

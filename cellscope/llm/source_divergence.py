"""How the vocabulary of each source differs from other sources of its language.

Only terms in at least ``LEAST_DOCUMENTS`` documents of a language are compared.  They
are found by *iceberg* refinement of byte prefixes: documents are counted per prefix,
prefixes in too few documents are discarded with everything that starts with them,
and the rest is read again with prefixes twice as long, until only complete terms are
left.  So the many rare terms of a large corpus are never counted one by one.

The surviving prefixes reach the tasks as a bitmap of fixed size.  Prefixes that share
a bit with a surviving one are merely counted once more.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.texts import stage

LEAST_DOCUMENTS = 10
FIRST_PREFIX = 6
TOP_TERMS = 10
SCALE = 1_000_000_000
# Bits of the map of surviving prefixes, and of each of its parts (4,096 bytes).
MAP_BITS, PART_BITS = 1 << 25, 1 << 15
# Prefixes that a task counts before it passes them on.
HELD_PREFIXES = 500_000

# a-z and all non-ASCII bytes stay, A-Z are lower-cased, the rest separates terms.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def prefix_counts(docs: DataFrame, length: int, surviving: np.ndarray | None) -> DataFrame:
    """``(lang, source, term, docs, n)`` for terms of up to ``length`` bytes, and, with a null
    ``source``, the document counts of the ``length``-byte prefixes of longer ones.

    With ``surviving``, only terms are read whose prefix of half the length is marked there.
    """
    before = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # prefixes by language, terms by language and source, and whether a term is read
        held, places, uses = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
        marked = defaultdict(dict)

        def rows() -> pa.RecordBatch:
            langs, sources, terms, counts, n = [], [], [], [], []
            for (lang, source), found in [*places.items(), *(((lang, None), found) for lang, found in held.items())]:
                langs += [lang] * len(found)
                sources += [source] * len(found)
                terms += found
                counts += found.values()
                n += [0] * len(found) if source is None else map(uses[lang, source].__getitem__, found)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.int64()), pa.array(n, pa.int64())],
                names=["lang", "source", "term", "docs", "n"])

        for batch in batches:
            langs, sources, texts = batch.columns
            for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.binary()).to_pylist(),
                                          strict=True):
                terms = text.translate(_TERM_BYTES).split()
                if surviving is not None:
                    terms = [t for t in terms if len(t) > before]
                    known = marked[lang]
                    new = list(set(terms).difference(known))
                    seed = crc32(lang.encode("utf-8", "surrogatepass") + b"\0")
                    bits = np.fromiter((crc32(t[:before], seed) for t in new), np.int64, len(new)) % MAP_BITS
                    known.update(zip(new, (surviving[bits >> 3] >> (bits & 7) & 1).tolist(), strict=True))
                    terms = [t for t in terms if known[t]]
                distinct = set(terms)
                held[lang].update({t[:length] for t in distinct if len(t) > length})
                places[lang, source].update([t for t in distinct if len(t) <= length])
                uses[lang, source].update([t for t in terms if len(t) <= length])
            if sum(map(len, held.values())) + sum(map(len, places.values())) > HELD_PREFIXES:
                yield rows()
                for counted in (held, places, uses):
                    counted.clear()
            if sum(map(len, marked.values())) > HELD_PREFIXES:
                marked.clear()
        yield rows()

    counted = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term binary, docs long, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def prefix_map(prefixes: DataFrame) -> np.ndarray:
    """The bitmap that marks each ``(lang, term)``; its size is fixed."""
    key = F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), F.col("term"))
    bit = F.crc32(key) % MAP_BITS
    parts = prefixes.select(F.floor(bit / PART_BITS).cast("int").alias("part"), (bit % PART_BITS).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    marks = np.zeros((MAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        marks[row.part] = np.frombuffer(row.bits, np.uint8)
    return marks.reshape(-1)


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, n)``: occurrences of every term in at least ``least`` documents of its language."""
    length, surviving, found = FIRST_PREFIX, None, None
    while True:
        counted = stage(prefix_counts(docs, length, surviving), "prefix-counts")
        longer = F.col("source").isNull()
        enough = counted.groupBy("lang", "term", longer.alias("longer")).agg(F.sum("docs").alias("docs")).where(
            F.col("docs") >= least)
        kept = counted.where(~longer).join(enough.where("NOT longer").select("lang", "term"), ["lang", "term"]).select(
            "lang", "source", F.decode("term", "UTF-8").alias("term"), "n")
        found = kept if found is None else found.unionByName(kept)
        surviving = prefix_map(enough.where("longer"))
        if not surviving.any():
            return stage(found, "frequent-terms")
        length *= 2


def scaled_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down; exact for any count."""
    wide = ((count + 2).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(38,0)")) + 1


def differing(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language.

    ``terms`` has ``lang``, ``term``, ``source`` and ``n``; ``groups`` has ``lang``, ``sources`` and
    ``totals``, arrays in the same order, and ``v``, the number of terms.  Each task adds
    up its own terms, so only sums per pair are exchanged.
    """
    uses = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"))
    places = F.transform("uses", lambda u: F.array_position("sources", u["source"]).cast("int") - 1)
    rows = uses.join(groups, "lang").select("lang", places.alias("places"), F.transform("uses", lambda u: u["n"]).alias(
        "counts"), "totals", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                # numbers above 2^63 occur only here, so this one division uses Python's own integers
                size = [total + 2 * row["v"] for total in row["totals"]]
                counts = dict(zip(row["places"], row["counts"], strict=True))
                p = np.array([1 + SCALE * (counts.get(i, 0) + 2) // s for i, s in enumerate(size)], np.int64)
                total = sums.setdefault(row["lang"], np.zeros((len(p), len(p)), np.int64))
                total += (p[:, None] - p) ** 2 // (p[:, None] + p)
        for lang, total in sums.items():
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])],
                names=["lang", "a", "b", "value"])

    return rows.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` holds every other source of the language and how far the two
    vocabularies lie apart; part ``term`` the ``TOP_TERMS`` terms that a source overuses
    most.  Null texts, languages and sources count as empty strings.  Repeated rows
    are separate documents.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = frequent_terms(docs, least)
    size = terms.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stage(docs.groupBy("lang", "source").agg(F.lit(1)).select("lang", "source").join(
        totals, ["lang", "source"], "left").join(size, "lang", "left").select(
            "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "v", "lang_total")]), "sources")

    listed = groups.groupBy("lang", "v").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("g")).select(
        "lang", "v", F.col("g.source").alias("sources"), F.col("g.total").alias("totals"))
    sums = source_pairs(terms, listed)
    named = listed.select("lang", F.posexplode("sources").alias("a", "source"), "sources")
    pairs = named.select("lang", "source", "a", F.posexplode("sources").alias("b", "item")).where("a <> b").join(
        sums, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                 F.coalesce("value", F.lit(0)).alias("value"))

    in_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    used = terms.join(in_lang, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), scaled_share(F.col("n"), F.col("total"), F.col("v")).alias("p"),
        scaled_share(F.col("lang_n"), F.col("lang_total"), F.col("v")).alias("q")).where("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = used.select("lang", "source", F.lit("term").alias("part"), "item", differing(F.col("p"), F.col("q")).alias(
        "value")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)

"""Near-duplicate documents with HyperMinHash signatures.

1. A document is the set of its five-word shingles.  Documents with equal sets
   are one *class* from here on.
2. A class's signature has ``BUCKETS`` 16-bit registers.  Every shingle hash falls
   into one bucket; the bucket keeps, of its smallest hash, the number of leading
   zeros (6 bits) and the 10 bits after them.
3. Classes that agree in all registers of a band are candidates.  Empty buckets
   borrow a filled one for this, so short texts are banded like long ones.
4. Candidates whose Jaccard estimate, corrected for registers that agree by
   chance, is far below the threshold are dropped.  So are those whose sets
   provably differ too much: a sketch also holds one parity bit for every
   ``PARITY_BITS``-th part of the hashes, and two sets differ by at least as many
   shingles as they have unequal bits.  In a large group of copies that are almost but
   not quite alike, this leaves few pairs.  The rest are confirmed on their full sets.
5. Links are confirmed in two passes.  The first keeps only each class's best
   candidate per band, which already joins most large groups; the second takes
   every remaining candidate pair between different groups.  Pairs inside a
   group that is already joined cannot change any component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import map_texts, mix, stage, word_hashes
from cellscope.plans.graph import connected_components

SHINGLE_WORDS = 5
BUCKETS, BAND = 256, 8
MANTISSA_BITS = 10
PARITY_BITS = 2048
# Standard errors by which an estimate may lie below the threshold.
ESTIMATE_ERRORS = 4.5
# Members of one band value that one task compares with each other.
BLOCK = 2_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle."""
    words, _ = word_hashes(text)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + np.uint64(k + 1)) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total + np.uint64(size)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Registers of a non-empty sorted set; 0 marks an empty bucket."""
    registers = np.zeros(BUCKETS, np.uint16)
    buckets, firsts = np.unique((hashes >> np.uint64(56)).astype(np.int64), return_index=True)
    rest = (hashes[firsts] << np.uint64(8)) | np.uint64(0x80)
    zeros = 63 - np.floor(np.log2(rest.astype(np.float64))).astype(np.int64)
    zeros += (rest << zeros.clip(0, 63).astype(np.uint64)) >> np.uint64(63) == 0
    after = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers[buckets] = ((zeros.clip(0, 62) + 1) << MANTISSA_BITS).astype(np.uint16) | after.astype(np.uint16)
    return registers


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each value of the hashes' lowest bits, whether an odd number of them has it; packed."""
    counts = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1)


def split_sketches(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The registers and the parities of many sketches, a row each."""
    data = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), 2 * BUCKETS + PARITY_BITS // 8)
    return np.ascontiguousarray(data[:, :2 * BUCKETS]).view(np.uint16), np.ascontiguousarray(
        data[:, 2 * BUCKETS:]).view(np.uint64)


# For each bucket, the turn at which it asks each other one for a register while it is empty.
_TURNS = np.random.default_rng(11).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint16), (BUCKETS, 1)), axis=1)


def bands(registers: np.ndarray, width: int = BAND) -> list[int]:
    """One signed 64-bit value per band of ``width`` registers."""
    filled = registers.copy()
    empty, lenders = np.flatnonzero(registers == 0), np.flatnonzero(registers)
    if len(empty):
        filled[empty] = registers[lenders[_TURNS[np.ix_(empty, lenders)].argmin(axis=1)]]
    rows = filled[:BUCKETS // width * width].reshape(-1, width).astype(np.uint64)
    value = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        value = mix(value + column + np.uint64(1))
    return value.view(np.int64).tolist()


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard estimates of signature rows, corrected for chance agreement."""
    filled = ((left > 0) | (right > 0)).sum(axis=1)
    equal = ((left == right) & (left > 0)).sum(axis=1)
    # two different minima fall into the same register with about this chance
    chance = 1 / 3 / 2 ** MANTISSA_BITS
    return (equal / np.maximum(filled, 1) - chance) / (1 - chance)


def text_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_key, sketch)``; no key and sketch without words."""
    def start():
        def values(texts):
            sizes, keys, sketches = [], [], []
            for text in texts:
                hashes = shingles(text)
                sizes.append(len(hashes))
                if not len(hashes):
                    keys.append(None)
                    sketches.append(None)
                    continue
                with_places = mix(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64))
                keys.append(f"{int(np.bitwise_xor.reduce(with_places)):016x}{int(with_places.sum()):016x}")
                sketches.append(signature(hashes).tobytes() + parities(hashes).tobytes())
            return sizes, keys, sketches

        return values

    return map_texts(docs.withColumn("text_hash", F.xxhash64("text")),
                     "n_shingles long, set_key string, sketch binary", start, keep=("doc_id", "text_hash"))


def band_rows(classes: DataFrame, width: int) -> DataFrame:
    """``(set_key, sketch, n_shingles, band)``, only bands that at least two classes share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [bands(r, width) for r in split_sketches(batch.column("sketch").to_pylist())[0]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), pa.array(values, pa.list_(pa.int64()))], names=["set_key", "bands"])

    keyed = classes.select("set_key", "sketch").mapInArrow(run, "set_key string, bands array<bigint>").select(
        "set_key", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return keyed.join(shared, "band").join(classes.select("set_key", "sketch", "n_shingles"), "set_key")


def candidate_pairs(members: DataFrame, threshold: float, best_only: bool, width: int) -> DataFrame:
    """``(a, b)``: classes of one band value, of different groups, that may reach the threshold.

    ``members`` has ``band``, ``members``, ``set_key``, ``sketch``, ``n_shingles`` and ``label``.  With
    ``best_only``, each class is paired only with the one before it that looks most alike.
    A pair that shares several bands is found by the first of them.
    A band value with more than ``BLOCK`` members is split into blocks that are
    compared in pairs by different tasks.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: F.struct(
        F.least(own, o).alias("x"), F.greatest(own, o).alias("y")))
    placed = members.select("band", "set_key", "label", "sketch", "n_shingles", own.alias("own"), F.explode(others).alias("cell"))
    dealt = placed.select("band", "cell.x", "cell.y", "own", "set_key", "label", "sketch", "n_shingles").repartition(
        "band", "x", "y").sortWithinPartitions("band", "x", "y", "set_key")
    percent = round(100 * threshold)
    least = threshold - ESTIMATE_ERRORS * (threshold * (1 - threshold) / BUCKETS) ** 0.5

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        band, x, y, own = (rows[c].to_numpy() for c in ("band", "x", "y", "own"))
        label = np.unique(rows["label"].to_numpy(zero_copy_only=False), return_inverse=True)[1]
        registers, parity = split_sketches(rows["sketch"].to_pylist())
        sizes = rows["n_shingles"].to_numpy()
        here, best, partner = np.arange(len(band)), np.full(len(band), least), np.full(len(band), -1)
        found = []
        for apart in range(1, len(band)):
            here = here[here + apart < len(band)]
            there = here + apart
            same = (band[here] == band[there]) & (x[here] == x[there]) & (y[here] == y[there])
            here, there = here[same], there[same]
            if not len(here):
                break
            # a pair within one block is compared only where both sides are that block
            wanted = (label[here] != label[there]) & ((own[here] != own[there]) | (x[here] == y[here]))
            i, j = here[wanted], there[wanted]
            for part in range(0, len(i), 20_000):
                p, q = i[part:part + 20_000], j[part:part + 20_000]
                differing = np.bitwise_count(parity[p] ^ parity[q]).sum(axis=1, dtype=np.int64)
                possible = differing * (100 + percent) <= (sizes[p] + sizes[q]) * (100 - percent)
                p, q = p[possible], q[possible]
                estimate = agreement(registers[p], registers[q])
                near = estimate > best[q] if best_only else estimate >= least
                p, q = p[near], q[near]
                if best_only:
                    best[q], partner[q] = estimate[near], p
                else:
                    found.append((p, q))
        if best_only:
            found = [(partner[partner >= 0], np.flatnonzero(partner >= 0))]
        a = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
        b = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
        known = {i: bands(registers[i], width) for i in np.unique(np.concatenate([a, b])).tolist()}
        first = [next(x for x, y in zip(known[i], known[j], strict=True) if x == y)
                 for i, j in zip(a.tolist(), b.tolist(), strict=True)]
        only = np.array(first, np.int64) == band[a]
        a, b, keys = a[only], b[only], rows["set_key"].combine_chunks()
        return pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole cells; the last cell of a batch waits for the next batch."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            if not len(rows):
                continue
            cells = np.stack([rows[c].to_numpy() for c in ("band", "x", "y")])
            last = int((cells != cells[:, -1:]).any(axis=0).nonzero()[0].max(initial=-1)) + 1
            if last:
                yield compare(rows.slice(0, last))
            waiting = rows.slice(last)
        if waiting is not None and len(waiting):
            yield compare(waiting)

    pairs = dealt.mapInArrow(run, "a string, b string")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        run, "a string, b string")


def near_duplicates(docs: DataFrame, threshold: float = 0.85, width: int = BAND) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``threshold``; ``component_id`` is the smallest id reachable and
    ``kept`` marks its holder.  A text without words is linked with nothing.  Rows
    that repeat an id each get a row; a null id takes its group's smallest.  A lower
    threshold needs bands of a smaller ``width``.
    """
    docs = docs.select("doc_id", "text")
    texts = stage(text_sets(docs), "shingle-sets")
    classes = texts.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("holder"))
    members = stage(band_rows(classes, width), "band-members")

    # full sets only of classes that have a candidate, each from one of its documents;
    # an id may be missing or stand on several texts, so the text's hash is matched as well
    holders = classes.join(members.select("set_key").distinct(), "set_key", "left_semi").select(
        "set_key", F.col("holder.doc_id").alias("held_id"), F.col("holder.text_hash").alias("held_hash"))
    held = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("held_id")) & (
        F.xxhash64("text") == F.col("held_hash"))).groupBy("set_key").agg(F.first("text").alias("text"))
    sets = stage(map_texts(held, "hashes binary", lambda: lambda ts: [[shingles(t).tobytes() for t in ts]],
                           keep=("set_key",)), "full-sets")

    first = confirmed(candidate_pairs(members.withColumn("label", F.col("set_key")), threshold, True, width),
                      sets, threshold)
    links = stage(first, "links")
    groups = connected_components(links, "a", "b")
    labelled = members.join(groups.withColumnRenamed("vertex", "set_key"), "set_key", "left").withColumn(
        "label", F.coalesce("component", "set_key")).drop("component")
    split = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    second = confirmed(candidate_pairs(labelled.join(split.select("band"), "band", "left_semi"), threshold, False, width),
                       sets, threshold)
    groups = connected_components(links.unionByName(second), "a", "b")

    named = classes.select("set_key", "least_id").join(groups.withColumnRenamed("vertex", "set_key"), "set_key", "left")
    label = F.coalesce("component", "set_key")
    least = named.groupBy(label.alias("label")).agg(F.min("least_id").alias("component_id"))
    ids = named.select("set_key", label.alias("label")).join(least, "label").select("set_key", "component_id")
    return texts.join(ids, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id")).withColumn(
                "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))

"""Packing documents into fixed-length token sequences by length patterns.

Only the histogram of piece lengths reaches the driver (at most one number per
length).  All patterns of up to three lengths that fill a sequence exactly are
enumerated; non-negative least squares finds how often to repeat each so that
together they use up the histogram; repeats are rounded down and what is left is
placed best-fit.  The plan is again small: every piece then finds its sequence
and offset from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellscope.llm.texts import map_texts, stage, unused_name

CAPACITY = 1024
END_OF_TEXT = 2
# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space that the split pattern would have to step back through character by character.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Pieces of one length that one task numbers.
RANKED_ROWS = 50_000


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's tokens.  A long run of white space is one unit of the split pattern but
    for its last character, which goes with the word behind it; it is encoded as such."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        last = run.end() == len(text) or any(text.startswith(name, run.end()) for name in SPECIAL)
        end = run.end() if last else run.end() - 1
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every text's tokens and an end token.

    ``ids`` are unsigned little-endian 32-bit numbers.  Only documents longer than
    ``capacity`` are cut; their first piece takes what does not fill a sequence.  A
    null or empty text is its end token alone.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def start():
        encoding = _encoding(ranks)

        def pieces(text: str | None) -> list[dict]:
            ids = np.array(token_ids(encoding, text or "") + [END_OF_TEXT], "<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            return [{"piece": n, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]

        return lambda texts: [[pieces(t) for t in texts]]

    found = map_texts(docs, "pieces array<struct<piece:int,start:long,length:long,ids:binary>>", start)
    return found.select("doc_id", F.inline("pieces"))


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of up to three of the given lengths that add up to ``capacity``; 0 pads."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    a, b = np.meshgrid(lengths, np.concatenate(([0], lengths)), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    good = (a >= b) & (b >= c) & (c >= 0) & (present[c.clip(0)] | (c == 0))
    return np.stack([a[good], b[good], c[good]], axis=1)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats whose summed patterns come closest to the histogram
    (multiplicative least-squares updates, which never leave the positive side)."""
    counts = np.ones(len(patterns))
    wanted = histogram.astype(float).copy()
    wanted[0] = 0
    gain = wanted[patterns].sum(axis=1)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(counts, 3), len(histogram))
        used[0] = 0
        counts *= gain / np.maximum(used[patterns].sum(axis=1), 1e-9)
    return counts


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` that use up ``histogram`` (count per length, from 0)."""
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = np.floor(repeat_counts(patterns, left) + 1e-6).astype(np.int64)
        for row in np.argsort(-repeats, kind="stable"):
            lengths, times = np.unique(patterns[row][patterns[row] > 0], return_counts=True)
            n = int(min(repeats[row], (left[lengths] // times).min()))
            if repeats[row] == 0:
                break
            if n > 0:
                left[lengths] -= n * times
                plan.append((tuple(int(x) for x in patterns[row] if x), n))
    # what rounding and odd histograms leave: longest first, into the fullest sequence that has room
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = min((r for r in open_by_room if r >= length), default=None)
            held, free = open_by_room[room].pop() if room is not None else ((), count)
            if room is not None and not open_by_room[room]:
                del open_by_room[room]
            room = capacity if room is None else room
            fits = min(room // length, -(-count // free))
            taken = min(free, count // fits)
            if taken < free and held:
                open_by_room.setdefault(room, []).append((held, free - taken))
            open_by_room.setdefault(room - fits * length, []).append((held + (length,) * fits, taken))
            count -= taken * fits
    return plan + [group for groups in open_by_room.values() for group in groups]


def with_ranks(pieces: DataFrame, rank: str) -> DataFrame:
    """Number the pieces of each length from 0 in a column ``rank``.  Each length is dealt to several
    tasks, so one that most pieces share is no bottleneck."""
    parts = max(1, pieces.count() // RANKED_ROWS)
    part, place, before = (unused_name(pieces, name) for name in ("part", "place", "before"))
    dealt = pieces.withColumn(part, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = dealt.groupBy("length", part).agg(F.count("*").alias(place))
    starts = counts.select("length", part, F.coalesce(F.sum(place).over(Window.partitionBy("length").orderBy(
        part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(before))
    number = F.row_number().over(Window.partitionBy("length", part).orderBy("doc_id", "piece"))
    return dealt.withColumn(place, number).join(starts, ["length", part]).select(
        *pieces.columns, (F.col(before) + F.col(place) - 1).alias(rank))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (which replace columns of these names); all others stay.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).  No
    sequence holds more than ``capacity`` tokens or has gaps.  An empty table
    gives an empty result; repeated rows are packed as rows of their own.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    slots, sequences = [], 0
    for lengths, repeats in plan_sequences(histogram):
        offset = 0
        for length in lengths:
            slots.append((length, repeats, sequences, offset))
            offset += length
        sequences += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    first = np.cumsum(slots[:, 1]) - slots[:, 1]
    length_starts = np.concatenate(([0], np.cumsum(histogram)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = length_starts[batch.column("length").to_numpy()] + batch.columns[-1].to_numpy()
            slot = np.searchsorted(first, place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(slots[slot, 2] + place - first[slot]), pa.array(slots[slot, 3])],
                names=batch.schema.names[:-1] + ["sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return with_ranks(pieces, unused_name(pieces, "rank")).mapInArrow(run, schema)

"""Subword encoding with seeded merge dropout, and exact decoding.

The encoder follows a SentencePiece merge vocabulary: adjacent pieces whose
union is a known piece are merge candidates, best score first, leftmost first
among equals.  Each candidate is skipped when a keyed hash of the seed, the whole text,
the word's place in it, the candidate's pieces and their place in the word says
so.  A word is thus split anew wherever it occurs, and other seeds give other
segmentations of the same text; the same seed always gives the same one.  Every
segmentation decodes to the original text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from cellscope.llm.texts import map_texts, mix

DROPOUT = 0.1
# Longer words are merged one by one with a heap, shorter ones all at once.
SHORT = 24
SPACE = "▁"
# No piece spans a word's end or holds a line break.
UNIT = re.compile(r" *[^ \n]+| +|\n")
NEVER = np.iinfo(np.int32).max
PLACE = np.uint64(0x9E3779B97F4A7C15)


def merge_codes(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring pieces and their place in the word."""
    pair = left.astype(np.uint64) << np.uint64(24) | right.astype(np.uint64)
    return mix(pair + place.astype(np.uint64) * PLACE)


def skipped(codes: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the words with these ``keys`` skip these merges."""
    return mix(codes + keys) >> np.uint64(11) < np.uint64(dropout * 2.0 ** 53)


class MergeTable:
    """The vocabulary's pieces and its merges as sorted arrays."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        ids, self.text = {}, [b""] * size
        self.bytes = np.zeros(256, np.int32)
        for i in range(size):
            name = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.text[i] = bytes([int(name[3:5], 16)])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                ids[name.replace(SPACE, " ")] = i
                self.text[i] = name.replace(SPACE, " ").encode()
        self.size, self.extra = size, {}
        ranks = {s: r for r, s in enumerate(sorted({-pieces.get_score(i) for i in ids.values()}))}
        merges = {}

        def symbol(part: str) -> int | None:
            """A piece's id; characters that are only part of pieces get ids above the vocabulary."""
            if part in ids or len(part) > 1:
                return ids.get(part)
            return self.extra.setdefault(part, size + len(self.extra))

        for name, i in ids.items():
            for cut in range(1, len(name)):
                sides = [symbol(name[:cut]), symbol(name[cut:])]
                if None not in sides:
                    merges[sides[0] << 24 | sides[1]] = (ranks[-pieces.get_score(i)], i)
        self.keys = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[k] for k in self.keys.tolist()], np.int32).T.copy()
        self.characters = np.full(0x110000, -1, np.int32)
        for character, i in (ids | self.extra).items():
            if len(character) == 1 and character != SPACE:
                self.characters[ord(character)] = i

    def candidates(self, left, right, place, keys, dropout: float):
        """Rank and result of merging ``left`` and ``right``; ``NEVER`` if unknown or skipped."""
        pair = left.astype(np.int64) << 24 | right.astype(np.int64)
        at = np.searchsorted(self.keys, pair).clip(0, len(self.keys) - 1)
        known = (self.keys[at] == pair) & (left >= 0) & (right >= 0)
        if dropout > 0:
            known &= ~skipped(merge_codes(left, right, place), keys, dropout)
        return np.where(known, self.ranks[at], NEVER), self.merged[at]

    def short_units(self, units: list[str], keys: np.ndarray, dropout: float,
                    made: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge all units together, one merge per unit and step.

        Returns the ids of all units in a row, and how many each has.  ``made``
        takes in the units' numbers and the codes of all merges.
        """
        width = max(map(len, units))
        codes = np.frombuffer("".join(u.ljust(width, "\0") for u in units).encode("utf-32-le", "surrogatepass"),
                              np.uint32).reshape(-1, width)
        filled = np.arange(width) < np.array([len(u) for u in units])[:, None]
        symbols = np.full((len(units), width + 1), -1, np.int32)
        symbols[:, :width] = np.where(filled, self.characters[codes], -1)
        after = np.tile(np.arange(1, width + 2), (len(units), 1))
        before = np.tile(np.arange(-1, width), (len(units), 1))
        place = np.broadcast_to(np.arange(width), (len(units), width))
        rank = np.full((len(units), width + 1), NEVER, np.int32)
        merged = np.zeros((len(units), width + 1), np.int32)
        rank[:, :width], merged[:, :width] = self.candidates(
            symbols[:, :-1], symbols[:, 1:], place, keys[:, None], dropout)
        alive = np.concatenate((filled, np.zeros((len(units), 1), bool)), axis=1)
        rows = np.arange(len(units))
        while len(rows):
            p = rank[rows].argmin(axis=1)
            going = rank[rows, p] != NEVER
            rows, p = rows[going], p[going]
            q = after[rows, p]
            if made is not None:
                made.append((rows, merge_codes(symbols[rows, p], symbols[rows, q], p)))
            nxt = np.minimum(after[rows, q], width)
            symbols[rows, p] = merged[rows, p]
            alive[rows, q], rank[rows, q] = False, NEVER
            after[rows, p], before[rows, nxt] = nxt, p
            prev = before[rows, p]
            rank[rows, p], merged[rows, p] = self.candidates(
                symbols[rows, p], symbols[rows, nxt], p, keys[rows], dropout)
            rank[rows, prev], merged[rows, prev] = self.candidates(
                np.where(prev >= 0, symbols[rows, prev], -1), symbols[rows, p], prev, keys[rows], dropout)
            rank[rows, -1] = NEVER
        unknown = (alive & ((symbols < 0) | (symbols >= self.size))).any(axis=1)
        counts = alive.sum(axis=1)
        if not unknown.any():
            return symbols[alive], counts
        each = np.split(symbols[alive], np.cumsum(counts)[:-1])
        for row in np.flatnonzero(unknown).tolist():
            each[row] = self.final(each[row], units[row], alive[row])
        return np.concatenate(each), np.array([len(ids) for ids in each])

    def long_unit(self, unit: str, key: np.ndarray, dropout: float) -> np.ndarray:
        """The same merges taken from a heap of candidates."""
        codes = np.frombuffer(unit.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.characters[codes].copy()
        after, before = list(range(1, len(unit) + 1)), list(range(-1, len(unit) - 1))
        alive = np.ones(len(unit), bool)
        ranks, merged = self.candidates(symbols[:-1], symbols[1:], np.arange(len(unit) - 1), key, dropout)
        heap = [(int(ranks[p]), p, p + 1, int(symbols[p]), int(symbols[p + 1]), int(merged[p]))
                for p in np.flatnonzero(ranks != NEVER).tolist()]
        heapq.heapify(heap)
        while heap:
            _, p, q, left, right, result = heapq.heappop(heap)
            if not (alive[p] and alive[q] and after[p] == q and symbols[p] == left and symbols[q] == right):
                continue
            symbols[p], alive[q], after[p] = result, False, after[q]
            if after[p] < len(unit):
                before[after[p]] = p
            for a, b in ((before[p], p), (p, after[p])):
                if a >= 0 and b < len(unit):
                    r, m = self.candidates(symbols[a:a + 1], symbols[b:b + 1], np.array([a]), key, dropout)
                    if r[0] != NEVER:
                        heapq.heappush(heap, (int(r[0]), a, b, int(symbols[a]), int(symbols[b]), int(m[0])))
        return self.final(symbols[alive], unit, alive)

    def encode_units(self, units: list[str], keys: np.ndarray, dropout: float,
                     made: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each unit's ids start in one array, how many it has, and the array."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(lengths, kind="stable")
        n_short = int((lengths <= SHORT).sum())
        starts, counts = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        pool, filled = [np.zeros(0, np.int32)], 0
        parts = [order[at:min(at + 20_000, n_short)] for at in range(0, n_short, 20_000)]
        for at in parts + [order[i:i + 1] for i in range(n_short, len(units))]:
            if lengths[at[0]] > SHORT:
                ids = self.long_unit(units[at[0]], keys[at], dropout)
                sizes = np.array([len(ids)])
            else:
                merges = None if made is None else []
                ids, sizes = self.short_units([units[i] for i in at.tolist()], keys[at], dropout, merges)
                if merges:
                    made += [(at[rows], codes) for rows, codes in merges]
            counts[at], starts[at] = sizes, filled + np.cumsum(sizes) - sizes
            pool.append(ids)
            filled += len(ids)
        return starts, counts, np.concatenate(pool)

    def final(self, symbols: np.ndarray, unit: str, alive: np.ndarray) -> np.ndarray:
        """Characters that are no piece become their UTF-8 bytes."""
        out, starts = [], np.flatnonzero(alive).tolist()
        for symbol, start in zip(symbols.tolist(), starts, strict=True):
            if 0 <= symbol < self.size:
                out.append(symbol)
            else:
                out += self.bytes[list(unit[start].encode("utf-8", "surrogatepass"))].tolist()
        return np.array(out, np.int32)


@lru_cache(maxsize=1)
def merge_table(model: bytes) -> MergeTable:
    return MergeTable(model)


def gathered(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def encode_texts(table: MergeTable, texts: list[str | None], seed: int, dropout: float = DROPOUT) -> list[np.ndarray]:
    """Piece ids of each whole text; none for null and empty texts.

    Every distinct word is first encoded without dropout.  Where a word skips none
    of the merges made in that, the result is the same; elsewhere the word is
    encoded again with the key of its place.
    """
    known: defaultdict = defaultdict()
    known.default_factory = known.__len__  # numbers new units
    split = []
    for text in texts:
        # a leading space belongs to the first word, as in the vocabulary's training
        units = UNIT.findall(" " + text) if text else []
        split.append(np.fromiter(map(known.__getitem__, units), np.int64, len(units)))
    names = list(known)
    # long words nearly always skip a merge
    anew = np.array([dropout > 0 and len(u) > SHORT for u in names], bool)
    made: list = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    starts, counts, pool = table.encode_units(
        [u[:1] if a else u for u, a in zip(names, anew.tolist(), strict=True)], np.zeros(len(names), np.uint64), 0.0, made)
    if dropout > 0:
        owners, codes = (np.concatenate(part) for part in zip(*made, strict=True))
        codes = codes[np.argsort(owners, kind="stable")]
        n_merges = np.bincount(owners, minlength=len(names))
        first_merge = np.cumsum(n_merges) - n_merges
        again, again_keys, n_again = [], [], 0
        for text, units in zip(texts, split, strict=True):
            digest = hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=8,
                                     salt=(seed % 2 ** 64).to_bytes(8, "little")).digest()
            keys = mix(np.arange(len(units), dtype=np.uint64) + np.frombuffer(digest, "<u8"))
            sizes = n_merges[units]
            word = np.repeat(np.arange(len(units)), sizes)
            redo = anew[units]
            redo[word[skipped(codes[gathered(first_merge[units], sizes)], keys[word], dropout)]] = True
            again.append(units[redo])
            again_keys.append(keys[redo])
            units[redo] = len(names) + n_again + np.arange(len(again[-1]))
            n_again += len(again[-1])
        if n_again:
            more = table.encode_units([names[i] for i in np.concatenate(again).tolist()],
                                      np.concatenate(again_keys), dropout)
            starts, counts = np.concatenate((starts, more[0] + len(pool))), np.concatenate((counts, more[1]))
            pool = np.concatenate((pool, more[2]))
    return [pool[gathered(starts[units], counts[units])] for units in split]


def decode_ids(table: MergeTable, ids: np.ndarray) -> str:
    """The text whose encoding gave ``ids``, with any seed."""
    return b"".join(map(table.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, model_path: str | None = None, seed: int = 1,
                     dropout: float = DROPOUT) -> DataFrame:
    """``(doc_id, ids, n_ids, lossless)`` for every document.

    ``lossless`` tells that decoding the ids gave the text back.  Null and empty
    texts have no ids.  Repeated rows each get a row; equal texts get equal ids.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def start():
        table = merge_table(model)

        def values(texts):
            ids = []
            for part in range(0, len(texts), 10_000):
                ids += encode_texts(table, texts[part:part + 10_000], seed, dropout)
            return ids, [len(i) for i in ids], [
                decode_ids(table, i) == (t or "") for i, t in zip(ids, texts, strict=True)]

        return values

    return map_texts(docs, "ids array<int>, n_ids long, lossless boolean", start)

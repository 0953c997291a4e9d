"""Resampling, quality scores and source divergence on made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import quality_classifier, source_divergence, target_resampling

ODD = [None, "", " \n\t ", "ONE", "é 漢字 \u0085 x", "word " * 3000, "word " * 3000, "3a B-b b_b É"]


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def drawn_by_hand(docs, target, percent=25):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 10_000) / ((s[b] + 1.0) * (t.total() + 10_000))))
            for b in range(10_000)]
    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((-row[3], doc_id) for doc_id, row in rows.items() if row[0] >= 20)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:percent * len(able) // 100])}
    return [(doc_id, *rows[doc_id][1:], rank.get(doc_id)) for doc_id in sorted(rows)]


def test_resampling_equals_plain_python(spark):
    rng = random.Random(1)
    docs = list(enumerate(ODD + [prose(rng, rng.randint(1, 300), rng.choice(["abc", "cde"])) for _ in range(300)]))
    target = [prose(rng, 50, "cde") for _ in range(20)] + [None, ""]
    # columns named like those that the work uses must not matter
    frame = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "doc_id long, text string, n int, score string, bucket int")
    wanted = spark.createDataFrame([(t, 3) for t in target], "text string, n int")
    rows = target_resampling.resample(frame, wanted).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == drawn_by_hand(docs, target)
    drawn = [r.doc_id for r in rows if r.rank]
    assert sum("a" in docs[i][1] for i in drawn) < len(drawn) / 4  # half of all texts, but none of the target's


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b " * 20), (1, "c " * 30), (1, "c " * 30), (1, "c " * 30)], empty.schema)
    assert target_resampling.resample(empty, some).count() == 0
    rows = target_resampling.resample(some, empty).collect()
    assert len(rows) == 4 and [r.rank for r in rows if r.rank] == [1]


@pytest.mark.parametrize("size", [1, 9, 10_000])
def test_bit_planes_give_exact_sums(size):
    rng = np.random.default_rng(size)
    gains, counts = rng.integers(-40_000, 40_000, size), rng.integers(0, 10 ** rng.integers(0, 8), size)
    assert target_resampling.GainPlanes(gains).total(counts) == int(gains @ counts)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = [prose(rng, rng.randint(20, 200)).capitalize() + "." for _ in range(300)]
    # made-up low-quality texts: shouted, repeated or full of marks; every fourth text of each kind is held out
    bad = [f(prose(rng, 60)) for _ in range(34) for f in (
        lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w for w in t.split() for _ in range(9)),
        lambda t: t.replace(" ", " | "))]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], "doc_id long, text string, label string, share int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labels)
    held = quality_classifier.quality_scores(docs.where("doc_id % 4 = 0"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 300) for r in held)
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    scores = [r.score for r in quality_classifier.quality_scores(odd, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] and scores[5] == scores[6]


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = quality_classifier.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_classifier.quality_scores(docs, model).collect()] == [0.5, 0.5]
    assert quality_classifier.quality_scores(docs.where("false"), model).count() == 0


def test_updates_of_one_vector_follow_the_formula():
    learner = quality_classifier.Learner()
    learner.learn(np.array([3, 5]), np.array([1.0, 0.5]), 1)
    slopes = np.array([-0.5, -0.25])
    assert np.allclose(learner.leaning[[3, 5]], slopes) and np.allclose(learner.squares[[3, 5]], slopes ** 2)
    a, b, l1, l2 = (getattr(quality_classifier, n) for n in ("ALPHA", "BETA", "L1", "L2"))
    assert np.allclose(learner.weights()[[3, 5]], (np.abs(slopes) - l1) / ((b + np.abs(slopes)) / a + l2))


def divergence_by_hand(docs, least):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([v or "" for v in d] for d in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    rows = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def share(count, total, kept=kept):
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = sum(groups.values(), Counter())
        q = share(whole, sum(whole[t] for t in kept))
        p = {s: share(c, sum(c[t] for t in kept)) for s, c in groups.items()}
        for source, own in p.items():
            pairs = [(-sum(apart(own[t], p[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(-apart(own[t], q[t]), t.encode()) for t in kept if groups[source][t] and own[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in
                         enumerate(sorted(items)[:most])}
    return rows


def test_divergence_equals_plain_python(spark):
    rng = random.Random(3)
    words = [w * k for k in (1, 3, 8, 20) for w in ("ab", "abc", "é", "漢字", "Zq", "x")]
    docs = [(rng.choice(["en", "", None]), rng.choice(["a", "b", "é", None]), " ".join(rng.choices(words, k=12)) + f" z{i}")
            for i in range(120)]
    docs += [("fr", "a", None), ("fr", "b", "rare 12 !"), ("de", None, "solo"), ("xx", "only", "common " * 9)] + [
        ("yy", "s", text) for text in ODD * 5]
    frame = spark.createDataFrame([(*d, 1, b"x") for d in docs], "lang string, source string, text string, n int, term binary")
    for least in (10, 1):
        rows = source_divergence.source_divergence(frame, least).collect()
        assert len(rows) == len({tuple(r) for r in rows}) and {tuple(r) for r in rows} == divergence_by_hand(docs, least)
    assert source_divergence.source_divergence(frame.where("false")).count() == 0


def test_counts_passed_on_early_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([("en", rng.choice("ab"), prose(rng, 30, "abcdefgh") + " commonterm") for _ in range(60)],
                                 "lang string, source string, text string")
    whole = source_divergence.frequent_terms(docs).orderBy("source", "term").collect()
    monkeypatch.setattr(source_divergence, "HELD_PREFIXES", 5)
    assert source_divergence.frequent_terms(docs).orderBy("source", "term").collect() == whole


def test_shares_of_very_large_counts_are_exact(spark):
    row = spark.range(1).select(source_divergence.scaled_share(
        F.lit(10 ** 15), F.lit(3 * 10 ** 15), F.lit(10 ** 6)).alias("p")).first()
    assert row.p == 1 + 10 ** 9 * (10 ** 15 + 2) // (3 * 10 ** 15 + 2 * 10 ** 6)


def test_term_counts_passed_on_in_parts_add_up(spark, monkeypatch):
    docs = spark.createDataFrame(
        [("en", "a", "Longword longword tea tea"), ("en", "b", "longwork tea"), ("de", "a", "longword tee"), ("en", "a", "tea")],
        "lang string, source string, text string").coalesce(1)
    monkeypatch.setattr(source_divergence, "HELD_PREFIXES", 1)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "1")
    try:
        every = np.full(source_divergence.MAP_BITS // 8, 255, np.uint8)
        short, long = ({(r.lang, r.source, bytes(r.term).decode(), r.docs, r.n) for r in source_divergence.prefix_counts(
            docs, length, surviving).collect()} for length, surviving in ((6, None), (12, every)))
    finally:
        spark.conf.set(batch, before)
    assert short == {("en", None, "longwo", 2, 0), ("de", None, "longwo", 1, 0), ("en", "a", "tea", 2, 3),
                     ("en", "b", "tea", 1, 1), ("de", "a", "tee", 1, 1)}
    assert long == {("en", "a", "longword", 1, 2), ("en", "b", "longwork", 1, 1), ("de", "a", "longword", 1, 1)}

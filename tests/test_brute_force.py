"""Queries without reference SQL, checked against brute-force versions
computed in Python over the small lakes."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellscope import lake

WS = " \t\r\n"


def _cells(spark, root):
    return [(r.dataset_id, r.column_index, r.value) for r in
            lake.read_dataset_cells(spark, root).select("dataset_id", "column_index", "value").collect()]


def _value_sets(cells):
    sets = defaultdict(set)
    for ds, ci, v in cells:
        if v is not None and v.strip(WS) != "":
            sets[(ds, ci)].add(v.strip(WS))
    return {k: s for k, s in sets.items() if len(s) >= 20}


def _exact_pairs(sets):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if a[0] == b[0]:
            continue
        common = len(sets[a] & sets[b])
        if common:
            out[(a, b)] = common / (len(sets[a]) + len(sets[b]) - common)
    return out


@pytest.mark.parametrize("which", ["lake_small", "lake_odd"])
def test_joinable_columns_exact(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact_pairs(_value_sets(_cells(spark, root)))
    expected = {k: round(j, 9) for k, j in exact.items() if j >= 0.5}
    got = {((r.left_dataset_id, r.left_column_index), (r.right_dataset_id, r.right_column_index)): round(r.jaccard, 9)
           for r in lake.joinable_columns(spark, root).collect()}
    assert got == expected


def test_approx_joinable_guarantees(spark, lake_small):
    exact = _exact_pairs(_value_sets(_cells(spark, lake_small)))
    got = {((r.left_dataset_id, r.left_column_index), (r.right_dataset_id, r.right_column_index)): r.est_jaccard
           for r in lake.approx_joinable_columns(spark, lake_small).collect()}
    strong = [k for k, j in exact.items() if j >= 0.6]
    assert sum(k in got for k in strong) >= 0.9 * len(strong)
    for k, est in got.items():
        assert exact.get(k, 0.0) >= 0.3
        assert abs(est - exact[k]) <= 0.1


def test_joinable_groups_are_components(spark, lake_small):
    pairs = lake.joinable_columns(spark, lake_small).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for r in pairs:
        a, b = f"{r.left_dataset_id}/{r.left_column_index}", f"{r.right_dataset_id}/{r.right_column_index}"
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {f"{r.dataset_id}/{r.column_index}": (r.group_id, r.group_size)
           for r in lake.joinable_column_groups(spark, lake_small).collect()}
    assert got == expected


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("which", ["lake_small", "lake_odd"])
def test_fuzzy_clusters_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    freq = lake.load_value_counts(spark, root).where(F.col("n").isNotNull() & F.col("value").isNotNull())
    rows = freq.select("dataset_id", "column_name", "value", "n", F.soundex("value").alias("code")).collect()
    totals, codes = Counter(), {}
    by_col = defaultdict(set)
    for r in rows:
        key = (r.dataset_id, r.column_name)
        totals[(key, r.value)] += r.n
        codes[(key, r.value)] = r.code
        by_col[key].add(r.value)
    expected = {}
    for key, values in by_col.items():
        parent = {v: v for v in values}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in itertools.combinations(sorted(values), 2):
            if codes[(key, a)] == codes[(key, b)] and abs(len(a) - len(b)) <= 1 and _levenshtein(a, b) == 1:
                parent[find(a)] = find(b)
        comps = defaultdict(list)
        for v in values:
            comps[find(v)].append(v)
        for members in comps.values():
            if len(members) < 2:
                continue
            canonical = min(members, key=lambda v: (-totals[(key, v)], v))
            n = sum(totals[(key, v)] for v in members)
            for v in members:
                expected[(key[0], key[1], v)] = (canonical, len(members), n)
    got = {(r.dataset_id, r.column_name, r.value): (r.canonical, r.cluster_size, r.cluster_n)
           for r in lake.fuzzy_value_clusters(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["lake_small", "lake_odd"])
def test_duplicate_datasets_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    from cellscope.sources.lake import Lake
    lk = Lake(spark, root)
    headers = defaultdict(list)
    for r in lk.dataset_columns().collect():
        headers[r.dataset_id].append((r.column_index, r.column_name))
    bags = defaultdict(Counter)
    for r in lk.dataset_rows().collect():
        bags[r.dataset_id][tuple(r.fields)] += 1
    sig = defaultdict(list)
    for ds, h in headers.items():
        sig[(tuple(n for _, n in sorted(h)), frozenset(bags[ds].items()))].append(ds)
    expected = {ds: (min(g), len(g)) for g in sig.values() if len(g) > 1 for ds in g}
    got = {r.dataset_id: (r.group_id, r.group_size) for r in lake.duplicate_datasets(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["lake_small", "lake_odd"])
def test_sketch_guarantees(spark, request, which):
    lake_small = request.getfixturevalue(which)
    cells = _cells(spark, lake_small)
    per_col = defaultdict(Counter)
    for ds, ci, v in cells:
        per_col[(ds, ci)][v] += 1
    approx = {(r.dataset_id, r.column_index): r.approx_distinct
              for r in lake.approx_distinct_counts(spark, lake_small).collect()}
    for key, counts in per_col.items():
        exact = len([v for v in counts if v is not None])
        if exact < 100:
            assert approx[key] == exact, key
        elif exact > 1000:
            assert abs(approx[key] - exact) <= 0.05 * exact
    heavy = defaultdict(dict)
    for r in lake.approx_frequent_values(spark, lake_small).collect():
        heavy[(r.dataset_id, r.column_index)][r.value] = r.approx_n
    for key, counts in per_col.items():
        total = sum(counts.values())
        for v, c in counts.items():
            if c >= 0.01 * total:
                assert v in heavy[key], (key, v)
                assert abs(heavy[key][v] - c) <= 0.001 * total
            if c < 0.005 * total:
                assert v not in heavy[key]


def test_quantiles_within_rank_tolerance(spark, lake_small):
    timed = lake.response_hours(spark, lake_small)
    current = lake.latest_request_versions(spark, lake_small)
    from cellscope.operators import service
    hours = service.response_hours(current).where(F.col("hours").isNotNull()).select(
        F.upper(F.regexp_replace("complaint_type", r"^[ \t\r\n]+|[ \t\r\n]+$", "")).alias("t"), "hours").collect()
    by_type = defaultdict(list)
    for r in hours:
        by_type[r.t].append(r.hours)
    assert timed.count() > 0
    for r in lake.approx_response_quantiles(spark, lake_small).collect():
        values = sorted(by_type[r.complaint_type])
        assert r.n_timed == len(values)
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack

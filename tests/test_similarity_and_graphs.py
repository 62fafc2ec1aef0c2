"""Set-similarity joins, components and scores against brute force (made-up sets)."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rankwatch.plans.approx import similar_sets
from rankwatch.plans.graph import connected_components, outrank_scores, overlapping_pairs

SETS = st.dictionaries(st.sampled_from("abcdefgh"), st.sets(st.integers(0, 12), max_size=10), min_size=1, max_size=6)


def _rows(sets):
    return [("g", member, item) for member, items in sets.items() for item in items]


@settings(max_examples=25, deadline=None)
@given(SETS)
def test_prefix_filtered_jaccard_matches_brute_force(spark, sets):
    df = spark.createDataFrame(_rows(sets), "grp STRING, member STRING, item INT")
    got = {(r.member_a, r.member_b): round(r.similarity, 9)
           for r in similar_sets(df, ["grp"], "item", "member", 0.5).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        union = len(sets[a] | sets[b])
        if union and len(sets[a] & sets[b]) / union >= 0.5:
            want[(a, b)] = round(len(sets[a] & sets[b]) / union, 9)
    assert got == want


@settings(max_examples=25, deadline=None)
@given(SETS)
def test_prefix_filtered_overlap_matches_brute_force(spark, sets):
    df = spark.createDataFrame(_rows(sets), "grp STRING, member STRING, item INT")
    got = {(r.member_a, r.member_b) for r in overlapping_pairs(df, ["grp"], "item", "member", 3).collect()}
    want = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 3}
    assert got == want


def test_components_label_with_smallest_member(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node STRING")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("f", "e")], "src STRING, dst STRING")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e", "g": "g"}


def test_scores_solve_the_random_walk(spark):
    names = list("abcde")
    weights = {("a", "b"): 2.0, ("b", "c"): 1.0, ("c", "a"): 1.0, ("d", "a"): 3.0, ("a", "c"): 1.0}
    nodes = spark.createDataFrame([(n,) for n in names], "node STRING")
    edges = spark.createDataFrame([(s, d, w) for (s, d), w in weights.items()], "src STRING, dst STRING, weight DOUBLE")
    got = {r.node: r.score for r in outrank_scores(nodes, edges).collect()}
    n = len(names)
    m = np.zeros((n, n))
    for (s, d), w in weights.items():
        m[names.index(s), names.index(d)] = w
    out = m.sum(1, keepdims=True)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert max(abs(got[x] - want[i]) for i, x in enumerate(names)) < 1e-9

"""Algorithms checked against brute force on generated inputs."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rankwatch.plans.snapshots import _pair_counts
from rankwatch.streaming.monitors import chain_completion


def brute_pairs(ranks, views):
    conc = disc = tied = 0
    for i, j in itertools.combinations(range(len(ranks)), 2):
        if ranks[i] == ranks[j]:
            continue
        a, b = (i, j) if ranks[i] < ranks[j] else (j, i)
        if views[a] > views[b]:
            conc += 1
        elif views[a] < views[b]:
            disc += 1
        else:
            tied += 1
    n = len(ranks)
    return n * (n - 1) // 2, conc, disc, tied


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(0, 6)), max_size=40))
def test_pair_counts_match_brute_force(rows):
    ranks = np.array([r for r, _ in rows], dtype=np.int64)
    views = np.array([v for _, v in rows], dtype=np.int64)
    assert _pair_counts(ranks, views) == brute_pairs(ranks, views)


def brute_completion(pages, cap=20):
    for k in range(1, cap + 1):
        if all(p in pages for p in range(1, k + 1)) and (pages[k][1] or k == cap):
            if all(not pages[p][1] for p in range(1, k)):
                return k, max(pages[p][0] for p in range(1, k + 1))
    return None


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 22), st.tuples(st.integers(0, 100), st.booleans()), max_size=22))
def test_chain_completion_matches_brute_force(pages):
    assert chain_completion(pages) == brute_completion(pages)

"""Resampling, nearest vectors and clustering against plain versions over small made-up rows."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from rankwatch.llm import clustering, resampling, search

VECTORS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, VEC_ID2 STRING, id STRING, list INT"


def embeddings(spark, rows):
    """Rows of id and vector, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", "y", 1) for i, v in rows], VECTORS)


def odd_vectors(width, n=300, seed=1):
    """Made-up vectors: a dense group, copies, and rows that take no part."""
    random = np.random.default_rng(seed)
    rows = [(i, random.standard_normal(width).tolist()) for i in range(n)]
    centre = random.standard_normal(width)
    rows += [(1000 + i, (centre + 0.01 * random.standard_normal(width)).tolist()) for i in range(n // 2)]
    rows += [(2000 + i, centre.tolist()) for i in range(60)]
    rows += [(3000, None), (3001, [0.0] * width), (3002, [math.nan] * width), (3003, [math.inf] + [0.0] * (width - 1)), (3004, [None] + [1.0] * (width - 1))]
    return rows


# Resampling.

def plain_resample(documents, target, longest, buckets, percent, min_words, seed):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *runs(text)) for i, text in documents]
    source, wanted = (Counter(b for bs in texts for b in bs) for texts in ([f for _, _, f in found], [runs(t)[1] for t in target]))
    S, T = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
    rows = []
    for i, n_words, bs in found:
        weight = sum(map(gain, bs)) // len(bs) if bs else 0
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n_words, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((-score, i) for i, n, _, _, score in rows if n >= min_words)
    rank = {i: place + 1 for place, (_, i) in enumerate(able[:len(able) * percent // 100])}
    return sorted((i, n, weight, score, rank.get(i)) for i, _, n, weight, score in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_resample_equals_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIECE", 40)
    random = np.random.default_rng(4)
    vocabulary = ["Ab", "cd", "ÄÖ", "x1", "ab", "zz", "привет", "q-r"]
    texts = [" ".join(random.choice(vocabulary, random.integers(0, 30))) for _ in range(150)]
    documents = [*enumerate([*texts, None, "", "...", "word " * 5000])]
    target = ["ab cd ab cd", "x1", None]
    made = spark.createDataFrame([(i, t, "a", 2) for i, t in documents], "doc_id BIGINT, text STRING, rank STRING, score INT")
    found = resampling.resample(made, spark.createDataFrame([(t,) for t in target], "text STRING"), longest=longest, buckets=50, percent=30, min_words=5, seed=9)
    assert sorted(map(tuple, found.collect())) == plain_resample(documents, target, longest, 50, 30, 5, 9)


def test_first_rows_are_exact_among_ties(spark):
    rows = spark.createDataFrame([(v // 40, (v * 7) % 20, v) for v in range(-100, 300)], "a INT, b INT, c INT").cache()
    ordered = sorted(map(tuple, rows.collect()))
    for wanted in (0, 1, 39, 40, 41, 43, 399, 400):
        assert sorted(map(tuple, rows.where(resampling.first_rows(rows, ["a", "b", "c"], wanted)).collect())) == ordered[:wanted]


def test_resample_of_odd_ids_and_empty_tables(spark):
    text = "one two three four five"
    made = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id BIGINT, text STRING")
    target = made.select("text")
    found = resampling.resample(made, target, percent=75, min_words=1).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resampling.resample(made.limit(0), target).count() == 0
    assert resampling.resample(made, target.limit(0), min_words=1, percent=100).where("rank > 0").count() == 4


# Nearest vectors.

def plain_nearest(rows, queries, nearest):
    usable = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, vector in usable:
        if q in queries:
            scored = sorted((-float((vector * v).sum()), i) for i, v in usable if i != q)
            out[q] = [(i, -s) for s, i in scored[:nearest]]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_nearest_vectors_with_groups_and_copies(spark, monkeypatch):
    # Small tasks, so that lists are divided.
    monkeypatch.setattr(search, "HELD_BYTES", 40 * 48 * 8)
    rows = odd_vectors(48)
    made = embeddings(spark, rows)
    found = by_query(search.nearest_vectors(made, made.where("vec_id % 5 = 0"), nearest=10))
    wanted = plain_nearest(rows, {i for i, _ in rows if i % 5 == 0}, 10)
    assert found.keys() == wanted.keys()
    assert all(len(hits) == 10 for hits in found.values())
    same = [len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 10 for q in wanted]
    assert np.mean(same) >= 0.9
    vectors = dict(rows)
    for q, hits in found.items():
        assert all(score == pytest.approx(np.dot(vectors[q], vectors[i]), rel=1e-12) for i, score in hits)


def test_nearest_vectors_ties_and_few_candidates(spark):
    axes = [(i, [float(i % 4 == k) for k in range(4)]) for i in range(30)]
    found = by_query(search.nearest_vectors(embeddings(spark, axes), embeddings(spark, axes[:3]), nearest=12))
    assert found == plain_nearest(axes, {0, 1, 2}, 12)
    few = [(1, [1.0, 0.0]), (2, [1e200, 1.0]), (3, [3.0]), (3, [3.0]), (None, [1.0, 1.0])]
    assert by_query(search.nearest_vectors(embeddings(spark, few), embeddings(spark, few[:1]))) == {1: [(2, 1e200), (3, 3.0)]}
    none = embeddings(spark, few[:0])
    assert search.nearest_vectors(none, none).count() == 0


def test_abandoned_vectors_are_rarely_near():
    random = np.random.default_rng(2)
    vectors = random.standard_normal((5000, 96)) * random.uniform(0.5, 2, (5000, 1))
    queries = random.standard_normal((40, 96))
    blocks = search.ColumnBlocks(vectors)
    query, vector, _ = blocks.nearest(queries, 10)
    wanted = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(np.intersect1d(w, vector[query == q])) / 10 for q, w in enumerate(wanted)]) >= 0.97


# Clustering.

def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, np.array([math.floor(1024 * x) for x in v])) for i, v in rows if v and len(v) == width and None not in v and np.isfinite(v).all()]
    vectors = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda n: sha256(f"3:{kept[n][0]}".encode()).hexdigest())
    at = vectors[order[:clusters]].copy()
    far = lambda: np.stack([((vectors - c) ** 2).sum(axis=1) for c in at], axis=1)
    for _ in range(rounds):
        nearest = far().argmin(axis=1)
        for c in range(len(at)):
            if (nearest == c).any():
                at[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance, nearest = far().min(axis=1), far().argmin(axis=1)
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in at.tolist()]
    return sorted((i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest[c]) for (i, _), c, d in zip(kept, nearest, distance, strict=True))


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (1, 3), (5, 1)])
def test_clusters_equal_plain_version(spark, clusters, rounds):
    rows = [*odd_vectors(16), (4000, [1.0] * 15), (4001, [])]
    found = clustering.cluster_vectors(embeddings(spark, rows), clusters=clusters, rounds=rounds, components=16)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds, 16)


def test_clusters_of_few_large_and_no_vectors(spark):
    few = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 5.0])]
    assert sorted(map(tuple, clustering.cluster_vectors(embeddings(spark, few), components=2).collect())) == plain_clusters(few, 8, 10, 2)
    large = clustering.cluster_vectors(embeddings(spark, [*few, (4, [1e300, -1e300])]), components=2).collect()
    assert len(large) == 4
    assert clustering.cluster_vectors(embeddings(spark, few[:0]), components=2).count() == 0

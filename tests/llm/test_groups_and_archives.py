"""Near-duplicate groups against all-pairs versions, archives against the pages they hold.

All texts, pages and vectors are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest

import corpus_pipeline
from rankwatch.llm import minhash, vectors, warc
from rankwatch.llm.common import new_folder


def components(ids, linked):
    """Smallest id reachable from each id, by comparing every pair."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def shingle_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, width):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(40, 120))
        for copy in range(8):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(changed)
    for text in (None, "", "one", "ONE", "one two", "  one\ttwo ", None, " \n"):
        texts[len(texts)] = text
    sets = {i: shingle_set(t, width) for i, t in texts.items()}

    def linked(a, b):
        shared = len(sets[a] & sets[b])
        return shared > 0 and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)

    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, bucket int")
    rows = minhash.near_duplicates(docs, words=width).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(sorted(texts), linked)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_documents_with_missing_and_repeated_ids_are_judged_one_by_one(spark, tmp_path):
    passage, story = " ".join(f"p{i}" for i in range(20)), " ".join(f"s{i}" for i in range(60))
    rows = [(None, story), (None, story + " end"), (7, passage), (7, "clean words"), (7, "clean words"), (None, passage + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = minhash.near_duplicates(docs, words=2).collect()
    assert sorted(r["kept"] for r in found if r["n_shingles"] > 50) == [False, True]
    assert sorted(r["kept"] for r in found if r["n_shingles"] == 1) == [False, True]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    left = corpus_pipeline.drop_benchmark_text(spark, single, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == [(7, "clean words"), (None, story)]


def test_near_duplicates_of_an_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(300, 16))
    data[50:90] = data[50] + 0.04 * rng.normal(size=(40, 16))
    data[100:110] = data[100] + 0.09 * rng.normal(size=(10, 16))
    data[120:125] = data[120]
    data[130] = 3 * data[131]
    rows = {i: [float(x) for x in v] for i, v in enumerate(data)}
    rows |= {300: None, 301: [0.0] * 16, 302: [float("nan")] + [1.0] * 15, 303: [None] + [1.0] * 15, 304: [], 305: [1.0, 2.0]}
    matrix = data / np.linalg.norm(data, axis=1, keepdims=True)
    close = matrix @ matrix.T >= 0.95
    found = vectors.near_vectors(spark.createDataFrame([(i, v, "a") for i, v in rows.items()], "vec_id long, embedding array<double>, shard string")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: int(close[i].sum()) - 1 if i < 300 else 0 for i in rows}
    assert {r["vec_id"]: r["component_id"] for r in found} == components(sorted(rows), lambda a, b: b < 300 and close[a, b])


def test_the_beam_is_widened_for_vectors_outside_a_large_group(monkeypatch):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(3000, 32))
    data[rng.permutation(3000)[:1000]] = data[0]
    graph = SimpleNamespace(vectors=vectors.unit(data).astype(np.float32))

    def search(graph, queries, similarity, beam):
        links = [np.flatnonzero(graph.vectors @ q >= similarity - 1e-5) for q in queries]
        return [found if len(found) > 500 or beam >= 64 else found[:0] for found in links]

    monkeypatch.setattr(vectors, "links_of", search)
    assert vectors.audited_beam(graph, 0.95, 0.99) == 64


def test_one_search_keeps_all_vectors_that_it_finds_together():
    data = np.array([[1.0, 0.0], [1.0, 0.01], [1.0, 0.02]])
    graph = vectors.SmallWorld(vectors.unit(data).astype(np.float32))
    counts, pairs = vectors.links_in([12], data[2:], (graph, data, [10, 11, 12], np.ones(3, dtype=int), 16), 0.95)
    assert counts == [2] and sorted(pairs[0]) == [(11, 10), (12, 10)]


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.near_vectors(none).first().asDict() == {"vec_id": 1, "n_links": 0, "component_id": 1, "kept": True}


# Archives

PAGES = {
    1: ("http://a.example/1", "<p>" + "long page " * 200), 2: ("http://a.example/2", "<p>" + "long page " * 200), 3: (None, None),
    4: ("http://a.example/x y\r\nWARC-Type: fake", "short"), 5: ("", "short"), 6: ("http://b.example/ü", "\r\n\r\nWARC/1.1\r\n\r\n" * 300 + "é🎉"),
    7: ("http://a.example/7", "<p>" + "long page " * 200),
}


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_pages_survive_the_archive(spark, chunk_bytes):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in PAGES.items()], "page_id long, url string, html string, payload string")
    folder = new_folder(spark, "archive-test")
    archives = warc.archive_pages(pages, folder, chunk_bytes)
    chunks = warc.read_archives(archives, folder, chunk_bytes).orderBy("record_id", "chunk_no").collect()
    payloads, last = {}, {}
    for c in chunks:
        page = int(c["record_id"])
        payloads[page] = payloads.get(page, b"") + c["data"]
        assert len(c["data"]) <= chunk_bytes and c["running_digest"] == hashlib.sha1(payloads[page]).hexdigest()
        last[page] = c
    assert set(last) == set(PAGES)
    for page, (_, html) in PAGES.items():
        whole, revisit = (html or "").encode(), page in (1, 2)
        assert payloads[page] == (b"" if revisit else whole)
        assert last[page]["payload_digest"] == hashlib.sha1(whole).hexdigest()
        assert last[page]["payload_bytes"] == len(whole)
        assert (last[page]["record_type"], last[page]["refers_to"]) == (("revisit", "7") if revisit else ("response", None))


def test_archives_are_plain_gzip_with_one_header_per_record(spark):
    folder = new_folder(spark, "archive-test")
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in PAGES.items()], "page_id long, url string, html string")
    names = [r["archive"] for r in warc.archive_pages(pages, folder).collect()]
    _, path = warc.open_folder(folder)
    text = b"".join(gzip.open(os.path.join(path, n)).read() for n in names)
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)
    assert b"\r\nWARC-Type: fake" not in text


def test_an_empty_table_gives_no_records(spark):
    folder = new_folder(spark, "archive-test")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(pages, folder), folder).count() == 0

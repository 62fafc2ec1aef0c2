"""The stages from raw documents to token ids, over made-up documents with odd rows and column names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankwatch.llm import quality

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, p_top STRING, _row INT, _known STRING, column_1 STRING"


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice([f"word{i}" for i in range(400)], n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts, junk, near copies, a benchmark passage and a secret; all invented for the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = prose(999, 30)
    texts = {n: prose(n) for n in range(100)} | {n: "BUY NOW!!! $$$ " * 10 + f"junk {n}" for n in range(100, 200)}
    texts |= {200: prose(0), 201: prose(1, 59), 202: passage, 203: f"{prose(203)} password=Zx81kfQ0aa72", 204: None, 205: ""}
    rows = [(i, t, "en", "s", 0, "mine", 7, "known", "c") for i, t in texts.items()] + [(None, prose(300), "en", "s", 0, "mine", 7, "known", "c")] * 2
    spark.createDataFrame(rows, COLUMNS).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 100), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    good = corpus_pipeline.keep_good_text(spark, docs, tables)
    assert {*range(100), 203} <= ids(good) and not ids(good) & set(range(100, 200))
    # A frame that does not come straight from files.
    single = corpus_pipeline.keep_one_of_each(spark, docs.orderBy("doc_id"), tables)
    assert len({0, 200} & ids(single)) == 1 and {*range(2, 200), 204, 205} <= ids(single)
    assert single.where("doc_id IS NULL").count() == 1
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, tables)
    assert ids(docs) - ids(clean) == {202} and clean.where("doc_id IS NULL").count() == 2
    masked = corpus_pipeline.mask_secrets(spark, docs, tables)
    text = {r["doc_id"]: (r["text"], r["n_chars"]) for r in masked.collect()}
    assert "Zx81kfQ0aa72" not in text[203][0] and text[203][1] == len(text[203][0])
    assert text[5][0] == prose(5) and text[204] == (None, None)
    for kept in (good, single, clean, masked):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("p_top", "_row", "_known", "column_1").distinct().collect()} == {("mine", 7, "known", "c")}


def test_whole_pipeline_and_empty_documents(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    found = {r["doc_id"]: r for r in tokens.collect()}
    assert set(range(2, 100)) <= set(found) and not set(found) & {202, *range(100, 200)}
    assert found[5]["text"] == prose(5) and found[5]["n_tokens"] == len(found[5]["token_ids"]) // 4
    none = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_unlabelled_documents_are_all_kept(spark, tables):
    ratings = spark.createDataFrame([], "doc_id BIGINT, grade INT")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    assert quality.grade_texts(docs, quality.fit_quality(docs, ratings)).where("p_top = 1").count() == docs.count()

"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept and decides with one of the
operators in ``rankwatch.llm``: poor and toxic texts go, one document of every group of
near copies stays, texts with benchmark passages go, secrets are masked, and what is left
is encoded.

Documents may have any further columns, whatever their names; the stages before the last
return them unchanged. Null and empty texts are judged like any other: they are graded by
their shape, are near copies of nothing, and hold no passages or secrets. Rows that repeat or
lack an id are documents of their own, and equal ones are near copies. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm import bpe, credentials, decontaminate, minhash, quality
from rankwatch.llm.common import match_keys, read, stored

ROW = "_row"


def plain(docs: DataFrame) -> DataFrame:
    """The documents with columns named by their place, so that no name clashes with those of an operator."""
    return docs.toDF(*map(place, range(len(docs.columns))))


def place(column: int) -> str:
    return f"column_{column}"


def text_of(docs: DataFrame) -> str:
    """The place name of the text column."""
    return place(docs.columns.index("text"))


def numbered(docs: DataFrame) -> DataFrame:
    """Plain documents with a key of their own each, as ids may be missing or repeated.

    The key is the row's place in the files that hold the documents, which is the same in every
    scan. Documents that don't come straight from files are stored first.
    """
    try:
        at = docs.metadataColumn("_metadata")
        placed = docs.select("*", F.concat_ws(":", F.hex(F.xxhash64(at["file_path"])), at["row_index"]))
    except AnalysisException:
        return numbered(stored(docs, "numbered"))
    return placed.toDF(*plain(docs).columns, ROW)


def without(docs: DataFrame, rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The numbered documents that are not listed, with their own column names again."""
    return match_keys(docs, stored(rows.select(ROW), name), ROW, "left_anti").select(*map(place, range(len(columns)))).toDF(*columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably of the top grade: well written and not toxic."""
    model = quality.fit_quality(docs, quality.graded_labels(read(spark, sf_dir, "labels")))
    graded = quality.grade_texts(plain(docs), model, text_of(docs))
    return graded.where(F.col("p_top") >= quality.SELECTED).drop("expected_grade", "p_top").toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the first one."""
    rows = numbered(docs)
    copies = minhash.near_duplicates(rows, ROW, text_of(docs)).where(~F.col("kept"))
    return without(rows, copies, docs.columns, "copies")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    rows = numbered(docs)
    found = decontaminate.contamination(rows, read(spark, sf_dir, "benchmark"), id_col=ROW, text_col=text_of(docs))
    return without(rows, found.where("contaminated"), docs.columns, "contaminated")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and the text length brought up to date."""
    text, found = text_of(docs), credentials.redact_secrets(plain(docs), text_of(docs))
    if "n_chars" in docs.columns:
        found = found.withColumn(place(docs.columns.index("n_chars")), F.char_length(text).cast("long"))
    return found.select(*plain(docs).columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.decode_texts(bpe.encode_texts(docs)).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret masking", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Expected grade of documents, learned from graded ratings.

Cumulative-link regression: hashed tokens have one weight each, their sum is a document's
score, and ordered thresholds on the score separate the grades. A token is kept if it tells
apart the grades at any boundary, as what marks toxic text says little about how well it is
written. The tokens are the words of a text, their beginnings (inflected words count
together) and its shape (share of capitals, signs and digits, repeated words and lines), so
long runs of shouting or lists count as much as single words. From the model follow the
expected grade and the probability of the top grade, by which documents are selected.

The model is trained on the driver from about ``SAMPLE_ROWS`` rated documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, pick, read

SAMPLE_ROWS = 8000
BUCKETS = 1 << 22
MIN_DOCUMENTS = 5
# A token has weights only if, at some boundary, the grades of its documents differ from the others' by so many standard errors.
MIN_DEVIATION = 6.0
# Probability of the top grade from which a document is selected. Toxic texts lie between the other
# grades on the score, so the bound is above a half.
SELECTED = 0.7
# Lengths in bytes of the word beginnings that count as tokens.
STEMS = (4, 5)

UPPER = bytes(range(0x41, 0x5B))
DIGITS = bytes(range(0x30, 0x3A))
SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,'")
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def shape(text: bytes, words: list[bytes], distinct: int) -> list[bytes]:
    """Coarse measures of a text as tokens."""
    size, lines = max(1, len(text)), text.split(b"\n")
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    measures = {
        "capitals": int(20 * share(UPPER)), "digits": int(20 * share(DIGITS)), "signs": int(40 * share(SIGNS)),
        "lines": int(10 * len(set(lines)) / len(lines)),
        "words": f"{min(12, len(words).bit_length())} {int(10 * distinct / max(1, len(words)))}",
        "length": int(sum(map(len, words)) / max(1, len(words))), "size": min(12, len(words).bit_length()),
    }
    return [f"{name}={value}".encode() for name, value in measures.items()]


def tokens(text: str | None) -> np.ndarray:
    """Distinct token hashes of a text."""
    raw = (text or "").encode()
    words = raw.translate(WORD_BYTES).split()
    distinct = set(words)
    hashed = {crc32(w) % BUCKETS for w in distinct}
    hashed.update(crc32(b"^" + w) % BUCKETS for w in {w[:n] for n in STEMS for w in distinct if len(w) > n})
    hashed.update(crc32(t) % BUCKETS for t in shape(raw, words, len(distinct)))
    return np.fromiter(hashed, dtype=np.uint32, count=len(hashed))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Grades in order, one weight per bucket, and a threshold between each two grades."""

    grades: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def places(self) -> np.ndarray:
        """Row of each bucket in ``weights``, or the row after the last for buckets without weights."""
        out = np.full(BUCKETS, len(self.buckets), dtype=np.int32)
        out[self.buckets] = np.arange(len(self.buckets))
        return out

    def tails(self, texts: list[str | None], places: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest, or better: one column per threshold."""
        weights = np.append(self.weights, 0)
        scores = np.array([weights[places[tokens(t)]].sum() for t in texts])
        return sigmoid(scores[:, None] - self.thresholds)


def train_grades(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 1.0, steps: int = 400) -> GradeModel:
    """Maximum penalised likelihood of shared weights and ordered thresholds, by Adam.

    Tokens that are rare or say nothing about any boundary have no weight; in long texts
    thousands of them would otherwise drown the few that matter.
    """
    levels, y = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return GradeModel(levels, np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0))
    flat = np.concatenate(rows)
    known, columns, seen = np.unique(flat, return_inverse=True, return_counts=True)
    document = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    boundaries = [(y > k).astype(float) for k in range(len(levels) - 1)]
    apart = np.array([np.bincount(columns, (above - above.mean())[document]) / above.std() for above in boundaries]) / np.sqrt(seen)
    kept = (seen >= MIN_DOCUMENTS) & (np.abs(apart).max(axis=0) >= MIN_DEVIATION)
    document = document[kept[columns]]
    column = (np.cumsum(kept) - 1)[columns[kept[columns]]]
    n_weights = int(kept.sum())
    # The first threshold and the logarithms of the steps to the next ones keep them in order.
    first = np.array([np.log(1 / above.mean() - 1) for above in boundaries])
    params = np.concatenate([np.zeros(n_weights), first[:1], np.log(np.diff(first))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[n_weights + 1:])
        thresholds = params[n_weights] + np.append(0, np.cumsum(gaps))
        score = np.bincount(document, params[column], len(rows))
        reach = sigmoid(score[:, None] - thresholds)
        reach = np.hstack([np.ones((len(rows), 1)), reach, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        lower, upper = reach[at, y], reach[at, y + 1]
        likely = np.maximum(lower - upper, 1e-12)
        # Slopes of the negative log likelihood by score and by threshold.
        by_score = lower + upper - 1
        by_threshold = np.zeros(len(levels) + 1)
        np.add.at(by_threshold, y, lower * (1 - lower) / likely)
        np.add.at(by_threshold, y + 1, -upper * (1 - upper) / likely)
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slope = np.concatenate([np.bincount(column, by_score[document], n_weights) + penalty * params[:n_weights], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params - 0.15 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = params[n_weights] + np.append(0, np.cumsum(np.exp(params[n_weights + 1:])))
    return GradeModel(levels, known[kept].astype(np.int64), params[:n_weights], thresholds)


def fit_quality(documents: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                grade_col: str = "grade", sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Train on a random sample of about ``sample_rows`` ratings (id and integer grade).

    Ratings without an id or a grade are left out; a document that is rated twice counts twice.
    """
    rated = pick(ratings, id=id_col, grade=grade_col).where(F.col("id").isNotNull() & F.col("grade").isNotNull())
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rated.where(place < sample_rows / max(1, rated.count()))
    texts = pick(documents, id=id_col, text=text_col).join(F.broadcast(sample), "id").select(F.col("grade").cast("int"), "text")

    def hashed(batches):
        for batch in batches:
            found = [tokens(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "tokens"])

    rows = sorted((r["grade"], bytes(r["tokens"])) for r in map_arrow(texts, hashed, "grade int, tokens binary").collect())
    return train_grades([np.frombuffer(t, dtype=np.uint32) for _, t in rows], np.array([g for g, _ in rows], dtype=np.int64))


def grade_texts(documents: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``p_top`` to every row.

    Null and empty texts are graded like any other, by their shape. Without ratings, or if
    all ratings are equal, ``p_top`` is 1 and the expected grade that of the ratings or null.
    """
    columns = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast((model, model.places()))
    top = pa.float64()

    def grade(batches):
        known, places = shared.value
        at = columns.index(text_col)
        for batch in batches:
            n = batch.num_rows
            if len(known.grades) < 2:
                expected, best = [float(g) for g in known.grades] * n or [None] * n, [1.0] * n
            else:
                tails = known.tails(batch.column(at).to_pylist(), places)
                expected, best = known.grades[0] + tails @ np.diff(known.grades), tails[:, -1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(expected, top), pa.array(best, top)], [*batch.schema.names, "expected_grade", "p_top"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_arrow(documents, grade, f"{fields}, expected_grade double, p_top double")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from two marks: 0 for poor text, 1 for good but toxic text, 2 for good and clean text."""
    marks = pick(labels, "doc_id", "quality", "toxic")
    clean = 1 - F.coalesce(F.col("toxic"), F.lit(0))
    return marks.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 1 + clean).alias("grade"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough for training."""
    documents = pick(read(spark, tables_dir, "documents"), "doc_id", "text")
    model = fit_quality(documents, graded_labels(read(spark, tables_dir, "labels")))
    return grade_texts(documents, model).select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= SELECTED).alias("selected"))

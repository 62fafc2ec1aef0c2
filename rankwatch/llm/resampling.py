"""Draw documents that resemble a target corpus.

Words and word runs are hashed into buckets. A bucket that is more frequent in the target
than in the documents gains weight, and the mean gain of its features is a document's
weight. Random noise of the Gumbel kind is added, so that taking the highest scores draws
without replacement, each document with a chance that grows with its weight.

The number of documents to draw is met exactly and without a global sort: scores are stored
once, and jobs that only count rows narrow down the score, and among equal scores the id,
at which to cut. Only the drawn documents are then sorted, by range partitions, for their ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, pick, read, stored

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
# Thresholds that one counting job tries at once; 15 of them do the work of four halvings.
TRIED = 15
# Long texts are split into words piece by piece.
PIECE = 1 << 20
NO_ID = (1 << 63) - 1

WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A or 0x30 <= b <= 0x39 else 0x20 for b in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a UTF-8 text, some at a time."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    count, before, found = 0, [], [np.zeros(0, dtype=np.uint32)]
    for new in words_of(text or b""):
        words = before + new
        for n in range(1, longest + 1):
            starts = range(max(0, len(before) - n + 1), len(words) - n + 1)
            runs = new if n == 1 else [b" ".join(words[i:i + n]) for i in starts]
            found.append(np.fromiter(map(crc32, runs), dtype=np.uint32, count=len(runs)))
        count += len(new)
        before = words[len(words) - longest + 1:] if 1 < longest <= len(words) else words if longest > 1 else []
    return count, np.concatenate(found) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(features(text, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    rows = map_arrow(texts.select(F.col("text").cast("binary")), count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    extra = len(source)
    ratio = (target + 1.0) * float(source.sum() + extra) / ((source + 1.0) * float(target.sum() + extra))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def scored(documents: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``n_words``, ``n_features``, ``weight`` and ``score`` of every row (``row``, ``id``, ``text``)."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        gain = shared.value
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for text in batch.column("text").to_pylist():
                words, found = features(text, longest, len(gain))
                n_words.append(words)
                n_features.append(len(found))
                weights.append(int(gain[found].sum()) // len(found) if len(found) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), *(pa.array(x, pa.int64()) for x in (n_words, n_features, weights))],
                ["row", "id", "n_words", "n_features", "weight"],
            )

    rows = map_arrow(documents.withColumn("text", F.col("text").cast("binary")), weigh,
                     f"row long, id {documents.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def first_rows(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` first rows in the order of integer ``keys``.

    Jobs count the rows up to some thresholds of the first key until one value is left at
    which the number is reached; rows with that value are divided by the next key.
    """
    if wanted <= 0:
        return F.lit(False)
    tied, cuts = rows, []
    for key in keys:
        low, high = tied.agg(F.min(key), F.max(key)).first()
        while low < high:
            tried = sorted({low + (high - low) * i // (TRIED + 1) for i in range(1, TRIED + 1)})
            counts = tied.agg(*(F.count_if(F.col(key) <= value) for value in tried)).first()
            high = min((value for value, n in zip(tried, counts, strict=True) if n >= wanted), default=high)
            low = max((value + 1 for value, n in zip(tried, counts, strict=True) if n < wanted), default=low)
        before, same = tied.agg(F.count_if(F.col(key) < low), F.count_if(F.col(key) == low)).first()
        cuts.append((F.col(key), low))
        wanted -= before
        if same == wanted:
            break
        tied = tied.where(F.col(key) == low)
    last, value = cuts.pop()
    return reduce(lambda inner, cut: (cut[0] < cut[1]) | ((cut[0] == cut[1]) & inner), reversed(cuts), last <= value)


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, 1, 2, 3 ... in the order of the keys, by range partitions."""
    at = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "drawn")
    # The number holds the partition in its upper bits and the place inside it in the lower 33.
    at = at.withColumns({"part": F.shiftright("at", 33), "place": F.col("at").bitwiseAND((1 << 33) - 1)})
    offsets, total = [], 0
    for part, n in sorted(at.groupBy("part").count().collect()):
        offsets.append((part, total))
        total += n
    starts = at.sparkSession.createDataFrame(offsets, "part long, start long")
    return at.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("place") + 1).drop("at", "part", "place", "start")


def resample(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to the target texts.

    Columns: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (null where not drawn),
    for every row. Ids are integers. Null and empty texts have no features, weight 0 and no
    rank. Of equal scores the smaller id goes first and missing ids last; rows that repeat an
    id are documents of their own. Without target texts all gains come from the documents alone.
    """
    rows = pick(documents, id=id_col, text=text_col)
    counts = [bucket_counts(texts, longest, buckets) for texts in (rows, pick(target, text=target_text_col))]
    rows = stored(scored(rows.withColumn("row", F.monotonically_increasing_id()), bucket_gains(*counts), longest, seed), "scores")
    rows = rows.withColumns({"down": -F.col("score"), "tie": F.coalesce(F.col("id").cast("long"), F.lit(NO_ID))})
    keys = ["down", "tie", "row"]
    eligible = rows.where(F.col("n_words") >= min_words)
    drawn = (F.col("n_words") >= min_words) & first_rows(eligible, keys, percent * eligible.count() // 100)
    chosen = numbered(rows.where(drawn), keys)
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return chosen.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))

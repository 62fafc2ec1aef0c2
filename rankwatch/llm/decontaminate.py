"""Benchmark passages found inside documents, by a Wu-Manber search over words.

Every run of 13 consecutive words of a benchmark item is a passage to look for. The
search reads a document a block of two words at a time: a shift table tells how far
the next possible end of a passage is, so most words are never looked at; where the
shift is zero the block selects the passages that end with it, and a direct
comparison confirms them.

Passages are broadcast in blocks of bounded size; a benchmark collection larger than
one block is searched in several passes over the same rows, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, pick, read

PASSAGE_WORDS = 13
BLOCK_BYTES = 32 << 20
# A document counts as contaminated from this share of words inside passages: 1 in 20.
WORDS_PER_HIT = 20

# ASCII letters in lower case; digits and bytes beyond ASCII as they are; all else a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PassageSearch:
    """Wu-Manber tables for passages of one length in words."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]], length: int):
        self.passages, self.length = passages, length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        # Passages by their last block, then by their first word.
        self.ending: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(list))
        for passage in passages:
            for end in range(self.block, length + 1):
                block = passage[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.ending[passage[-self.block:]][passage[0]].append(passage)
        self.ending = {block: dict(firsts) for block, firsts in self.ending.items()}

    def find(self, words: list[bytes]):
        """Yield the start of each occurrence and the items that hold the passage."""
        end, length, block, shift, skip = self.length, self.length, self.block, self.shift, self.skip
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, skip)
            if step:
                end += step
                continue
            start = end - length
            for passage in self.ending[last].get(words[start], ()):
                if tuple(words[start:end]) == passage:
                    yield start, self.passages[passage]
            end += 1


def passage_searches(items: list[tuple[str, bytes | None]], passage_words: int) -> list[PassageSearch]:
    """Search tables for the items, one per passage length.

    An item shorter than ``passage_words`` is one passage; one without words has none.
    """
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(passage_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(item)
    return [PassageSearch(dict(passages), length) for length, passages in sorted(by_length.items())]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", passage_words: int = PASSAGE_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document, one row per input row.

    Columns: the id, ``n_words``, ``hits`` (merged word ranges ``start``, ``end``
    covered by passages, end exclusive) and ``items`` (sorted names of the benchmark
    items they come from). Null and empty texts have no words and no hits. Rows that
    repeat an item id count as one item; a null item id is the item named "".
    """
    items = pick(benchmark, item=item_col, text=item_text_col).select(
        F.coalesce(F.col("item").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = pick(documents, id_col, text_col)
    id_type = rows.schema[0].dataType.simpleString()
    found = rows.select(
        id_col, F.col(text_col).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = f"`{id_col}` {id_type}, text binary, n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(
            passage_searches([(r["item"], r["text"]) for r in part], passage_words)
        )
        last = block == blocks - 1

        def search(batches, shared=shared, last=last):
            for batch in batches:
                ids, texts, _, before, named = batch.columns
                counts, hits, items = [], [], []
                for text, spans, names in zip(texts, before.to_pylist(), named.to_pylist(), strict=True):
                    words = words_of(text.as_py())
                    spans, names = [(s["start"], s["end"]) for s in spans], set(names)
                    for table in shared.value:
                        for start, owners in table.find(words):
                            spans.append((start, start + table.length))
                            names |= owners
                    counts.append(len(words))
                    hits.append([{"start": s, "end": e} for s, e in merged(spans)])
                    items.append(sorted(names))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.nulls(len(ids), pa.binary()) if last else texts, pa.array(counts, pa.int64()),
                     pa.array(hits, spans_type), pa.array(items, pa.list_(pa.string()))],
                    [id_col, "text", "n_words", "hits", "items"],
                )

        found = map_arrow(found, search, schema)
    return found.drop("text")


def contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Words, hits and benchmark items of every document, and whether it is contaminated.

    A document is contaminated when at least one word in twenty lies in a passage.
    """
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return find_passages(documents, benchmark, **options).select(
        "*", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark's passages."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )

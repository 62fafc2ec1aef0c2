"""A corpus cut into shards of near-equal size by sampled splitters.

Documents are ordered by a hash of their text. A sample in which a document's chance
grows with its size gives the quantiles of that order, and these cut the corpus into
many small ranges of similar size. A range that is still too full holds texts that are
repeated very often; each of these becomes a set of pieces of its own. The pieces are
then dealt to the shards, largest first.

Copies of a text share a shard, unless there are so many that the shards could not be
of equal size otherwise. Only ids, sizes and hashes are stored and shuffled.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankwatch.llm.common import pick, read, stored

RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 8
# Ranges are numbered by one task each; more rows than this mean more ranges.
ROWS_PER_RANGE = 2_000_000
# Accepted difference between the fullest and the emptiest shard, as a share of the mean.
TOLERANCE = 0.01


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    sorted_splitters = F.lit(splitters).cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        to = found + width
        fits = (to <= len(splitters)) & (F.get(sorted_splitters, F.least(to, F.lit(len(splitters))) - 1) <= key)
        return F.when(fits, to).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


@dataclass
class Piece:
    """Cells that go to one shard together."""

    size: int
    cells: list[int]


def deal(pieces: list[Piece], shards: int) -> list[list[Piece]]:
    """Give each piece to the emptiest shard, largest first."""
    loads = [(0, shard) for shard in range(shards)]
    dealt: list[list[Piece]] = [[] for _ in range(shards)]
    for piece in sorted(pieces, key=lambda p: (-p.size, p.cells)):
        load, shard = heapq.heappop(loads)
        dealt[shard].append(piece)
        heapq.heappush(loads, (load + piece.size, shard))
    return dealt


def balanced(pieces: list[Piece], cell_sizes: dict[int, int], shards: int) -> list[list[Piece]]:
    """Deal the pieces; cut up repeated texts, largest first, where that evens out the shards."""
    def spread(dealt: list[list[Piece]]) -> int:
        loads = [sum(p.size for p in shard) for shard in dealt]
        return max(loads) - min(loads)

    accepted = TOLERANCE * sum(p.size for p in pieces) / shards
    dealt = deal(pieces, shards)
    for whole in sorted((p for p in pieces if len(p.cells) > 1), key=lambda p: -p.size):
        if spread(dealt) <= accepted:
            break
        cut = [p for p in pieces if p is not whole] + [Piece(cell_sizes[c], [c]) for c in whole.cells]
        if spread(other := deal(cut, shards)) < 0.9 * spread(dealt):
            pieces, dealt = cut, other
    return dealt


def shard_documents(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Assign every row to a shard and a slot in it.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot`` (from 0 without gaps). A null text has no bytes. Rows that repeat an id
    are rows of their own; the order among fully equal rows is arbitrary, as they cannot
    be told apart. An empty table gives no rows.
    """
    rows = stored(pick(documents, id=id_col, text=text_col).select(
        "id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text", F.col("text").isNull()).alias("key"),
    ), "shard-rows")
    spark = rows.sparkSession
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * ranges_per_shard, math.ceil(n / ROWS_PER_RANGE))
    full = max(1, total // ranges)

    # A row is drawn when its place on a circle of hashes falls into a share that grows with its size.
    place = F.pmod(F.xxhash64("id", "key", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    chance = F.col("size") * float(ranges * SAMPLES_PER_RANGE) / float(max(1, total))
    sample = sorted(r["key"] for r in rows.where(place < chance).select("key").collect())
    step = max(1, len(sample) // ranges)
    splitters = sorted(set(sample[step::step]))
    ranged = rows.withColumn("cell", range_of(F.col("key"), splitters))

    # Texts larger than a range with all their copies; there are fewer of them than ranges.
    overfull = [r["cell"] for r in ranged.groupBy("cell").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * full).collect()]
    repeated = (
        ranged.where(F.array_contains(F.lit(overfull).cast("array<int>"), F.col("cell"))).groupBy("key")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).where((F.col("bytes") > full) & (F.col("n") > 1)).collect()
        if overfull else []
    )
    cell, groups = len(splitters) + 1, []
    for row in sorted(repeated, key=lambda r: r["key"]):
        parts = min(row["n"], math.ceil(row["bytes"] / full))
        groups.append((row["key"], cell, parts))
        cell += parts
    own = spark.createDataFrame(groups, "key long, first_cell int, parts int")
    celled = ranged.join(F.broadcast(own), "key", "left").withColumn("cell", F.coalesce(
        F.col("first_cell") + F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int"), "cell",
    )).drop("first_cell", "parts")

    counted = {r["cell"]: r for r in celled.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: r["bytes"] for c, r in counted.items()}
    together = [[c for c in range(first, first + parts) if c in counted] for _, first, parts in groups]
    grouped = {c for cells in together for c in cells}
    pieces = [Piece(sum(sizes[c] for c in cells), cells) for cells in together if cells]
    pieces += [Piece(size, [c]) for c, size in sizes.items() if c not in grouped]
    placed = []
    for shard, dealt in enumerate(balanced(pieces, sizes, shards)):
        offset = 0
        for c in sorted(c for piece in dealt for c in piece.cells):
            placed.append((c, shard, offset))
            offset += counted[c]["n"]
    places = spark.createDataFrame(placed, "cell int, shard int, offset long")
    in_cell = Window.partitionBy("cell").orderBy("key", "id", "size", "text_crc32")
    return celled.withColumn("nth", F.row_number().over(in_cell)).join(F.broadcast(places), "cell").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes over the whole corpus."""
    return shard_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )

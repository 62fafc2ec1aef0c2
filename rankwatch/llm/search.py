"""Nearest vectors by inner product.

Vectors are dealt to lists around centroids, and a query looks into the lists whose centroids
lie best for it. Within a list the vectors are turned by a random rotation and held in blocks
of columns. After each block the distance so far, scaled up to all columns, estimates the whole
distance; a vector is abandoned once a test says that it is too far with near certainty. Most
vectors are thus dropped after a fraction of their columns.

How many lists to look into is measured: some queries are compared with all vectors, and the
number grows until the lists hold enough of their true neighbours.

Equal vectors are searched once. Of their ids only as many are kept as a result can hold, so a
vector that a large part of the rows repeats costs no more than any other.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwatch.llm.common import finite, map_arrow, matrix, pick, read, stored

NEAREST = 20
RECALL = 0.97
# The lists are fitted to a random sample of at most about this many vectors.
SAMPLE = 20_000
SAMPLED_PER_LIST = 16
AUDITED = 64
COLUMNS = 16
# How many standard errors too far a vector must seem before it is abandoned.
CERTAINTY = 2.1
# Bytes of vectors, and of queries, that one task holds at once.
HELD_BYTES = 32 << 20
# Pairs of a query and a vector that are compared at once.
PAIRS = 1 << 18
# Share of pairs below which they are followed one by one.
FEW = 0.05


@cache
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def centroids_of(sample: np.ndarray, lists: int, rounds: int = 5) -> np.ndarray:
    """Centroids by a few rounds of k-means, from random vectors of the sample."""
    chosen = np.random.default_rng(12).permutation(len(sample))[:lists]
    centroids = sample[chosen]
    for _ in range(rounds):
        nearest = list_of(sample, centroids)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        centroids[filled] = np.add.reduceat(sample[order], starts, axis=0) / np.diff(np.append(starts, len(order)))[:, None]
    return centroids


def list_of(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each vector."""
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


class ColumnBlocks:
    """Rotated vectors in blocks of columns, searched with early abandonment."""

    def __init__(self, vectors: np.ndarray):
        # One scale for all vectors, so that squares stay in range; it changes no order.
        self.vectors, self.width = vectors, vectors.shape[1]
        self.turned = ((vectors / (np.abs(vectors).max(initial=0) or 1.0)) @ rotation(self.width)).astype(np.float32)
        self.columns = [slice(start, min(start + COLUMNS, self.width)) for start in range(0, self.width, COLUMNS)]
        self.blocks = [np.ascontiguousarray(self.turned[:, c]) for c in self.columns]
        self.sizes = np.cumsum([(b * b).sum(axis=1) for b in self.blocks], axis=0)

    def survivors(self, queries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of numbers of a rotated query and a vector that may be among its ``keep`` nearest."""
        n = len(self.vectors)
        products = queries[:, self.columns[0]] @ self.blocks[0].T
        if n <= keep:
            return np.nonzero(np.ones(products.shape, dtype=bool))
        # The vectors that look best so far give a bound that the nearest must reach.
        leading = np.argpartition(-products, keep, axis=1)[:, :keep]
        least = np.einsum("qd,qkd->qk", queries, self.turned[leading]).min(axis=1)
        size = np.cumsum([(queries[:, c] ** 2).sum(axis=1) for c in self.columns], axis=0)
        slack = 1e-5 * np.sqrt(size[-1] * self.sizes[-1].max())
        within = (size[-1] - 2 * (least - slack))[:, None] + self.sizes[-1]
        doubt = lambda c: self.width / c.stop / ((1 + CERTAINTY / math.sqrt(c.stop)) ** 2 if c.stop < self.width else 1.0)

        # While most pairs are left, whole blocks are multiplied; then the remaining pairs alone.
        alive = np.ones(products.shape, dtype=bool)
        for at, c in enumerate(self.columns):
            if at:
                products += queries[:, c] @ self.blocks[at].T
            alive &= (size[at][:, None] + self.sizes[at] - 2 * products) * doubt(c) <= within
            if alive.mean() < FEW:
                break
        query, vector = np.nonzero(alive)
        products, within = products[query, vector], within[query, vector]
        for at, c in list(enumerate(self.columns))[at + 1:]:
            products = products + np.einsum("nd,nd->n", queries[query, c], self.blocks[at][vector])
            near = (size[at][query] + self.sizes[at][vector] - 2 * products) * doubt(c) <= within
            query, vector, products, within = query[near], vector[near], products[near], within[near]
        both = np.union1d(query * n + vector, (np.arange(len(queries))[:, None] * n + leading).ravel())
        return both // n, both % n

    def nearest(self, queries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the queries and of their ``keep`` nearest vectors, best first, and the exact inner products."""
        turned = queries / np.maximum(np.abs(queries).max(axis=1, keepdims=True), np.finfo(float).tiny)
        turned = (turned @ rotation(self.width)).astype(np.float32)
        step = max(1, PAIRS // len(self.vectors))
        found = []
        for start in range(0, len(queries), step):
            query, vector = self.survivors(turned[start:start + step], keep)
            query += start
            score = (self.vectors[vector] * queries[query]).sum(axis=1) + 0.0
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < keep
            found.append((query[best], vector[best], score[best]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each distinct vector with its ``keep`` smallest ids."""
    place = F.dense_rank().over(Window.partitionBy("digest").orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= keep)
    return few.groupBy("digest").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids"))


def placed(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the list of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def place(batches):
        for batch in batches:
            lists = list_of(matrix(batch.column("vector")), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], [*batch.schema.names, "list"])

    return map_arrow(vectors, place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", list int")


def lists_in_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The lists of each query, the one whose centroid has the largest inner product first."""
    return np.argsort(-(queries @ centroids.T), axis=1, kind="stable")


def lists_needed(index: DataFrame, queries: DataFrame, centroids: np.ndarray, keep: int, recall: float) -> int:
    """How many lists hold a share ``recall`` of the nearest vectors of some queries, found by comparing with all."""
    wanted = matrix(queries.orderBy(F.xxhash64("digest", F.lit(1))).limit(AUDITED).select("vector").toArrow().column("vector"))

    def compare(batches):
        best = np.full((len(wanted), keep), -np.inf)
        lists = np.zeros((len(wanted), keep), dtype=np.int32)
        for batch in batches:
            score = np.hstack([best, wanted @ matrix(batch.column("vector")).T])
            place = np.hstack([lists, np.broadcast_to(batch.column("list").to_numpy(), (len(wanted), batch.num_rows))])
            order = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
            best, lists = np.take_along_axis(score, order, 1), np.take_along_axis(place, order, 1)
        query, at = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, at]), pa.array(lists[query, at])], ["query", "score", "list"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found = map_arrow(index.select("vector", "list"), compare, "query long, score double, list int").withColumn("place", place)
    order = np.argsort(lists_in_order(wanted, centroids), axis=1)
    depths: dict[int, list[int]] = {}
    for row in found.where(F.col("place") <= keep).collect():
        depths.setdefault(row["query"], []).append(order[row["query"], row["list"]])
    for lists in range(1, len(centroids)):
        if np.mean([np.mean(np.array(d) < lists) for d in depths.values()]) >= recall:
            return lists
    return len(centroids)


def routed(queries: DataFrame, centroids: np.ndarray, sizes: np.ndarray, lists: int, keep: int) -> DataFrame:
    """One row per query and list to look into: ``lists`` of them, or more until they hold ``keep`` vectors."""
    shared = queries.sparkSession.sparkContext.broadcast((centroids, sizes))

    def route(batches):
        at, held = shared.value
        for batch in batches:
            order = lists_in_order(matrix(batch.column("vector")), at)
            before = np.cumsum(held[order], axis=1) - held[order]
            query, place = np.nonzero((np.arange(len(at)) < lists) | (before < keep))
            rows = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(order[query, place], pa.int32())], [*rows.schema.names, "list"])

    return map_arrow(queries, route, f"digest string, vector {queries.schema['vector'].dataType.simpleString()}, list int")


def searched(index: DataFrame, looks: DataFrame, keep: int) -> DataFrame:
    """The nearest vectors of each query in each of its lists, as ``hits`` of negated score and id.

    A list with more vectors or queries than a task may hold is divided; each part of the
    vectors then meets each block of the queries.
    """
    spark, id_type = index.sparkSession, index.schema["ids"].dataType.elementType.simpleString()
    width = len(index.select("vector").first()["vector"])
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) * width * 8 / HELD_BYTES).cast("int").alias(name))
    grid = F.broadcast(stored(blocks(index, "parts").join(blocks(looks, "blocks"), "list"), "search-grid"))
    dealt = lambda df, own, other, a, b: df.join(grid, "list").withColumn(a, F.pmod(F.xxhash64("digest"), own).cast("int")).withColumn(
        b, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    )
    keys = ["list", "part", "block"]
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    vectors = dealt(index, F.col("parts"), "blocks", "part", "block").select(*keys, "vector", "ids").repartition(tasks, *keys)
    queries = dealt(looks, F.col("blocks"), "parts", "block", "part").select(*keys, "digest", "vector").repartition(tasks, *keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        kind = left.schema.field("ids").type
        hit = pa.struct([("down", pa.float64()), ("id", kind.value_type)])
        if not left.num_rows or not right.num_rows:
            return pa.table({"digest": pa.array([], pa.string()), "hits": pa.array([], pa.list_(hit))})
        # By smallest id, so that equal scores come in that order.
        ids = left.column("ids").combine_chunks()
        order = pc.sort_indices(pc.list_element(ids, 0))
        query, vector, score = ColumnBlocks(matrix(left.column("vector").take(order))).nearest(matrix(right.column("vector")), keep)
        found = ids.take(order.take(pa.array(vector)))
        copies = pc.list_value_length(found).to_numpy()
        ends = np.cumsum(np.bincount(query, copies, right.num_rows)).astype(np.int32)
        hits = pa.StructArray.from_arrays([pa.array(np.repeat(-score, copies)), found.flatten()], fields=list(hit))
        return pa.table({"digest": right.column("digest"), "hits": pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), hits)})

    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, f"digest string, hits array<struct<down:double,id:{id_type}>>")


def nearest_vectors(candidates: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` candidates of every query by inner product, leaving out those with its own id.

    Columns: ``query_id``, ``rank`` from 1, the candidate's id and ``score``, the inner product
    of the original vectors in double precision. Equal scores are ordered by id. Vectors that are
    null or zero or hold null or non-finite components take no part, nor do rows without an id.
    Shorter vectors count as filled up with zeros. Repeated rows count once; of different vectors
    with one id each is a candidate, and the smallest is the query.
    """
    keep = nearest + 1
    spark = candidates.sparkSession
    digest = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))
    usable = F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    rows = pick(candidates, id=id_col, vector=vector_col).where(usable)
    asked = pick(queries, id=id_col, vector=vector_col).where(usable)
    widths = rows.unionByName(asked).agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if widths[0] != widths[1]:
        filled = lambda df: df.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast(df.schema["vector"].dataType.elementType), F.lit(widths[1]) - F.size("vector"))))
        rows, asked = filled(rows), filled(asked)
    distinct = stored(distinct_vectors(rows.withColumn("digest", digest), keep), "distinct-vectors")
    asked = stored(asked.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("digest", digest), "queries")
    total = distinct.count()
    fields = f"query_id {rows.schema['id'].dataType.simpleString()}, rank int, `{id_col}` {rows.schema['id'].dataType.simpleString()}, score double"
    if not total or asked.isEmpty():
        return spark.createDataFrame([], fields)

    lists = max(1, min(math.isqrt(total) // 4, SAMPLE // SAMPLED_PER_LIST))
    chance = F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(1 << 30)) / float(1 << 30)
    sample = matrix(distinct.where(chance < max(SAMPLE / total, 1e-9)).select("vector").toArrow().column("vector"))
    centroids = centroids_of(sample, lists) if len(sample) else np.zeros((1, widths[1]))
    index = stored(placed(distinct, centroids), "vector-lists")
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for at, n in index.groupBy("list").agg(F.sum(F.size("ids"))).collect():
        sizes[at] = n
    different = stored(asked.groupBy("digest").agg(F.first("vector").alias("vector")), "distinct-queries")
    looked = lists_needed(index, different, centroids, keep, recall)
    looks = stored(routed(different, centroids, sizes, looked, keep), "routed-queries")
    found = searched(index, looks, keep).groupBy("digest").agg(F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, keep).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, nearest)
    return asked.select(F.col("id").alias("query_id"), "digest").join(stored(found, "found"), "digest").select(
        "query_id", F.posexplode(others).alias("place", "hit")
    ).select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.down")).alias("score"))


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))

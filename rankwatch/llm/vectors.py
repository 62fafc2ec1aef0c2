"""Near-duplicate embeddings by navigable small-world graphs.

The vectors are dealt to a fixed number of shards, and each shard gets a hierarchical
navigable small-world graph: every vector is linked to close neighbours that lie in
different directions, and each level above holds a sixteenth of the vectors, for long
steps. Every vector is looked up in every shard. A search keeps a beam of the nearest
vectors found; from there it follows all neighbours within the similarity, so a large
group of near copies is found whole.

Some vectors of each shard are also compared with the shard by brute force. Where the
searches find too few of their links, the beam is doubled and the shard searched again.
All links are confirmed in double precision, and groups are their connected components.
"""

from __future__ import annotations

import math
import pickle
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, new_folder, pick, read, stored
from rankwatch.llm.warc import open_folder
from rankwatch.operators.components import component_edges

SIMILARITY = 0.95
SHARDS = 8
NEIGHBOURS = 12
LEVEL_SHARE = 16
BEAM = 16
AUDITED = 64
RECALL = 0.99
BLOCK = 1024
# Memory bounds: a shard's graph and a task's queries are held whole.
VECTORS_PER_SHARD = 500_000
QUERIES_PER_TASK = 50_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(vectors: np.ndarray, of: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` candidates per row, nearest first, each nearer to the row than to those chosen before.

    Free places are filled with the nearest of the others, missing ones with -1.
    """
    near = np.where(candidates >= 0, np.einsum("nd,nkd->nk", vectors[of], vectors[candidates]), -2)
    order = np.argsort(-near, axis=1)
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    among = np.einsum("nkd,nld->nkl", vectors[candidates], vectors[candidates])
    chosen = np.zeros(candidates.shape, dtype=bool)
    for k in range(candidates.shape[1]):
        nearest = np.where(chosen, among[:, k], -2).max(axis=1)
        chosen[:, k] = (near[:, k] > nearest) & (near[:, k] > -2) & (chosen.sum(axis=1) < keep)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
    picked = np.take_along_axis(candidates, rank, 1)
    return np.where(np.take_along_axis(near, rank, 1) > -2, picked, -1)


@dataclass
class Level:
    """Vectors of one level by number, and their neighbours (-1 where there are fewer)."""

    members: np.ndarray
    links: np.ndarray


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS, beam: int = 2 * BEAM):
        self.vectors, self.neighbours = vectors, neighbours
        self.links: list[np.ndarray] = []
        n, step = len(vectors), 1
        while step == 1 or n // step >= BLOCK // 4:
            self.links.append(np.full((n, 2 * neighbours), -1, dtype=np.int64))
            step *= LEVEL_SHARE
        # Vectors come in random order, so every sixteenth is a random sample for the level above.
        for start in range(0, n, BLOCK):
            self.insert(np.arange(start, min(n, start + BLOCK)), beam)

    def insert(self, new: np.ndarray, beam: int) -> None:
        """Link a block of vectors: to what the graph finds for them, and among each other."""
        for level in range(len(self.links)):
            ids = new[new % LEVEL_SHARE**level == 0]
            if not len(ids):
                continue
            close = self.vectors[ids] @ self.vectors[ids].T
            np.fill_diagonal(close, -2)
            k = min(self.neighbours, len(ids) - 1)
            inside = ids[np.argsort(-close, axis=1)[:, :k]] if k else np.full((len(ids), 0), -1)
            found = self.search(self.vectors[ids], beam, level)[0][:, :2 * self.neighbours] if new[0] else np.full((len(ids), 0), -1)
            links = self.links[level]
            links[ids, :self.neighbours] = spread(spread_out(self.vectors, ids, np.hstack([found, inside]), self.neighbours), self.neighbours)
            self.link_back(links, ids)

    def link_back(self, links: np.ndarray, ids: np.ndarray) -> None:
        """Let the chosen neighbours point back; where a vector has too many, choose anew."""
        source = np.repeat(ids, self.neighbours)
        target = links[ids, :self.neighbours].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        first = np.r_[True, target[1:] != target[:-1]]
        place = np.arange(len(target)) - np.maximum.accumulate(np.where(first, np.arange(len(target)), 0))
        touched = target[first]
        width = links.shape[1]
        for start in range(0, int(place.max(initial=-1)) + 1, width):
            part = (place >= start) & (place < start + width)
            more = np.full((len(touched), width), -1)
            more[np.searchsorted(touched, target[part]), place[part] - start] = source[part]
            both = np.hstack([links[touched], more])
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            links[touched] = spread(spread_out(self.vectors, touched, both, width), width)

    def search(self, queries: np.ndarray, beam: int, stop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Nearest vectors found per query and their cosines, best first; many queries step together."""
        best = np.zeros((len(queries), 1), dtype=np.int64)
        for level in reversed(range(stop, len(self.links))):
            best, near = self.walk(queries, best, self.links[level], beam if level == stop else 4)
        return best, near

    def walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        best = np.full((n, beam), -1, dtype=np.int64)
        best[:, :start.shape[1]] = start[:, :beam]
        near = np.where(best >= 0, np.einsum("nd,nkd->nk", queries, self.vectors[best]), -2).astype(np.float32)
        open_ = best >= 0
        active = np.arange(n)
        while len(active):
            at = np.where(open_[active], near[active], -3).argmax(axis=1)
            going = open_[active, at]
            active, at = active[going], at[going]
            if not len(active):
                break
            open_[active, at] = False
            new = links[best[active, at]]
            known = (new[:, :, None] == best[active][:, None, :]).any(axis=2) | (new < 0)
            score = np.where(known, -2, np.einsum("nd,nkd->nk", queries[active], self.vectors[new])).astype(np.float32)
            all_ids, all_near = np.hstack([best[active], new]), np.hstack([near[active], score])
            all_open = np.hstack([open_[active], ~known])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            best[active] = np.take_along_axis(all_ids, order, 1)
            near[active] = np.take_along_axis(all_near, order, 1)
            open_[active] = np.take_along_axis(all_open, order, 1) & (near[active] > -2)
        return best, near

    def within(self, query: np.ndarray, found: np.ndarray, similarity: float) -> np.ndarray:
        """All vectors within the similarity that can be reached from those found."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[found] = True
        inside, edge = [found], found
        while len(edge):
            next_ = np.unique(self.links[0][edge])
            next_ = next_[next_ >= 0]
            next_ = next_[~seen[next_]]
            seen[next_] = True
            edge = next_[self.vectors[next_] @ query >= similarity]
            inside.append(edge)
        return np.concatenate(inside)


def spread(ids: np.ndarray, width: int) -> np.ndarray:
    """Pad rows to a width with -1."""
    return np.pad(ids, ((0, 0), (0, width - ids.shape[1])), constant_values=-1)


def links_of(graph: SmallWorld, queries: np.ndarray, similarity: float, beam: int) -> list[np.ndarray]:
    """Numbers of the graph's vectors within the similarity of each query."""
    out = []
    loose = similarity - 1e-5
    for start in range(0, len(queries), BLOCK):
        block = queries[start:start + BLOCK]
        best, near = graph.search(block, min(beam, len(graph.vectors)))
        for query, ids, close in zip(block, best, near, strict=True):
            hits = ids[close >= loose]
            out.append(graph.within(query, hits, loose) if len(hits) else hits)
    return out


def audited_beam(graph: SmallWorld, similarity: float, recall: float) -> int:
    """The narrowest beam whose searches find enough of the links of a sample.

    The links of a large group outnumber all others, so vectors outside such groups are
    sampled once more, and must on average find as large a share of their own links.
    """
    vectors = graph.vectors
    every = lambda numbers: numbers[:: max(1, len(numbers) // AUDITED)]
    links = lambda numbers: [np.flatnonzero(vectors @ vectors[i] >= similarity - 1e-5) for i in numbers]
    sample = every(np.arange(len(vectors)))
    wanted = links(sample)
    large = [w for w in wanted if len(w) > len(vectors) / AUDITED]
    outside = every(np.setdiff1d(np.arange(len(vectors)), np.concatenate(large))) if large else sample
    alone = links(outside)
    beam = BEAM
    while beam < len(vectors):
        hits = lambda numbers, of: np.array([
            len(np.intersect1d(w, f)) for w, f in zip(of, links_of(graph, vectors[numbers], similarity, beam), strict=True)
        ])
        if hits(sample, wanted).sum() >= recall * sum(map(len, wanted)) and (
            not len(outside) or (hits(outside, alone) / [len(w) for w in alone]).mean() >= recall
        ):
            break
        beam *= 2
    return beam


def build_graphs(vectors: DataFrame, folder: str, shards: int, similarity: float, recall: float) -> DataFrame:
    """Write one graph per shard to ``folder`` and return their list (``dims``, ``graph``)."""
    def build(table: pa.Table) -> pa.Table:
        raw = np.array(table.column("vector").to_pylist(), dtype=np.float64)
        order = np.random.default_rng(5).permutation(len(raw))
        raw = raw[order]
        graph = SmallWorld(unit(raw).astype(np.float32))
        name = f"{uuid.uuid4().hex}.graph"
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        ids = table.column("id").take(pa.array(order)).to_pylist()
        copies = table.column("copies").take(pa.array(order)).to_numpy()
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            pickle.dump((graph, raw, ids, copies, audited_beam(graph, similarity, recall)), out, protocol=5)
        return pa.table({"dims": pa.array([raw.shape[1]], pa.int32()), "graph": [name]})

    placed = vectors.select("id", "vector", "copies", F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    return stored(placed.groupBy("dims", "shard").applyInArrow(build, "dims int, graph string"), "graphs")


def links_in(queries: list, raw: np.ndarray, shard: tuple, similarity: float) -> tuple[list[int], list[list[tuple]]]:
    """Per query, the number of its links into one shard, and pairs of ids that connect them.

    Of the smaller vectors linked to a query, those that are also linked to the smallest
    are paired with that one instead, once for all queries; so a dense group stays together
    without returning all its pairs.
    """
    graph, vectors, ids, copies, beam = shard
    norms = np.linalg.norm(vectors, axis=1)
    counts, pairs, paired = [], [], set()
    for query, vector, found in zip(queries, raw, links_of(graph, unit(raw).astype(np.float32), similarity, beam), strict=True):
        cosine = vectors[found] @ vector / (norms[found] * np.linalg.norm(vector))
        linked = sorted((ids[i], i) for i in found[cosine >= similarity].tolist() if ids[i] != query)
        counts.append(int(sum(copies[i] for _, i in linked)))
        below = [i for other, i in linked if other < query]
        pairs.append([])
        if below:
            least = below[0]
            beside = vectors[below] @ vectors[least] / (norms[below] * norms[least])
            for i, c in zip(below, beside.tolist(), strict=True):
                if i == least or c < similarity:
                    pairs[-1].append((query, ids[i]))
                elif (i, least) not in paired:
                    paired.add((i, least))
                    pairs[-1].append((ids[i], ids[least]))
    return counts, pairs


def search_graphs(vectors: DataFrame, graphs: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Look every vector up in every graph of its length: ``id``, ``n_links`` and linked ``pairs``."""
    names: dict[int, list[str]] = {}
    for row in graphs.collect():
        names.setdefault(row["dims"], []).append(row["graph"])
    id_type = vectors.schema["id"].dataType.simpleString()
    pairs_type = f"array<struct<src:{id_type},dst:{id_type}>>"

    def search(batches):
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for query, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                queries, raw = held.setdefault(len(vector), ([], []))
                queries.append(query)
                raw.append(vector)
        store, path = open_folder(folder)
        for dims, (queries, raw) in held.items():
            matrix = np.array(raw, dtype=np.float64)
            total, pairs = np.zeros(len(queries), dtype=np.int64), [[] for _ in queries]
            for name in names[dims]:
                with store.open_input_stream(f"{path}/{name}", compression=None) as file:
                    counts, more = links_in(queries, matrix, pickle.load(file), similarity)
                total += counts
                for known, new in zip(pairs, more, strict=True):
                    known += new
            found = pa.array(queries)
            pair = pa.struct([("src", found.type), ("dst", found.type)])
            listed = pa.array([[{"src": a, "dst": b} for a, b in p] for p in pairs], pa.list_(pair))
            yield pa.RecordBatch.from_arrays([found, pa.array(total), listed], ["id", "n_links", "pairs"])

    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism * 2, vectors.count() // QUERIES_PER_TASK)
    return map_arrow(vectors.select("id", "vector").repartition(tasks), search, f"id {id_type}, n_links long, pairs {pairs_type}")


def near_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = SIMILARITY,
                 shards: int = SHARDS, recall: float = RECALL) -> DataFrame:
    """Group vectors linked by a cosine of at least ``similarity``.

    Columns: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reached over links) and ``kept``, true for that vector. Vectors that are null or zero
    or hold null or non-finite components have no links, nor have rows without an id;
    vectors of different lengths are not compared. Equal vectors are searched once and
    counted as often as they occur.
    """
    folder = new_folder(embeddings.sparkSession, "vector-graphs")
    rows = pick(embeddings, id=id_col, vector=vector_col).withColumn("vector", F.col("vector").cast("array<double>"))
    usable = F.col("id").isNotNull() & F.coalesce(F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(rows.select("id", F.when(usable, F.col("vector")).alias("vector")).withColumn("digest", F.xxhash64("vector")), "vectors")
    distinct = stored(rows.where(F.col("vector").isNotNull()).groupBy("digest", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ), "distinct-vectors")
    shards = max(shards, math.ceil(distinct.count() / VECTORS_PER_SHARD))
    graphs = build_graphs(distinct, folder, shards, similarity, recall)
    found = stored(search_graphs(distinct, graphs, folder, similarity), "vector-links")
    groups = component_edges(found.select(F.inline("pairs")), lambda df: stored(df, "groups"))
    classes = distinct.select("digest", "vector", "id", "copies").join(found.select("id", "n_links"), "id").join(
        groups.withColumnRenamed("node", "id"), "id", "left"
    ).select("digest", F.col("vector").alias("_vector"), (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, (rows["digest"] == classes["digest"]) & (F.col("vector") == F.col("_vector")), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_vectors(read(spark, tables_dir, "embeddings"))

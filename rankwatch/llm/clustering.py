"""Cluster vectors around centroids, looking again only at vectors that may have moved.

A vector's gap is the distance to its second nearest centroid less that to the nearest. When
centroids drift, the gap shrinks by no more than the drift, so until the drift since the last
look has used up the gap the vector cannot change its cluster.

Each cluster keeps its vectors ordered by gap. Gaps are stored with the cluster's drift up to
then added, so they stay comparable and never have to be updated. The order is kept in sorted
runs, one stored table per round: a round takes the vectors whose stored gap the drift has
passed from the top of all runs, measures them against every centroid, and writes them as the
next run. Whatever the drift has passed in older runs counts as removed. So a round reads and
writes vectors only where assignments may change, and the result equals that of full scans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rankwatch.llm.common import finite, map_arrow, matrix, new_folder, pick, read, stored

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
# Added to every drift, as distances are rounded; far above their error, far below a difference that matters.
ROUNDING = 1e-6


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to integer centroids (columns)."""
    widest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if vectors.shape[1] * (2.0 * widest) ** 2 < 2**53:
        # All sums are integers that doubles hold exactly.
        a, b = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


@dataclass
class Centroids:
    """Centroids by cluster number, with the sums and sizes they come from and the drift so far."""

    at: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray
    drift: np.ndarray

    def moved(self) -> Centroids:
        """Centroids at the floored mean of their vectors; those of empty clusters stay.

        A cluster's drift grows by its own way plus the longest way of the others.
        """
        filled = self.sizes > 0
        at = np.where(filled[:, None], self.sums // np.maximum(self.sizes, 1)[:, None], self.at)
        way = np.sqrt(((at - self.at).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(way, c).max(initial=0) for c in range(len(way))])
        step = way + others
        return Centroids(at, self.sums, self.sizes, self.drift + np.where(step > 0, step + ROUNDING, 0))


def value_of(values: np.ndarray) -> Column:
    """The value that belongs to the cluster of each row."""
    return F.get(F.array(*(F.lit(float(v)) for v in values)), F.col("cluster"))


def assigned(vectors: DataFrame, centroids: Centroids) -> str:
    """Measure vectors (``id``, ``vector``, ``cluster``) against all centroids and write them as a new run, ordered by gap.

    ``before`` keeps the cluster that they came from. Returns the run's path.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def measure(batches):
        now = shared.value
        for batch in batches:
            far = squared_distances(matrix(batch.column("vector")).astype(np.int64), now.at)
            cluster = far.argmin(axis=1)
            ordered = np.sqrt(np.sort(far, axis=1)[:, :2].astype(np.float64))
            gap = ordered[:, 1] - ordered[:, 0] if far.shape[1] > 1 else np.full(len(far), np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), batch.column("cluster"), pa.array(cluster, pa.int32()), pa.array(gap + now.drift[cluster])],
                ["id", "vector", "before", "cluster", "gap"],
            )

    path = new_folder(vectors.sparkSession, "cluster-run")
    measured = map_arrow(vectors.select("id", "vector", "cluster"), measure, run_schema(vectors.schema["id"].dataType))
    measured.sortWithinPartitions("gap").write.parquet(path)
    return path


def run_schema(id_type: DataType) -> str:
    return f"id {id_type.simpleString()}, vector array<int>, before int, cluster int, gap double"


def count_moves(run: DataFrame, centroids: Centroids) -> None:
    """Bring sums and sizes up to date with the vectors that changed their cluster."""
    k, width = centroids.sums.shape

    def add(batches):
        sums, sizes = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector")).astype(np.int64)
            for column, sign in (("cluster", 1), ("before", -1)):
                clusters = batch.column(column).fill_null(-1).to_numpy()
                for c in np.unique(clusters[clusters >= 0]):
                    sums[c] += sign * vectors[clusters == c].sum(axis=0)
                    sizes[c] += sign * int((clusters == c).sum())
        totals = np.hstack([sizes[:, None], sums])
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])], ["cluster", "place", "n"])

    moves = run.where(~F.col("before").eqNullSafe(F.col("cluster"))).select("vector", "cluster", "before")
    totals = map_arrow(moves, add, "cluster long, place long, n long").groupBy("cluster", "place").agg(F.sum("n"))
    for cluster, place, n in totals.collect():
        if place:
            centroids.sums[cluster, place - 1] += n
        else:
            centroids.sizes[cluster] += n


def between(runs: DataFrame, passed: np.ndarray, reached: np.ndarray | None = None) -> DataFrame:
    """Vectors whose gap no earlier drift had passed, and if given, this drift has.

    The bounds over all clusters let the scan skip the rest of each sorted run.
    """
    runs = runs.where((F.col("gap") >= float(passed.min())) & (F.col("gap") >= value_of(passed)))
    return runs if reached is None else runs.where((F.col("gap") < float(reached.max())) & (F.col("gap") < value_of(reached)))


def cluster_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster vectors by ``rounds`` rounds of k-means in exact integer arithmetic.

    Components are multiplied by ``scale`` and rounded down; those beyond about a hundred
    thousand count as that. Vectors that are null, have another number of components, or hold
    null or non-finite ones are left out. The first centroids are the vectors whose ids have
    the smallest hashes; with fewer vectors than ``clusters`` each starts one. Ties go to the
    smaller cluster number. Rows that repeat an id count each, rows without an id start no cluster
    unless too few others do.

    Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and ``centroid_sha256``.
    """
    limit = math.isqrt(2**62 // components) // 2
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(limit)), F.lit(-limit)).cast("int")
    rows = pick(embeddings, id=id_col, vector=vector_col).where((F.size("vector") == components) & finite("vector"))
    rows = rows.select("id", F.transform("vector", whole).alias("vector"), F.lit(None).cast("int").alias("cluster"))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(chance.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    fields = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return rows.sparkSession.createDataFrame([], fields)

    start = np.array([r["vector"] for r in first], dtype=np.int64)
    centroids = Centroids(start, np.zeros_like(start), np.zeros(len(start), dtype=np.int64), np.zeros(len(start)))
    scan = rows.sparkSession.read.schema(run_schema(rows.schema["id"].dataType))
    runs = [assigned(rows, centroids)]
    count_moves(scan.parquet(runs[0]), centroids)
    for _ in range(rounds):
        passed, centroids = centroids.drift, centroids.moved()
        if (centroids.drift == passed).all():
            break
        runs.append(assigned(between(scan.parquet(*runs), passed, centroids.drift), centroids))
        count_moves(scan.parquet(runs[-1]), centroids)

    return with_inertia(between(scan.parquet(*runs), centroids.drift), centroids.at).withColumnRenamed("id", id_col)


def with_inertia(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Distances of assigned vectors to their centroids, and their sums."""
    def measure(batches):
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            apart = matrix(batch.column("vector")).astype(np.int64) - centroids[cluster]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array((apart * apart).sum(axis=1))], ["id", "cluster", "distance"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"
    found = stored(map_arrow(vectors.select("id", "vector", "cluster"), measure, schema), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = [(c, n, sum(inertia.values()), digest[c]) for c, n in inertia.items()]
    totals = found.sparkSession.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(read(spark, tables_dir, "embeddings"))

"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.session import ensure_worker_imports, shared_dir

# Rows and bytes that one Arrow batch may hold. Texts reach a hundred kilobytes
# and more, so the default of ten thousand rows could outgrow a Python worker.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def pick(df: DataFrame, *names: str, **renamed: str) -> DataFrame:
    """Select columns by their exact names; ``alias="column"`` also renames.

    Works by position, so an extra column that differs from a wanted one only in
    case does not make the reference ambiguous.
    """
    wanted = {name: name for name in names} | renamed
    by_position = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return by_position.select(*(F.col(f"_{df.columns.index(c)}").alias(a) for a, c in wanted.items()))


def map_arrow(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with batches small enough for long texts."""
    spark = df.sparkSession
    ensure_worker_imports(spark)
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return df.mapInArrow(fn, schema)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the cluster's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Later steps read the files instead of computing the plan again, also after an
    executor was lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a key list that may be broadcast: some tens of megabytes at most.
BROADCAST_ROWS = 1_000_000


def match_keys(df: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Join with a stored list of keys; a long list is shuffled instead of broadcast."""
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)


def finite(vector: str) -> Column:
    """Whether an array column is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length, one per row, in double precision."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)

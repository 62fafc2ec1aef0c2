"""Sinks for streaming jobs: a keyed upsert table and date-partition replacement.

Parquet has no MERGE, so ``KeyedTable`` keeps rows hash-bucketed by key in
``_bucket=N`` partitions. An upsert rewrites only the buckets its keys fall in:
the old rows of those buckets minus the updated keys, plus the updated rows.
The merged buckets are checkpointed before they overwrite their partitions, so
the write never reads the files it replaces. Replaying a micro-batch writes the
same rows again, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


class KeyedTable:
    """A Parquet table with a primary key, updated by upserts."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, keys: list[str], buckets: int = 64):
        self.spark = spark
        self.path = path
        self.schema_ddl = schema_ddl
        self.keys = list(keys)
        self.buckets = buckets
        self.columns = [c.split()[0] for c in schema_ddl.split(", ")]

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        try:
            df = self.spark.read.schema(f"{self.schema_ddl}, {BUCKET} INT").parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], self.schema_ddl)
        return df.select(*self.columns)

    def upsert(self, updates: DataFrame) -> None:
        """Insert new keys and replace the rows of existing ones."""
        self._merge(updates, replace=True)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows whose keys are absent; rows of existing keys stay as they are."""
        self._merge(rows, replace=False)

    def _without(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Rows whose key ``other`` lacks; a null in a key equals a null."""
        keys = other.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        return rows.join(keys, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], "left_anti")

    def _merge(self, updates: DataFrame, replace: bool) -> None:
        # Stored first: the merge reads the batch several times.
        updates = self._bucketed(updates.select(*self.columns)).checkpoint(eager=True)
        touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
        if not touched:
            return
        existing = self._bucketed(self.read()).where(F.col(BUCKET).isin(touched))
        if replace:
            merged = self._without(existing, updates).unionByName(updates)
        else:
            merged = existing.unionByName(self._without(updates, existing))
        merged = merged.checkpoint(eager=True)
        (
            merged.repartition(BUCKET).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET).parquet(self.path)
        )


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite the ``column`` partitions present in ``df``, leaving the others.

    Each has few files, and a large one is still divided among several tasks.
    """
    (
        df.hint("rebalance", column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).parquet(path)
    )


def run_available(query_builder, checkpoint: str, name: str | None = None):
    """Start a stream over everything available now, wait for it, and return it."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

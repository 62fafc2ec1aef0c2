"""A global order over a whole table, with running totals, without a single task that sees all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(rows: DataFrame, keys: Sequence[Column], totals: dict[str, Column], store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add the running sum of each of ``totals`` over all rows in the order of ``keys``.

    Rows are sorted by range partitions. Each partition is summed up on its own, and the sums
    of the partitions before it, one row per partition, are added. ``store`` keeps the sorted
    rows; by default a checkpoint.
    """
    store = store or (lambda df: df.checkpoint(eager=True))
    placed = store(rows.withColumns(totals).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of the number are the partition.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    sums = placed.groupBy("_part").agg(*(F.sum(name).alias(name) for name in totals)).collect()
    before, running = [], [0] * len(totals)
    for part in sorted(sums):
        before.append((part["_part"], *running))
        running = [total + part[name] for total, name in zip(running, totals, strict=True)]
    starts = rows.sparkSession.createDataFrame(before, ", ".join(["_part BIGINT", *(f"_{name} BIGINT" for name in totals)]))
    so_far = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({name: F.sum(name).over(so_far) for name in totals}).join(F.broadcast(starts), "_part")
    return summed.withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop("_part", "_at", *(f"_{name}" for name in totals))

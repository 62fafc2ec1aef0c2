"""Connected components of an edge list, by alternating stars.

Each round hangs the neighbours of every node onto the smallest of them, first the
larger neighbours, then the smaller ones. Long chains collapse in a number of rounds
that grows with the logarithm of their length. Rounds go on until the edges stay the
same. A node with very many neighbours is aggregated before the shuffle and then joined,
so that no task has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (``a`` > ``b``): every node passes on its smallest neighbour."""
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    sides = down.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))) if larger else down
    least = sides.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = sides.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def component_edges(edges: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Nodes that are not the smallest of their component: ``node`` and ``component``.

    ``edges`` has ``src`` and ``dst`` in either direction. ``store`` keeps the result of a
    round and returns it to be read again; by default a checkpoint.
    """
    store = store or (lambda df: df.checkpoint(eager=True))
    current = store(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    ).distinct())
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = print_of(current)
    while before[0]:
        current = store(_star(_star(current, larger=True), larger=False))
        after = print_of(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))

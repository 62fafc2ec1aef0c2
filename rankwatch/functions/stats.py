"""Aggregate statistics as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def pearson(x, y) -> Column:
    """Pearson correlation, null for fewer than two rows or a constant side.

    Spark's ``corr`` raises on a zero variance under ANSI division, so the ratio is
    built from the population covariance and standard deviations with a safe divide.
    """
    x, y = F.col(x) if isinstance(x, str) else x, F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def average_rank(value, partition) -> Column:
    """1-based position of ``value`` in ascending order within ``partition``,
    tied values sharing the mean of their positions.

    ``rank()`` gives a tie's first position and a count over a RANGE frame up to
    the current value gives its last; both use the same ordering, so one sort
    serves them.
    """
    value = F.col(value) if isinstance(value, str) else value
    order = Window.partitionBy(*partition).orderBy(value)
    first = F.rank().over(order)
    last = F.count(F.lit(1)).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (first + last).cast("double") / 2.0

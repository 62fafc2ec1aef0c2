"""Incremental daily load: reload every date that receives new landed input.

Landed pages and lookups are read as file streams. Each micro-batch only names
the snapshot dates it touched; the batch function reloads those dates in full
from the landed tables through the ordinary daily load (archive, new channels,
fact dates replaced). A date is the unit of load, so:

* pages or lookups of a date spread over several micro-batches, late dates and
  pages landed twice all end in the same fact rows as one batch load;
* replaying a micro-batch after a failure reloads the same dates again, which
  changes nothing;
* the file-source checkpoint records what was read, so a restart resumes
  without loss or doubling.

Row numbering needs whole snapshots, which is why the numbering runs inside the
batch function and not on the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators.model import Warehouse
from rankwatch.plans.loads import daily_load
from rankwatch.sources.landing import Landing
from rankwatch.streaming.sinks import run_available


def landed_date_stream(spark: SparkSession, pages: Landing, lookups: Landing,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshot dates of newly landed pages and lookups, as one stream."""
    return (
        pages.stream(spark, max_files_per_trigger).select("date_extract")
        .unionByName(lookups.stream(spark, max_files_per_trigger).select("date_extract"))
    )


def reload_dates(spark: SparkSession, warehouse: Warehouse, pages_in: Landing, lookups_in: Landing, dates: list):
    """Run the daily load for ``dates`` over everything landed for them so far."""
    pages = pages_in.batch(spark).where(F.col("date_extract").isin(dates))
    details = lookups_in.batch(spark).where(F.col("date_extract").isin(dates))
    if pages.isEmpty():
        return None
    return daily_load(warehouse, pages, details)


def incremental_daily_load(spark: SparkSession, warehouse: Warehouse, pages: Landing, lookups: Landing,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> list:
    """Process all newly landed files; returns the dates reloaded in this run."""
    reloaded: list = []

    def load(batch: DataFrame, batch_id: int) -> None:
        dates = sorted(r[0] for r in batch.distinct().collect())
        result = reload_dates(spark, warehouse, pages, lookups, dates) if dates else None
        if result is not None:
            reloaded.extend(result.dates)

    stream = landed_date_stream(spark, pages, lookups, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(load), checkpoint)
    return sorted(set(reloaded))

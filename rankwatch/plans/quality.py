"""Warehouse and archive checks as jobs over a tables folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rankwatch.operators import quality as q
from rankwatch.operators.model import Warehouse, with_fingerprint
from rankwatch.session import run_dir
from rankwatch.sources.tables import Tables


def write_quarantine(raw_hits: DataFrame, path: str) -> DataFrame:
    """Write bad raw values to ``<path>/date_extract=.../`` and return them."""
    bad = q.bad_values(raw_hits)
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_extract").parquet(path)
    spark = raw_hits.sparkSession
    return spark.read.schema(
        "query STRING, region STRING, pos INT, column_name STRING, value STRING, date_extract DATE"
    ).parquet(path).select("query", "region", "date_extract", "pos", "column_name", "value")


def audit_warehouse_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.audit_warehouse(t.videos, t.channels)


def orphan_fact_channels_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.orphan_fact_channels(t.videos, t.channels)


def unused_channels_job(spark, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return q.unused_channels(t.channels, t.videos)


def doubled_fact_snapshots_job(spark, tables_dir: str) -> DataFrame:
    return q.doubled_fact_snapshots(Tables(spark, tables_dir).videos)


def repair_doubled_loads_job(spark, tables_dir: str) -> DataFrame:
    """Write the repaired fact table beside a fresh warehouse and read it back."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, run_dir(spark, "repair")).seed(t.channels, t.videos)
    return repair_fact_table(wh)


def repair_fact_table(warehouse) -> DataFrame:
    """Rewrite the warehouse fact table with exact duplicates removed.

    The repaired rows are written in full to a new folder first; only then is the
    old folder moved aside (kept, not deleted) and the new one moved into place.
    """
    spark = warehouse.spark
    run = uuid.uuid4().hex[:12]
    staging = f"{warehouse.videos_path}.repaired-{run}"
    (
        with_fingerprint(q.repair_doubled(warehouse.videos())).repartition("date_extract", "query", "region")
        .write.mode("overwrite").partitionBy("date_extract").parquet(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    old = jvm.org.apache.hadoop.fs.Path(warehouse.videos_path)
    fs = old.getFileSystem(conf)
    replaced = jvm.org.apache.hadoop.fs.Path(f"{warehouse.videos_path}.replaced-{run}")
    if not fs.rename(old, replaced):
        raise RuntimeError("could not move the fact table aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), old):
        fs.rename(replaced, old)
        raise RuntimeError("could not move the repaired fact table into place; the old one is kept")
    return warehouse.videos()


def snapshot_profile_job(spark, tables_dir: str) -> DataFrame:
    return q.snapshot_profile(Tables(spark, tables_dir).raw_hits)


def snapshot_preview_job(spark, tables_dir: str) -> DataFrame:
    return q.snapshot_preview(Tables(spark, tables_dir).raw_hits)


def quarantine_bad_values_job(spark, tables_dir: str) -> DataFrame:
    return write_quarantine(Tables(spark, tables_dir).raw_hits, run_dir(spark, "quarantine"))

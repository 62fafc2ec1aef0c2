"""Warehouse tables registered in Spark's catalog, for users who query them by name in SQL.

``reset_tables`` starts such a warehouse afresh. It runs only when called: no load triggers
it. The tables are external, so dropping one removes its name from the catalog but not its
files; the new, empty table gets a folder of its own, and the old rows can be recovered from
the old one until somebody deletes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankwatch.operators.staging import REQUIRED, declared
from rankwatch.schemas import CHANNELS_DDL, STAGING_DDL, VIDEOS_DDL
from rankwatch.session import shared_dir

# Columns and required columns of each table. A fact row may lack a rank, a staged one may not.
TABLES = {
    "staging": (STAGING_DDL.replace("pos INT, ", ""), REQUIRED),
    "channels": (CHANNELS_DDL, {"channel_id"}),
    "videos": (VIDEOS_DDL, REQUIRED - {"rank"}),
}


def create_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Create one empty warehouse table in a new folder under the shared folder."""
    ddl, required = TABLES[name]
    parts = " PARTITIONED BY (date_extract)" if name == "videos" else ""
    folder = f"{shared_dir(spark)}/{namespace}/{name}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {namespace}.{name} ({declared(ddl, required)}) USING parquet{parts} LOCATION '{folder}'")


def fill_table(rows: DataFrame, namespace: str, name: str) -> None:
    """Append rows to a warehouse table, matching columns by name."""
    columns = rows.sparkSession.table(f"{namespace}.{name}").columns
    written = rows.select(*columns)
    if name == "videos":
        written = written.hint("rebalance", "date_extract")
    written.write.insertInto(f"{namespace}.{name}")


def reset_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Drop and recreate the staging, channel and fact tables, empty; the namespace is created if absent.

    One row per column of each new table: ``table_name``, ``column_name``, ``data_type``,
    ``rows_before`` (0 if there was no table) and ``rows_after``.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    report = []
    for name in TABLES:
        table = f"{namespace}.{name}"
        before = spark.table(table).count() if spark.catalog.tableExists(table) else 0
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        create_table(spark, namespace, name)
        new = spark.table(table)
        after = new.count()
        report += [(name, field.name, field.dataType.simpleString(), before, after) for field in new.schema]
    return spark.createDataFrame(report, "table_name STRING, column_name STRING, data_type STRING, rows_before BIGINT, rows_after BIGINT")

"""Staging tables: the private working tables of one load.

Every load creates its own tables under names that no other load uses, with their columns
declared, and drops them when it ends, whether it succeeded or failed. So a failed load
neither blocks the next one nor leaves rows that the next one could pick up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankwatch.schemas import RAW_DDL, STAGING_DDL
from rankwatch.session import shared_dir

NAMESPACE = "rankwatch_staging"
REQUIRED = {"date_extract", "video_id", "channel_id", "rank"}


def declared(ddl: str, required: set[str]) -> str:
    """A column list for ``CREATE TABLE`` with the required columns marked."""
    return ", ".join(f"{column} NOT NULL" if column.split()[0] in required else column for column in ddl.split(", "))


class Staging:
    """The staging tables of one load; use it in a ``with`` statement."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.prefix = f"load_{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []

    def __enter__(self) -> Staging:
        # The tables' files lie in the shared folder and go with the tables.
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE} LOCATION '{shared_dir(self.spark)}/{NAMESPACE}'")
        return self

    def __exit__(self, *failure) -> None:
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def keep(self, name: str, rows: DataFrame, ddl: str, required: set[str] = frozenset()) -> DataFrame:
        """Write rows to a new table with the declared columns and read them back from it."""
        table = f"{NAMESPACE}.{self.prefix}_{name}"
        self.tables.append(table)
        self.spark.sql(f"CREATE TABLE {table} ({declared(ddl, required)}) USING parquet OPTIONS (compression 'zstd')")
        rows.select(*(column.split()[0] for column in ddl.split(", "))).write.insertInto(table)
        return self.spark.table(table)

    def raw_hits(self, hits: DataFrame) -> DataFrame:
        """Uncleaned hits of the load."""
        return self.keep("hits", hits, RAW_DDL)

    def ranked(self, staged: DataFrame) -> DataFrame:
        """Cleaned and ranked rows of the load."""
        return self.keep("ranked", staged, STAGING_DDL, REQUIRED)


def tables_left(spark: SparkSession) -> int:
    """How many staging tables exist now, of any load."""
    if not spark.catalog.databaseExists(NAMESPACE):
        return 0
    return spark.sql(f"SHOW TABLES IN {NAMESPACE}").where("NOT isTemporary").count()

"""Landing areas: folders where crawlers drop Parquet files of pages or lookups.

The same files are read as a stream (each new file once, tracked by the
stream's checkpoint) and as a batch (everything landed so far, filtered by date
so that a date-partitioned landing area is pruned).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankwatch.schemas import SEARCH_PAGE_DDL, VIDEO_DETAIL_DDL
from rankwatch.sources.tables import DECLARED, table_path


@dataclass(frozen=True)
class Landing:
    folder: str
    pattern: str = "*.parquet"
    ddl: str = SEARCH_PAGE_DDL

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(self.ddl).option("pathGlobFilter", self.pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)

    def batch(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.ddl).option("pathGlobFilter", self.pattern).parquet(self.folder)


def pages_landing(folder: str, pattern: str = "*.parquet") -> Landing:
    return Landing(folder, pattern, SEARCH_PAGE_DDL)


def lookups_landing(folder: str, pattern: str = "*.parquet") -> Landing:
    return Landing(folder, pattern, VIDEO_DETAIL_DDL)


def table_landing(root: str, name: str) -> Landing:
    """The table ``<root>/<name>.parquet`` as a landing area, be it one file or a folder of files.

    A stream takes a single file only if its path is a pattern, so the last letter is one.
    """
    path = table_path(root, name)
    return Landing(f"{path[:-1]}[{path[-1]}]", "*", DECLARED[name])

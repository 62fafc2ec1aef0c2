"""Access to the warehouse and landing tables stored as Parquet under one folder.

Every table is read with its declared schema, so a drifting file fails loudly
instead of silently changing a type, and Parquet column pruning and filter
pushdown apply to every job that reads through here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rankwatch import schemas

DECLARED = {
    "search_pages": schemas.SEARCH_PAGE_DDL,
    "video_details": schemas.VIDEO_DETAIL_DDL,
    "raw_hits": schemas.RAW_DDL,
    "videos": schemas.VIDEOS_DDL,
    "channels": schemas.CHANNELS_DDL,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """The five tables of one warehouse folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def search_pages(self) -> DataFrame:
        return self.read("search_pages")

    @cached_property
    def video_details(self) -> DataFrame:
        return self.read("video_details")

    @cached_property
    def raw_hits(self) -> DataFrame:
        return self.read("raw_hits")

    @cached_property
    def videos(self) -> DataFrame:
        return self.read("videos")

    @cached_property
    def channels(self) -> DataFrame:
        return self.read("channels")

"""The raw-hit archive: one headed CSV folder per snapshot date.

Free text survives the round trip exactly: quotes are doubled, multi-line values
are quoted and read back with ``multiLine``, white space is never trimmed, an
empty string is written as ``""`` and a null as ``\\N``. A genuine value made of
backslashes followed by ``N`` gets one extra backslash on write, removed on read,
so it can never be mistaken for a null.

Rewriting a date replaces only that date's folder (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.schemas import RAW_COLS, RAW_DDL
from rankwatch.session import AS_READ, TIDY, ensure_worker_imports, settings

NULL_TOKEN = "\\N"
_TEXT_COLS = [c for c in RAW_COLS if c not in ("date_extract", "pos")]

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _protect(c: str):
    return F.regexp_replace(F.col(c), r"^(\\+N)$", r"\\$1")


def _unprotect(c: str):
    return F.regexp_replace(F.col(c), r"^\\(\\+N)$", "$1")


def write_archive(raw_hits: DataFrame, path: str, compression: str = "none") -> None:
    """Write raw hits as ``<path>/date_extract=YYYY-MM-DD/*.csv``, replacing the dates written.

    Each snapshot lands in one file in ``pos`` order, so a reader without the
    ``pos`` column still sees the search order. Tasks take ranges of dates and searches,
    as many as the size of the rows needs, so a large date is written by several of them.
    With a ``compression`` such as gzip, files end in ``.csv.gz``; reading needs no setting.
    """
    by_search = raw_hits.select(*RAW_COLS).repartitionByRange("date_extract", "query", "region")
    with settings(raw_hits.sparkSession, TIDY):
        _write(by_search.sortWithinPartitions("date_extract", "query", "region", "pos"), path, compression)


def rewrite_archive(archived: DataFrame, path: str, compression: str = "none") -> None:
    """Put changed copies of archived rows in the place of their dates.

    ``archived`` holds all rows of its dates, read from this archive and not exchanged since.
    A file is read whole by one task, so snapshots stay in one file each and in ``pos`` order.
    """
    with settings(archived.sparkSession, AS_READ):
        _write(archived, path, compression)


def _write(rows: DataFrame, path: str, compression: str) -> None:
    (
        rows.select(*RAW_COLS).withColumns({c: _protect(c) for c in _TEXT_COLS})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS, compression=compression)
        .partitionBy("date_extract")
        .csv(path)
    )


def empty_dates(spark: SparkSession, path: str, dates: list) -> None:
    """Leave no rows in the archive of these dates."""
    empty = spark.createDataFrame([], RAW_DDL).drop("date_extract")
    for day in dates:
        empty.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(f"{path}/date_extract={day.isoformat()}")


def read_archive(spark: SparkSession, path: str, dates=None) -> DataFrame:
    """Read the archive back with its declared schema; ``dates`` prunes date folders."""
    df = spark.read.schema(RAW_DDL).options(**_READ_OPTIONS).csv(path)
    if dates is not None:
        df = df.where(F.col("date_extract").isin(list(dates)))
    return df.withColumns({c: _unprotect(c) for c in _TEXT_COLS}).select(*RAW_COLS)


def archive_name(date_col="date_extract", prefix: str = "search_extract"):
    """The archive's file name for a date, ``<prefix>_YYYY-MM-DD.csv``."""
    return F.format_string(f"{prefix}_%s.csv", F.date_format(F.col(date_col), "yyyy-MM-dd"))


def date_of_archive_name(name_col):
    """The date a ten-column archive file name carries."""
    return F.to_date(F.regexp_extract(name_col, r"(\d{4}-\d{2}-\d{2})\.csv$", 1))


TEN_COLUMN_DDL = (
    "date_extract DATE, video_id STRING, title STRING, description STRING, view_count STRING, "
    "like_count STRING, comment_count STRING, time_published STRING, channel_id STRING, "
    "channel_title STRING"
)


def write_ten_column_files(raw_hits: DataFrame, path: str, compression: str = "none") -> None:
    """Write raw hits in the original ten-column layout: one headed file per
    snapshot, rows in search order, without position. The day and the search
    name the folders (``day=.../query=.../region=...``), so that a day can be read without
    looking at any other. A new archive is put in place by whole days, not file by file.
    """
    ten = [c.split()[0] for c in TEN_COLUMN_DDL.split(", ")]
    # Rows already in the order of the folders are written as they come. That takes folder
    # columns that cannot be null; otherwise Spark sorts once more, by folder alone.
    named = {c: F.coalesce(c, F.lit("")) for c in ("query", "region")}
    writer = (
        raw_hits.withColumns(named).withColumn("day", F.col("date_extract"))
        .repartitionByRange("day", "query", "region").sortWithinPartitions("day", "query", "region", "pos")
        .select(*ten, "day", "query", "region")
        .write.options(header="true", quote='"', escape='"', lineSep="\n", compression=compression,
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .partitionBy("day", "query", "region")
    )
    try:
        writer.mode("errorifexists").csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(path)


def read_ten_column_files(spark: SparkSession, path: str, query: str | None = None,
                          region: str | None = None, dates=None, searches=None) -> DataFrame:
    """Read archives in the original ten-column layout, which carries no position.

    Each file is read whole and in order by one task (``multiLine`` never splits a file), so
    counting its rows as they come restores the search order. Empty text and null cannot be told
    apart in that layout; both read as null. The search comes from the caller or,
    for files written by ``write_ten_column_files``, from the folder names; then ``dates``
    and ``searches`` (pairs of query and region) choose the folders that are read.
    """
    named = query is None
    schema = TEN_COLUMN_DDL + (", query STRING, region STRING, day DATE" if named else "")
    reader = spark.read.schema(schema).options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST")
    if named and dates:
        try:
            df = reader.option("basePath", path).csv([f"{path}/day={day.isoformat()}" for day in dates])
        except AnalysisException as error:
            # Not all of these days have a folder, or the folders are nested in another order.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = reader.csv(path)
    else:
        df = reader.csv(path)
    if named and dates is not None:
        df = df.where(F.col("day").isin(list(dates)))
    if named and searches is not None:
        df = df.where(reduce(Column.__or__, ((F.col("query") == q) & (F.col("region") == r) for q, r in searches), F.lit(False)))
    ensure_worker_imports(spark)
    search = [F.col("query"), F.col("region")] if named else [F.lit(query).alias("query"), F.lit(region).alias("region")]
    rows = df.select(*search, *[c.split()[0] for c in TEN_COLUMN_DDL.split(", ")], F.col("_metadata.file_path").alias("pos"))
    return rows.mapInArrow(_count_per_file, ", ".join(f"{c} {_TYPES[c]}" for c in rows.columns)).select(*RAW_COLS)


_TYPES = dict(column.split() for column in RAW_DDL.split(", "))


def _count_per_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the file in the last column by the row's number within that file."""
    current, counted = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column(batch.num_columns - 1))
        numbers, start = [], 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if file != current:
                current, counted = file, 0
            numbers.append(np.arange(counted + 1, counted + 1 + end - start, dtype=np.int32))
            counted, start = counted + end - start, end
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(numbers))], names=batch.schema.names)

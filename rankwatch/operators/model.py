"""The warehouse: channel dimension, video fact table and raw archive in one folder.

Layout under the warehouse root:

  channels/                          Parquet, one row per channel, insert-only
  videos/date_extract=YYYY-MM-DD/    Parquet fact rows, partitioned by date
  archive/date_extract=YYYY-MM-DD/   headed CSV of the uncleaned hits, gzipped
  missing_lookups/date_extract=...   Parquet, loaded hits whose lookups were missing

The unit of load is a whole date: dynamic partition overwrite replaces exactly
the dates written, and a date whose reload has no rows is emptied explicitly.
Loads validate before any write; a crash after the channel insert leaves only
unused channels, which a rerun ignores because it inserts only absent ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators.quality import (
    channel_key_repeats,
    missing_channel,
    null_counts,
    raise_on_violations,
)
from rankwatch.operators.facts import FINGERPRINT_COLS, row_fingerprint
from rankwatch.schemas import CHANNEL_COLS, CHANNELS_DDL, FACT_COLS, RAW_DDL, VIDEOS_DDL
from rankwatch.session import AS_READ, TIDY, settings
from rankwatch.sources import archive


def first_titles(staged: DataFrame) -> DataFrame:
    """One row per channel in staged rows, titled by its first row in load order
    (date_extract, query, region, rank). A partial aggregate, so a dominant
    channel is combined map-side instead of landing whole in one task."""
    order = F.struct("date_extract", "query", "region", "rank")
    return staged.groupBy("channel_id").agg(F.min_by("channel_title", order).alias("channel_title"))


def new_channels(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels of staged rows that the dimension lacks; known ones are never retitled.

    Titles are reduced to one row per channel before the anti join, so the join
    never sees a large channel's rows one by one.
    """
    return first_titles(staged).join(channels.select("channel_id"), "channel_id", "left_anti").select(*CHANNEL_COLS)


# Stored beside the fact columns: a fingerprint of the whole row, so reports that
# need exact whole-row de-duplication never read the long text columns.
STORED_DDL = f"{VIDEOS_DDL}, {FINGERPRINT_COLS[0]} BIGINT, {FINGERPRINT_COLS[1]} INT"


def with_fingerprint(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_COLS, *row_fingerprint(FACT_COLS))


def by_date(rows: DataFrame) -> DataFrame:
    """Rows gathered by date for writing: few files per date, and a large date is
    still divided among several tasks."""
    return rows.hint("rebalance", "date_extract")


class Warehouse:
    """Paths and the write operations of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.channels_path = f"{self.root}/channels"
        self.videos_path = f"{self.root}/videos"
        self.archive_path = f"{self.root}/archive"
        self.missing_path = f"{self.root}/missing_lookups"

    # Reads.

    def channels(self) -> DataFrame:
        return self.spark.read.schema(CHANNELS_DDL).parquet(self.channels_path)

    def videos(self) -> DataFrame:
        return self.spark.read.schema(VIDEOS_DDL).parquet(self.videos_path).select(*FACT_COLS)

    def archived_hits(self) -> DataFrame:
        """Raw hits of the warehouse's own archive; none if nothing was archived yet."""
        try:
            return archive.read_archive(self.spark, self.archive_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RAW_DDL)

    def loaded_dates(self) -> set:
        """Dates that have fact rows."""
        return {r[0] for r in self.videos().select("date_extract").distinct().collect()}

    def fact_view(self) -> DataFrame:
        """Fact rows with their stored whole-row fingerprint, for reports."""
        return self.spark.read.schema(STORED_DDL).parquet(self.videos_path).select(*FACT_COLS, *FINGERPRINT_COLS)

    # Creation.

    def create(self) -> Warehouse:
        """Create empty channel and fact tables where the folder has none yet;
        existing tables are left as they are."""
        empty_channels = self.spark.createDataFrame([], CHANNELS_DDL)
        empty_videos = self.spark.createDataFrame([], STORED_DDL)
        empty_channels.write.mode("ignore").parquet(self.channels_path)
        empty_videos.write.mode("ignore").partitionBy("date_extract").parquet(self.videos_path)
        return self

    def seed(self, channels: DataFrame, videos: DataFrame | None = None) -> Warehouse:
        """Start a new warehouse from already-loaded channels and, if given, facts.

        Fails if the folder already holds tables, so nothing is ever replaced.
        """
        channels.select(*CHANNEL_COLS).write.mode("errorifexists").parquet(self.channels_path)
        if videos is None:
            videos = self.spark.createDataFrame([], VIDEOS_DDL)
        with settings(self.spark, TIDY):
            (
                by_date(with_fingerprint(videos))
                .write.mode("errorifexists").option("compression", "zstd").partitionBy("date_extract").parquet(self.videos_path)
            )
        return self

    # Validation.

    def validate(self, facts: DataFrame, new: DataFrame) -> None:
        """Required fields, unique channel ids and channel references, before any write."""
        dimension = self.channels().unionByName(new)
        checks = (
            null_counts(facts)
            .unionByName(channel_key_repeats(dimension))
            .unionByName(missing_channel(facts, dimension))
        )
        raise_on_violations(checks)

    # Writes.

    def append_channels(self, new: DataFrame) -> None:
        new.select(*CHANNEL_COLS).write.mode("append").parquet(self.channels_path)

    def insert_new_channels(self, staged: DataFrame) -> DataFrame:
        """Append the channels of staged rows that the dimension lacks; returns them.

        Fails, writing nothing, if a channel id would then appear twice.
        """
        new = new_channels(staged, self.channels()).checkpoint(eager=True)
        raise_on_violations(channel_key_repeats(self.channels().unionByName(new)))
        self.append_channels(new)
        return new

    def replace_dates(self, facts: DataFrame, dates: list, gathered: bool = False) -> None:
        """Replace every date in ``dates`` with the rows of ``facts`` for it.

        Facts that are ``gathered`` by date already, few dates to a task, are written as they lie.
        Dates with rows are rewritten by dynamic partition overwrite; a date with
        no rows left is emptied by overwriting its partition with no rows.
        """
        self._replace(with_fingerprint(facts), dates, self.videos_path, gathered)

    def report_missing_lookups(self, missing: DataFrame, dates: list) -> DataFrame:
        """Replace the report of hits without lookups for ``dates``; returns it."""
        missing = missing.checkpoint(eager=True)
        self._replace(missing, dates, self.missing_path)
        return missing

    def rewrite_facts(self, facts: DataFrame) -> None:
        """Put changed copies of stored rows in the place of their dates.

        ``facts`` holds all rows of its dates, read from the fact table and not exchanged since.
        """
        with settings(self.spark, AS_READ):
            self._overwrite(with_fingerprint(facts), self.videos_path)

    def _overwrite(self, rows: DataFrame, path: str) -> None:
        """Replace the dates that the rows have; the old files go when all new ones are complete."""
        (
            rows.write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression="zstd")
            .partitionBy("date_extract").parquet(path)
        )

    def _replace(self, rows: DataFrame, dates: list, path: str, gathered: bool = False) -> None:
        self._overwrite(rows if gathered else by_date(rows), path)
        kept = {r[0] for r in rows.select("date_extract").distinct().collect()}
        empty = self.spark.createDataFrame([], rows.schema).drop("date_extract")
        for day in sorted(set(dates) - kept):
            empty.write.mode("overwrite").parquet(f"{path}/date_extract={day.isoformat()}")

    def archive(self, raw_hits: DataFrame, dates: list = ()) -> None:
        """Replace the archive of every date in ``raw_hits``, and empty that of other ``dates``."""
        archive.write_archive(raw_hits, self.archive_path, "gzip")
        if dates:
            kept = {r[0] for r in raw_hits.select("date_extract").distinct().collect()}
            archive.empty_dates(self.spark, self.archive_path, sorted(set(dates) - kept))

    def rewrite_archive(self, hits: DataFrame) -> None:
        """Put changed copies of archived rows in the place of their dates, as ``rewrite_facts`` does."""
        archive.rewrite_archive(hits, self.archive_path, "gzip")

    # The business load shared by the daily load, the replay and the stream.

    def append_facts(self, facts: DataFrame) -> None:
        """Add fact rows without touching what a date already holds."""
        (
            with_fingerprint(facts)
            .write.mode("append").option("compression", "zstd").partitionBy("date_extract").parquet(self.videos_path)
        )

    def load_staged(self, staged: DataFrame, dates: list, raw_hits: DataFrame | None = None,
                    mode: str = "replace", archived_dates: list | None = None) -> DataFrame:
        """Validate, then archive ``raw_hits`` (if given), insert new channels and
        write the staged rows to the fact table.

        The archive is replaced for ``archived_dates``, by default all ``dates``.

        ``mode="replace"`` (the default) replaces ``dates``, so loading a day twice
        changes nothing; ``mode="append"`` adds the rows, so a second load of the
        same day doubles it. ``staged`` must be materialised by the caller (it is
        read several times), in the order of dates. Returns the fact rows now stored for those dates.
        """
        if mode not in ("replace", "append"):
            raise ValueError("mode must be 'replace' or 'append'")
        new = new_channels(staged, self.channels()).checkpoint(eager=True)
        facts = staged.select(*FACT_COLS)
        self.validate(facts, new)
        if raw_hits is not None:
            replaced = dates if archived_dates is None else archived_dates
            self.archive(raw_hits, replaced if mode == "replace" else ())
        self.append_channels(new)
        if mode == "append":
            self.append_facts(facts)
        else:
            self.replace_dates(facts, dates, gathered=True)
        return self.videos().where(F.col("date_extract").isin(dates))


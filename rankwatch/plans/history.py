"""The day-over-day report kept up to date without reading all history again.

Beside the report, one row per search and video holds its latest appearance. A new day needs
only its own fact rows and that table. A day that comes late lies before appearances that are
already reported, so the report is built again from that day on.

  report/date_extract=YYYY-MM-DD/   rows of ``rank_day_over_day``, by date
  latest/                           the latest appearance of each video in each search
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.operators.facts import snapshot_videos
from rankwatch.plans.trends import rank_day_over_day
from rankwatch.schemas import FACT_COLS, SEARCH
from rankwatch.session import run_dir
from rankwatch.sources.tables import Tables
from rankwatch.streaming.sinks import KeyedTable, replace_partitions

S = list(SEARCH)
REPORT_DDL = (
    "query STRING, region STRING, video_id STRING, rank INT, prev_rank INT, rank_gain INT, "
    "view_gain BIGINT, gap_days INT, date_extract DATE"
)
LATEST_DDL = "query STRING, region STRING, video_id STRING, date_extract DATE, rank INT, view_count BIGINT"


class RankHistory:
    """The stored report and the latest appearances, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.report_path = f"{root.rstrip('/')}/report"
        self.latest = KeyedTable(spark, f"{root.rstrip('/')}/latest", LATEST_DDL, [*S, "video_id"])

    def report(self) -> DataFrame:
        """All rows reported so far."""
        try:
            return self.spark.read.schema(REPORT_DDL).parquet(self.report_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], REPORT_DDL)

    def update(self, videos: DataFrame, dates: Iterable[date]) -> None:
        """Report the fact rows of ``dates``, all of which ``videos`` holds, with everything before them."""
        dates = sorted(set(dates))
        if not dates:
            return
        reported = self.report().agg(F.max("date_extract")).first()[0]
        if reported and dates[0] <= reported:
            rows = rank_day_over_day(videos).where(F.col("date_extract") >= dates[0])
            seen = videos
        else:
            seen = videos.where(F.col("date_extract").isin(dates))
            rows = self.after_latest(seen)
        replace_partitions(rows.select(*self.report().columns), self.report_path, "date_extract")
        self.latest.upsert(latest_appearances(seen))

    def after_latest(self, new: DataFrame) -> DataFrame:
        """Day-over-day rows of new days, whose first appearances follow the latest ones stored."""
        before = self.latest.read().join(new.select(*S, "video_id").distinct(), [*S, "video_id"], "left_semi")
        missing = {c: F.lit(None).cast(new.schema[c].dataType) for c in FACT_COLS if c not in before.columns}
        both = new.select(*FACT_COLS).unionByName(before.withColumns(missing).select(*FACT_COLS))
        return rank_day_over_day(both).join(new.select("date_extract").distinct(), "date_extract", "left_semi")


def latest_appearances(videos: DataFrame) -> DataFrame:
    """The latest day of each video in each search, with its rank and views there."""
    days = snapshot_videos(videos, ["view_count"])
    last = F.max(F.struct("date_extract", "rank", "view_count")).alias("last")
    return days.groupBy(*S, "video_id").agg(last).select(*S, "video_id", "last.*")


def rank_history_update_job(spark, tables_dir: str) -> DataFrame:
    """The report after all days but the latest were loaded at once, and then the latest alone."""
    videos = Tables(spark, tables_dir).videos
    history = RankHistory(spark, run_dir(spark, "rank-history"))
    dates = sorted(r[0] for r in videos.select("date_extract").distinct().collect())
    history.update(videos, dates[:-1])
    history.update(videos, dates[-1:])
    return history.report()

"""How much loads and archives sort, shuffle and write."""

import datetime as dt
import glob
import gzip

from pyspark.sql import functions as F

from rankwatch.operators.clean import clean_rank
from rankwatch.operators.model import Warehouse
from rankwatch.plans.loads import export_archive, replay_archive
from rankwatch.plans.operators import dedup_videos_keep_first_job
from rankwatch.plans.quality import snapshot_preview_job
from rankwatch.plans.upkeep import blanked, redact_removed
from rankwatch.session import settings
from rankwatch.sources.archive import read_ten_column_files, write_ten_column_files
from tests.builders import lookup, lookups, raw_hits


def _hits(spark):
    row = lambda day, pos, video: (f"2024-01-0{day}", pos, video, "t", "d", "1", "1", "1", "2024-01-01T00:00:00Z", "c", "C")
    return raw_hits(spark, [row(day, pos, f"v{pos}") for day in (1, 2) for pos in range(1, 8)])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exported_archive_is_compressed_and_has_headers(spark, tmp_path):
    hits = _hits(spark)
    assert export_archive(spark, hits, str(tmp_path / "archive")).exceptAll(hits).isEmpty()
    files = glob.glob(f"{tmp_path}/archive/date_extract=*/part-*")
    assert files and all(gzip.open(file, "rt").readline().startswith("query,region,pos,video_id") for file in files)


def test_warehouse_archive_is_compressed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    warehouse.archive(_hits(spark))
    assert warehouse.archived_hits().exceptAll(_hits(spark)).isEmpty()
    files = glob.glob(f"{warehouse.archive_path}/date_extract=*/part-*")
    assert files and all(file.endswith(".csv.gz") for file in files)


def test_ten_column_rows_are_numbered_where_they_are_read(spark, tmp_path):
    write_ten_column_files(_hits(spark), str(tmp_path / "ten"))
    back = read_ten_column_files(spark, str(tmp_path / "ten"))
    assert "Exchange" not in _plan(back)
    assert sorted((r.date_extract.day, r.pos, r.video_id) for r in back.collect()) == [(d, p, f"v{p}") for d in (1, 2) for p in range(1, 8)]


def test_one_day_of_ten_column_files_is_read_without_the_others(spark, tmp_path):
    path, day = str(tmp_path / "ten"), dt.date(2024, 1, 2)
    write_ten_column_files(_hits(spark), path)
    chosen = read_ten_column_files(spark, path, dates=[day])
    assert len(chosen.inputFiles()) == 1 and chosen.count() == 7
    # Writing one day again replaces that day only.
    write_ten_column_files(_hits(spark).where("date_extract = '2024-01-02' AND pos < 3"), path)
    assert read_ten_column_files(spark, path, dates=[day]).count() == 2
    assert read_ten_column_files(spark, path).count() == 9
    assert read_ten_column_files(spark, path, dates=[dt.date(2024, 1, 3)]).count() == 0


def test_rows_of_a_load_are_exchanged_once_and_by_date(spark):
    plan = _plan(clean_rank(_hits(spark), by_date=True))
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(date_extract" in plan


def test_preview_and_first_hits_sort_no_whole_rows_before_the_exchange(spark, tmp_path):
    _hits(spark).write.parquet(f"{tmp_path}/raw_hits.parquet")
    preview = snapshot_preview_job(spark, str(tmp_path))
    assert "ReadSchema: struct<query:string,region:string,date_extract:date,pos:int>" in _plan(preview)
    assert preview.count() == 10
    first = dedup_videos_keep_first_job(spark, str(tmp_path))
    # Lower lines of a plan run earlier.
    assert _plan(first).rindex("Sort [") < _plan(first).rindex("Exchange ")
    assert first.count() == 14


def test_redaction_rewrites_rows_where_they_lie(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    more = _hits(spark).withColumn("query", F.lit("another search"))
    warehouse.archive(_hits(spark).unionByName(more))
    replay_archive(warehouse, warehouse.archived_hits())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ids = spark.createDataFrame([("v3",)], "video_id STRING")
        for rows in (warehouse.videos(), warehouse.archived_hits()):
            assert "Exchange hashpartitioning" not in _plan(blanked(rows, ids))
    gone = lookups(spark, [lookup(n, f"v{n}", "snippet", n, date="2024-01-05", empty=True) for n in (3, 5)])
    # So few ids at once take several passes.
    found = redact_removed(warehouse, gone, ids_per_pass=1).collect()
    assert sorted((r.video_id, r.fact_rows, r.archive_rows) for r in found) == [("v3", 4, 4), ("v5", 4, 4)]
    for rows in (warehouse.videos(), warehouse.archived_hits()):
        assert rows.count() == 28
        assert {r.video_id for r in rows.where("title IS NULL AND description IS NULL").collect()} == {"v3", "v5"}
    # Searches stay in the order of their hits.
    for file in glob.glob(f"{warehouse.archive_path}/date_extract=*/part-*"):
        places = [tuple(line.split(",")[:3]) for line in gzip.open(file, "rt").read().splitlines()[1:]]
        assert places and places == sorted(places)

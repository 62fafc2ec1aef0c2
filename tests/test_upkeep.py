"""Catching up, redaction, reset and staging of a warehouse, over small made-up rows."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from rankwatch.operators import catalog
from rankwatch.operators.model import Warehouse
from rankwatch.operators.quality import ConstraintViolation
from rankwatch.operators.staging import tables_left
from rankwatch.plans.loads import replay_archive
from rankwatch.plans.upkeep import LoadRefused, catch_up, redact_removed, staged_load, with_titles
from rankwatch.schemas import CHANNELS_DDL, FACT_COLS, VIDEOS_DDL
from rankwatch.sources import database
from tests.builders import item, lookup, lookups, page, pages, raw_hits

DAYS = [dt.date(2024, 3, day) for day in range(1, 5)]


@pytest.fixture
def landed(spark):
    """Two landed days; the channel of the second is renamed on the way."""
    found = pages(spark, [
        page(1, 1, [item("v1", channel_id="new", channel_title="first title"), item("v2")], token=None, date="2024-03-03"),
        page(2, 1, [item("v1", channel_id="new", channel_title="later title"), item("v3")], token=None, date="2024-03-04"),
    ])
    details = lookups(spark, [
        lookup(n, video, part, n, date=date, description="text", views="7")
        for n, (date, video, part) in enumerate((d, v, p) for d, v in (("2024-03-03", "v1"), ("2024-03-03", "v2"), ("2024-03-04", "v1")) for p in ("snippet", "statistics"))
    ])
    return found, details


@pytest.fixture
def archived(spark):
    hit = lambda day, pos, video, channel: (day, pos, video, f"title {video}", "", "5", "1", None, "2024-01-01T00:00:00Z", channel, f"title of {channel}")
    return raw_hits(spark, [hit("2024-03-01", 1, "a", "c1"), hit("2024-03-02", 1, "a", "c1"), hit("2024-03-02", 2, "b", "c2"), hit("2024-03-03", 1, "old", "c9")])


def warehouse(spark, folder):
    """Holds the first day already, twice."""
    fact = ("kids", "RU", 1, DAYS[0], "a", "kept", None, 1, 1, 1, dt.datetime(2024, 1, 1), "c1")
    return Warehouse(spark, str(folder)).seed(spark.createDataFrame([("c1", "known")], CHANNELS_DDL), spark.createDataFrame([fact, fact], VIDEOS_DDL))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_catching_up_at_once_equals_day_by_day(spark, tmp_path, landed, archived):
    together, apart = warehouse(spark, tmp_path / "a"), warehouse(spark, tmp_path / "b")
    result = catch_up(together, *landed, archived)
    assert result.dates == DAYS[1:]
    assert [r["video_id"] for r in result.missing_lookups.collect()] == ["v3"]
    for day in DAYS[1:]:
        catch_up(apart, *landed, archived, dates=[day])
    assert rows(with_titles(together)) == rows(with_titles(apart))
    titles = {r["channel_id"]: r["channel_title"] for r in together.channels().collect()}
    assert titles == {"c1": "known", "c2": "title of c2", "new": "first title"}
    facts = together.videos()
    assert facts.where(F.col("date_extract") == DAYS[0]).count() == 2
    # A day that is both landed and archived comes from its pages; only landed days are archived anew.
    assert facts.where("video_id = 'old'").count() == 0
    assert sorted({r["date_extract"] for r in together.archived_hits().collect()}) == DAYS[2:]
    assert tables_left(spark) == 0


def test_catching_up_again_changes_nothing(spark, tmp_path, landed, archived):
    held = warehouse(spark, tmp_path / "a")
    catch_up(held, *landed, archived)
    before = {name: os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(tmp_path) for name in names}
    assert catch_up(held, *landed, archived).dates == []
    assert before == {name: os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(tmp_path) for name in names}
    with pytest.raises(ValueError, match="2025-01-01"):
        catch_up(held, *landed, archived, dates=[dt.date(2025, 1, 1)])


def test_catching_up_writes_nothing_if_a_check_fails(spark, tmp_path, landed, archived):
    held = warehouse(spark, tmp_path / "a")
    held.append_channels(spark.createDataFrame([("c1", "again")], CHANNELS_DDL))
    before = rows(held.videos())
    with pytest.raises(ConstraintViolation):
        catch_up(held, *landed, archived)
    assert rows(held.videos()) == before and held.archived_hits().isEmpty() and tables_left(spark) == 0


def test_redaction_rewrites_only_days_with_removed_text(spark, tmp_path, archived):
    held = warehouse(spark, tmp_path / "a")
    held.archive(archived)
    replay_archive(held, archived)
    ranks = rows(held.videos().drop("title", "description"))
    gone = lookups(spark, [
        lookup(1, "b", "snippet", 1, date="2024-03-01", description="x"), lookup(2, "b", "snippet", 2, date="2024-03-05", empty=True),
        lookup(3, "never", "statistics", 3, date="2024-03-05", empty=True),
        # One of two lookups of the day still finds this one.
        lookup(4, "a", "snippet", 4, date="2024-03-05", empty=True), lookup(5, "a", "statistics", 5, date="2024-03-05", views="1"),
    ])
    files = lambda: {os.path.join(at, n) for at, _, names in os.walk(tmp_path) for n in names if n.startswith("part-")}
    before = files()
    found = {r["video_id"]: tuple(r)[1:] for r in redact_removed(held, gone).collect()}
    assert found == {"b": (dt.date(2024, 3, 5), dt.date(2024, 3, 1), 1, 1), "never": (dt.date(2024, 3, 5), None, 0, 0)}
    assert all("date_extract=2024-03-02" in name for name in before ^ files())
    text = {r["video_id"]: (r["title"], r["description"]) for r in held.archived_hits().collect()}
    assert text["b"] == (None, None) and text["a"] == ("title a", "")

    after = files()
    assert {tuple(r)[3:] for r in redact_removed(held, gone).collect()} == {(0, 0)}
    assert files() == after
    replay_archive(held, held.archived_hits())
    assert rows(held.videos().drop("title", "description")) == ranks


def test_failed_load_leaves_no_staging_and_does_not_block(spark, tmp_path, archived):
    held = Warehouse(spark, str(tmp_path / "a")).create()
    seen = []

    def refuse(ranked):
        seen.append((ranked.count(), tables_left(spark)))
        raise LoadRefused("made to fail")

    with pytest.raises(LoadRefused):
        staged_load(held, archived, refuse)
    assert seen == [(4, 1)] and tables_left(spark) == 0 and held.videos().isEmpty()
    assert staged_load(held, archived).count() == 4 and tables_left(spark) == 0


def test_reset_tables_twice(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS made_for_reset")
    catalog.create_table(spark, "made_for_reset", "channels")
    catalog.fill_table(spark.createDataFrame([("c", None), ("c", None)], CHANNELS_DDL), "made_for_reset", "channels")
    first, second = (catalog.reset_tables(spark, "made_for_reset").collect() for _ in range(2))
    assert {(r["table_name"], r["rows_before"], r["rows_after"]) for r in first} == {("staging", 0, 0), ("channels", 2, 0), ("videos", 0, 0)}
    assert {r["rows_before"] for r in second} == {0}
    assert [tuple(r)[:3] for r in first] == [tuple(r)[:3] for r in second]
    assert {r["column_name"] for r in first if r["table_name"] == "videos"} == set(FACT_COLS)


def test_rows_of_repeated_tasks_move_once(spark):
    marked = database.with_attempts(spark.range(6).repartition(2).withColumn("date_extract", F.lit("2024-03-02").cast("date")))
    written = marked.toPandas()
    # Made up: the first task ran again after its rows were committed.
    again = written[written.load_task == written.load_task.min()].assign(load_attempt=10**6)
    db = duckdb.connect()
    db.register("one", written)
    db.register("two", again)
    db.execute("CREATE TABLE run AS SELECT * REPLACE (date_extract::DATE AS date_extract) FROM (SELECT * FROM one UNION ALL SELECT * FROM two)")
    db.execute("CREATE TABLE target AS SELECT 100 AS id, DATE '2024-03-01' AS date_extract UNION ALL SELECT 200, DATE '2024-03-02'")
    for statement in database.move_statements("run", "target", ["id", "date_extract"], [DAYS[1]]):
        db.execute(statement)
    assert sorted(i for i, in db.execute("SELECT id FROM target").fetchall()) == [0, 1, 2, 3, 4, 5, 100]

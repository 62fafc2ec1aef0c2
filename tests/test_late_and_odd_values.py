"""Late pages, long chains and values at the edge of what a load accepts.

All rows are made up for the tests.
"""

import datetime as dt

import numpy as np

from rankwatch.functions.columns import has_padding
from rankwatch.operators.components import component_edges
from rankwatch.operators.quality import bad_values
from rankwatch.plans.models import REGRESSORS, REGRESSION_SCHEMA, _moments, _solve
from rankwatch.plans.profiles import title_term_lift
from rankwatch.schemas import RAW_DDL, VIDEOS_DDL
from rankwatch.sources.archive import empty_dates, read_archive, write_archive
from rankwatch.streaming.monitors import first_page_landings


def rows_of(spark, ddl, *rows):
    """Rows from dicts, with null in the columns that are not given."""
    schema = spark.createDataFrame([], ddl).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def hit(day, pos, **values):
    return {"query": "q", "region": "KZ", "date_extract": dt.date(2024, 1, day), "pos": pos, "video_id": f"v{pos}", "channel_id": "c"} | values


def test_a_page_that_lands_two_months_late_is_kept(spark):
    pages = spark.createDataFrame([
        ("q", "KZ", dt.date(2024, 3, 31), 1, 1, dt.datetime(2024, 4, 1)),
        ("q", "KZ", dt.date(2024, 1, 30), 1, 2, dt.datetime(2024, 4, 2)),
        ("q", "KZ", dt.date(2024, 1, 30), 1, 3, dt.datetime(2024, 4, 3)),
    ], "query string, region string, date_extract date, page_no int, page_id long, landed_at timestamp")
    found = {(r["date_extract"].month, r["page_id"], r["copies"]) for r in first_page_landings(pages).collect()}
    assert found == {(3, 1, 1), (1, 2, 2)}


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 700)] + [(1000, 1001), (5, 5)], "src long, dst long")
    found = {r["node"]: r["component"] for r in component_edges(edges).collect()}
    assert found == {i: 1 for i in range(2, 701)} | {1001: 1000}


def test_a_trailing_line_feed_is_a_bad_value(spark):
    hits = rows_of(spark, RAW_DDL, hit(1, 1, view_count="12\n", time_published="2024-01-01T00:00:00Z\n"), hit(1, 2, view_count="12.0"))
    assert {(r["pos"], r["column_name"]) for r in bad_values(hits).collect()} == {(1, "view_count"), (1, "time_published")}


def test_unicode_spaces_are_padding(spark):
    texts = spark.createDataFrame([(" a",), ("a　",), ("a b",), ("a\n",)], "t string")
    assert [r[0] for r in texts.select(has_padding("t")).collect()] == [True, True, False, True]


def test_term_lift_without_any_top_row(spark):
    video = {"query": "q", "region": "KZ", "rank": 50, "date_extract": dt.date(2024, 1, 1), "video_id": "v", "title": "one song", "channel_id": "c"}
    found = title_term_lift(rows_of(spark, VIDEOS_DDL, video)).collect()
    assert {(r["term"], r["top_rows"], r["lift"]) for r in found} == {("one", 0, None), ("song", 0, None)}


def test_regression_with_a_nearly_constant_attribute(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 4))
    x[:, 0] = 20 + 1e-6 * x[:, 0]
    y = 3 + 2e5 * (x[:, 0] - 20) + x[:, 1] - x[:, 2] + 0.1 * rng.normal(size=60)
    frame = spark.createDataFrame(
        [("q", "KZ", float(b), *map(float, a)) for a, b in zip(x, y)],
        "query string, region string, y double, " + ", ".join(f"{c} double" for c in REGRESSORS),
    )
    fit = _moments(frame, ["query", "region"]).mapInPandas(_solve, REGRESSION_SCHEMA).first()
    design = np.column_stack([np.ones(60), x - [20, 0, 0, 0]])
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([fit[3 + i] for i in range(1, 5)], beta[1:], rtol=1e-3)
    assert abs(fit["r2"] - (1 - rest[0] / ((y - y.mean()) ** 2).sum())) < 1e-6


def test_a_reloaded_date_without_hits_leaves_no_archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(rows_of(spark, RAW_DDL, hit(1, 1), hit(2, 1)), path)
    empty_dates(spark, path, [dt.date(2024, 1, 1)])
    assert [r["date_extract"].day for r in read_archive(spark, path).collect()] == [2]

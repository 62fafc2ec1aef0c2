"""Fits, sketches and the classifier against exact or brute-force answers."""

import numpy as np
import pandas as pd

from rankwatch.plans.approx import approx_distinct_videos, approx_heavy_channels, approx_view_quantiles_by_band
from rankwatch.plans.models import consensus_video_ranking, rank_attribute_regression, top10_entry_model
from rankwatch.plans.reference_sql import reference_sql
from rankwatch.plans.snapshots import rank_attribute_correlation
from rankwatch.schemas import VIDEOS_DDL
from rankwatch.sources.tables import Tables
from tests.compare import duck


def test_regression_matches_least_squares(spark, mid_dir):
    got = {(r.query, r.region): r for r in rank_attribute_regression(Tables(spark, mid_dir).videos).collect()}
    df = duck(mid_dir).sql("""
        SELECT query, region, CAST(rank AS DOUBLE) y, ln(1 + view_count) v, ln(1 + like_count) l,
               ln(1 + comment_count) c, CAST(date_diff('day', CAST(time_published AS DATE), date_extract) AS DOUBLE) a
        FROM (SELECT DISTINCT * FROM videos)
        WHERE view_count IS NOT NULL AND like_count IS NOT NULL AND comment_count IS NOT NULL
          AND time_published IS NOT NULL""").df()
    assert len(got) == df.groupby(["query", "region"]).ngroups
    for key, g in df.groupby(["query", "region"]):
        x = np.column_stack([np.ones(len(g)), g.v, g.l, g.c, g.a])
        beta = np.linalg.lstsq(x, g.y.to_numpy(), rcond=None)[0]
        row = got[key]
        assert row.n == len(g)
        assert np.allclose([row.b0, row.b_views, row.b_likes, row.b_comments, row.b_age], beta, rtol=1e-6, atol=1e-8)


def test_regression_is_null_for_small_or_degenerate_groups(spark):
    import datetime as dt

    rows = [("q", "RU", r, dt.date(2024, 1, 1), f"v{r}", "t", "d", 10 * r, 0, 0, dt.datetime(2023, 1, 1), "c")
            for r in range(1, 9)]
    rows += [("p", "RU", r, dt.date(2024, 1, 1), f"v{r}", "t", "d", 10, 1, 1, dt.datetime(2023, 1, 1), "c")
             for r in range(1, 4)]
    out = {r.query: r for r in rank_attribute_regression(spark.createDataFrame(rows, VIDEOS_DDL)).collect()}
    assert out["q"].n == 8 and out["q"].b0 is None and out["q"].r2 is None
    assert out["p"].n == 3 and out["p"].b_views is None


def test_constant_attribute_gives_null_correlation(spark):
    import datetime as dt

    rows = [("q", "RU", r, dt.date(2024, 1, 1), f"v{r}", "t", "d", 5, r, None, None, "c") for r in (1, 2, 3)]
    rows.append(("solo", "RU", 1, dt.date(2024, 1, 1), "v", "t", "d", 5, 1, 1, None, "c"))
    out = {(r.query, r.attribute): r for r in rank_attribute_correlation(spark.createDataFrame(rows, VIDEOS_DDL)).collect()}
    assert out[("q", "views")].pearson is None and out[("q", "views")].spearman is None
    assert abs(out[("q", "likes")].pearson - 1.0) < 1e-12
    assert out[("q", "comments")].n == 0 and out[("q", "comments")].pearson is None
    assert out[("solo", "views")].n == 1 and out[("solo", "views")].pearson is None


def test_distinct_video_estimates_are_within_five_percent(spark, mid_dir):
    got = {(r.query, r.region): r for r in approx_distinct_videos(Tables(spark, mid_dir).videos).collect()}
    exact = duck(mid_dir).sql(reference_sql("exact_distinct_videos")).fetchall()
    for query, region, distinct, snapshots in exact:
        row = got[(query, region)]
        assert abs(row.distinct_videos - distinct) <= 0.05 * distinct
        assert row.snapshots == snapshots


def test_view_quantiles_are_within_one_percent_of_rows(spark, mid_dir):
    got = approx_view_quantiles_by_band(Tables(spark, mid_dir).videos).collect()
    df = duck(mid_dir).sql("""
        SELECT date_extract, CAST(floor((rank - 1) / 10) + 1 AS INTEGER) AS band, view_count
        FROM (SELECT DISTINCT * FROM videos) WHERE view_count IS NOT NULL""").df()
    groups = {k: np.sort(g.view_count.to_numpy()) for k, g in df.groupby(["date_extract", "band"])}
    assert len(got) == len(groups)
    for r in got:
        key = (pd.Timestamp(r.date_extract), r.band)
        values = groups[key if key in groups else (r.date_extract, r.band)]
        n = len(values)
        assert r.rows == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50_views), (0.9, r.p90_views)):
            target = int(np.ceil(q * n))
            positions = np.nonzero(values == v)[0] + 1
            assert positions.size and min(abs(positions - target)) <= slack


def test_heavy_channels_are_exact(spark, mid_dir):
    got = {r.channel_id: r.hits for r in approx_heavy_channels(Tables(spark, mid_dir).raw_hits).collect()}
    exact = {r[0]: r[1] for r in duck(mid_dir).sql(reference_sql("approx_heavy_channels")).fetchall()}
    assert got == exact


def test_consensus_order_is_a_permutation_per_search(spark, mid_dir):
    out = consensus_video_ranking(Tables(spark, mid_dir).videos).toPandas()
    for _, g in out.groupby(["query", "region"]):
        assert sorted(g.consensus_rank) == list(range(1, len(g) + 1))
        assert g.sort_values("consensus_rank").borda_score.is_monotonic_decreasing
        assert g.video_id.is_unique


def test_entry_model_beats_the_majority_class_on_held_out_days(spark, mid_dir):
    out = top10_entry_model(Tables(spark, mid_dir).videos).toPandas()
    assert len(out) > 0
    accuracy = (out.label == out.prediction).mean()
    majority = max(out.label.mean(), 1 - out.label.mean())
    assert accuracy >= majority
    assert out.probability.between(0, 1).all()


def test_attribute_importance_matches_its_definition(spark, mid_dir):
    from rankwatch.plans.models import attribute_importance_by_day

    got = {(r.date_extract, r.attribute): r for r in attribute_importance_by_day(Tables(spark, mid_dir).videos).collect()}
    corr = duck(mid_dir).sql(reference_sql("rank_attribute_correlation")).df().dropna(subset=["spearman"])
    corr["w"] = corr.spearman.abs() * corr.n
    for (day, attribute), g in corr.groupby(["date_extract", "attribute"]):
        row = got[(day.date() if hasattr(day, "date") else day, attribute)]
        assert row.snapshots == len(g)
        assert abs(row.importance - g.w.sum() / g.n.sum()) < 1e-9
    for day in {d for d, _ in got}:
        ranks = sorted(r.importance_rank for (d, _), r in got.items() if d == day)
        assert ranks == list(range(1, len(ranks) + 1))
        leaders = [r for (d, _), r in got.items() if d == day and r.is_leading]
        assert len(leaders) == 1 and leaders[0].importance == max(r.importance for (d, _), r in got.items() if d == day)


def test_consensus_scores_match_borda_by_hand(spark, small_dir):
    out = {(r.query, r.region, r.video_id): r for r in consensus_video_ranking(Tables(spark, small_dir).videos).collect()}
    df = duck(small_dir).sql(
        "SELECT query, region, date_extract, video_id, min(rank) AS rank FROM videos GROUP BY ALL").df()
    df["size"] = df.groupby(["query", "region", "date_extract"]).video_id.transform("count")
    df["points"] = (df["size"] - df["rank"] + 1) / df["size"]
    snapshots = df.groupby(["query", "region"]).date_extract.nunique()
    for (q, r, v), g in df.groupby(["query", "region", "video_id"]):
        assert abs(out[(q, r, v)].borda_score - g.points.sum() / snapshots[(q, r)]) < 1e-12


def test_publish_copies_every_row_and_a_rerun_replaces(spark, small_dir):
    from rankwatch.plans.loads import publish_to_database
    from rankwatch.sources.database import embedded_url

    t = Tables(spark, small_dir)
    url = embedded_url()
    for _ in range(2):
        report = {r.table_name: r for r in publish_to_database(spark, t.channels, t.videos, url).collect()}
        assert report["channels"].rows_written == report["channels"].rows_in_target == t.channels.count()
        assert report["videos"].rows_written == report["videos"].rows_in_target == t.videos.count()

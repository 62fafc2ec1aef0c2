"""Every report with a reference SQL statement matches an independent DuckDB answer,
on the smallest table folder and on the folder with nulls, repeats and repeated keys."""

import pytest

from rankwatch.jobs import all_jobs
from rankwatch.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duck

JOBS = all_jobs()
NAMES = [n for n in available() if n in JOBS]


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, connections, name, folder):
    tables_dir, con = connections[folder]
    assert_same(JOBS[name](spark, tables_dir), con, reference_sql(name))


def test_every_statement_belongs_to_a_job():
    extra = {"exact_distinct_videos"}
    assert set(available()) - set(JOBS) == extra

"""Catalog of the jobs: every ``<name>_job(spark, tables_dir)`` function in ``plans``."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = (
    "snapshots", "trends", "history", "channels", "profiles", "landing", "quality",
    "loads", "upkeep", "coverage", "approx", "graph", "models", "streams", "operators",
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"rankwatch.plans.{module_name}")
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs

"""Plain-SQL statements of what some reports return, used to test them.

Each ``<name>.sql`` beside the report modules states one report over the tables
registered as views under their own names (videos, channels, raw_hits,
search_pages, video_details). The SQL is portable enough to run on an embedded
engine such as DuckDB, which gives the tests an independent second answer.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

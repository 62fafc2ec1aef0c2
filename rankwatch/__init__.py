"""rankwatch: daily video-search ranking warehouse and analytics on Spark.

Landed search pages and per-video lookups become archived raw hits, a channel
dimension and a video fact table; reports on those tables follow ranks, channels
and video statistics across many searches (query, region) and days.

Layout:
  sources/    reading landed tables, the CSV archive, and database sinks
  functions/  column expressions (casts, text normalisation, statistics)
  operators/  reusable DataFrame -> DataFrame steps (extract, clean, model, quality)
  plans/      the jobs: loads, replays and analytical reports
  streaming/  Structured Streaming versions of the load and crawl monitors
"""

from rankwatch.schemas import FACT_COLS, RAW_COLS, SNAPSHOT

__all__ = ["FACT_COLS", "RAW_COLS", "SNAPSHOT"]

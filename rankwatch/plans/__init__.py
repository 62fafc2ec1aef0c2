"""Jobs: loads, replays and reports, each a function of (spark, tables folder)."""

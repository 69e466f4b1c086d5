"""End-to-end jobs (structuring, enrichment, daily run, play logs) and query entry points of (spark, tables folder)."""

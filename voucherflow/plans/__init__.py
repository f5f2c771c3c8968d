"""Runnable jobs: refreshes that write tables, incremental merges, and one
function per report taking ``(spark, data_dir)``."""

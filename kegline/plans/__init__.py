"""Composed jobs. Each public job is a function of ``(spark, root)`` that reads
the stored tables under ``root`` and returns a DataFrame."""

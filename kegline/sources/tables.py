"""Readers for the stored tables under a root folder (``<root>/<name>.parquet``).

Readers only declare the scan; Catalyst prunes columns and pushes filters into
the Parquet reader once a query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def brewery_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw record archive: one row per record of each stored daily snapshot."""
    return read_table(spark, root, "brewery_records")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per HTTP page request of the paged feed."""
    return read_table(spark, root, "feed_pages")


def task_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run log of the daily bronze, silver, gold chain, one row per attempt.

    The log is exported with identical repeated rows; they count once.
    """
    return read_table(spark, root, "task_runs").dropDuplicates()


def lake_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of stored objects in the lake buckets."""
    return read_table(spark, root, "lake_objects")


def brewery_types(spark: SparkSession, root: str) -> DataFrame:
    """Lookup of known brewery type codes (a small, fixed dimension)."""
    return read_table(spark, root, "brewery_types")

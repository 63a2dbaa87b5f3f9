"""Selecting the kept snapshot of each day from the raw record archive.

A day's folder may hold several fetch runs (a rerun stores the day again).
Runs are split where the sorted ``fetched_at`` values of one ``ingest_date``
jump by more than one hour; the day's snapshot is its last run.

Finding the runs never sorts the archive. Timestamps are first reduced to
(day, hour) buckets with their min and max, a partial aggregate whose output
is at most a few dozen rows per day. Within one hour bucket no gap can exceed
an hour, so every run boundary lies between the max of one occupied bucket and
the min of the next. The per-day result has one row per calendar day, a size
bound that holds whatever the data volume, and is broadcast to the join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.time import HOUR_MICROS

RUN_GAP_MICROS = HOUR_MICROS


def hourly_stamps(records: DataFrame) -> DataFrame:
    """(ingest_date, hour, lo, hi): min and max fetched_at (epoch micros) of
    every occupied hour bucket of every day."""
    us = F.unix_micros("fetched_at")
    return (
        records.select("ingest_date", us.alias("us"))
        .groupBy("ingest_date", F.floor(F.col("us") / HOUR_MICROS).alias("hour"))
        .agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    )


def runs_from_hourly(hourly: DataFrame) -> DataFrame:
    """Per ``ingest_date`` from hour buckets (ingest_date, hour, lo, hi; hours
    may repeat): ``run_start_us`` and ``run_start_hour`` of the last run and
    ``fetch_runs``."""
    merged = hourly.groupBy("ingest_date", "hour").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    prev_hi = F.lag("hi").over(Window.partitionBy("ingest_date").orderBy("hour"))
    starts = merged.withColumn(
        "starts_run", prev_hi.isNull() | ((F.col("lo") - prev_hi) > RUN_GAP_MICROS)
    )
    return starts.groupBy("ingest_date").agg(
        F.max(F.when(F.col("starts_run"), F.col("lo"))).alias("run_start_us"),
        F.max(F.when(F.col("starts_run"), F.col("hour"))).alias("run_start_hour"),
        F.count_if(F.col("starts_run")).alias("fetch_runs"),
    )


def fetch_run_bounds(records: DataFrame) -> DataFrame:
    """Per ``ingest_date``: ``run_start_us`` (first fetched_at of the last run,
    in epoch microseconds), ``run_start_hour`` and ``fetch_runs``."""
    return runs_from_hourly(hourly_stamps(records))


def day_snapshots(records: DataFrame) -> DataFrame:
    """Rows of every day's last fetch run, repeats kept, columns unchanged."""
    bounds = fetch_run_bounds(records).select("ingest_date", "run_start_us")
    return (
        records.join(F.broadcast(bounds), "ingest_date")
        .where(F.unix_micros("fetched_at") >= F.col("run_start_us"))
        .select(*records.columns)
    )


def latest_day(records: DataFrame) -> _dt.date | None:
    """Largest ``ingest_date`` of the archive (one scalar to the driver)."""
    return records.agg(F.max("ingest_date")).first()[0]


def snapshot_of_day(records: DataFrame, day: _dt.date | str | None) -> DataFrame:
    """The kept snapshot of one day. The day is a literal, so the filter
    reaches the Parquet scan (and prunes partitions on a date-partitioned
    archive). A day without rows gives an empty result."""
    if day is None:
        return records.where(F.lit(False))
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return day_snapshots(records.where(F.col("ingest_date") == F.lit(day)))


def latest_snapshot(records: DataFrame) -> DataFrame:
    """The kept snapshot of the latest ``ingest_date``."""
    return snapshot_of_day(records, latest_day(records))

"""The daily refresh of a lasting lake: each feed's new scans become raw snapshots,
and its newest one the curated table and the counts, all under one commit."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from kegline.operators.aggregate import as_partition_keys
from kegline.operators.conform import clean_location_keys
from kegline.operators.joins import join_small
from kegline.plans.feed import FEED_CTES, records_to_directory
from kegline.schema import DIRECTORY_SCHEMA, GOLD_KEYS, GOLD_SCHEMA
from kegline.sources import tables
from kegline.sources.commits import commit, new_run, newest, read_log, read_parts, write_run
from kegline.sources.feed import SCAN_KEYS, scan_records, scan_summary
from kegline.sources.lake import new_run_dir, stored

RAW_SCHEMA = StructType([StructField("record", StringType()), StructField("feed", StringType()), StructField("feed_day", DateType())])
CURATED_SCHEMA = StructType(DIRECTORY_SCHEMA.fields + [StructField("feed", StringType())])
COUNTS_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField("feed", StringType())])


def _runs(log: DataFrame) -> DataFrame:
    """The entry that counts for each feed and day: the last success, or a failure if there is none."""
    return newest(log.withColumn("number", F.when(F.col("complete"), F.col("number")).otherwise(-F.col("number"))), SCAN_KEYS)


def _published(runs: DataFrame) -> DataFrame:
    """The newest successful run of each feed, which its curated table and counts stem from."""
    return newest(runs.where("complete").withColumn("number", F.unix_date("feed_day")), ["feed"])


def refresh_lake(pages: DataFrame, lake: str, upto: _dt.date | None = None) -> None:
    """Run the refresh for every scan (a feed's day) that ``lake`` hasn't seen yet or
    that has been fetched again since; ``upto`` leaves later days for another time.

    A complete scan is stored as that day's raw snapshot, with each record as the feed
    gave it. If it is the feed's newest, it also replaces the feed's curated table,
    partitioned by country and state, and its counts. A scan without records does so
    too: both are then empty. An incomplete scan is noted as failed and changes
    nothing. All tables of a call change with one commit."""
    if upto is not None:
        pages = pages.where(F.col("feed_day") <= F.lit(upto))
    fetched = pages.groupBy(*SCAN_KEYS).agg(F.max("fetched_at").alias("last_fetch"))
    scans = scan_summary(pages).join(fetched, list(SCAN_KEYS))
    log = read_log(pages.sparkSession, lake)
    if log is not None:
        scans = scans.join(log.select(*SCAN_KEYS, "requests", "last_fetch"), [*SCAN_KEYS, "requests", "last_fetch"], "left_anti")
    due = stored(scans, "refresh")
    if due.isEmpty():
        return
    run = new_run()
    records = scan_records(join_small(pages, due.select(*SCAN_KEYS), list(SCAN_KEYS), "left_semi"), due)
    write_run(records.select(*RAW_SCHEMA.fieldNames()), lake, "raw", run, SCAN_KEYS)

    spark = pages.sparkSession
    raw = read_parts(spark, lake, "raw", RAW_SCHEMA, due.where("complete").withColumn("run", F.lit(run)), SCAN_KEYS)
    rows = as_partition_keys(clean_location_keys(records_to_directory(raw)))
    counts = stored(rows.groupBy(*SCAN_KEYS, *GOLD_KEYS).agg(F.count(F.lit(1)).alias("brewery_count")), "refresh")
    sizes = counts.groupBy(*SCAN_KEYS).agg(F.sum("brewery_count").alias("curated_rows"), F.count(F.lit(1)).alias("aggregate_rows"))
    entries = due.join(sizes, list(SCAN_KEYS), "left").fillna(0, ["curated_rows", "aggregate_rows"])

    latest = due.where("complete") if log is None else due.where("complete").select(*SCAN_KEYS).union(_runs(log).where("complete").select(*SCAN_KEYS))
    latest = latest.groupBy("feed").agg(F.max("feed_day").alias("feed_day")).join(due.select(*SCAN_KEYS), list(SCAN_KEYS), "left_semi")
    latest = stored(latest, "refresh")
    write_run(join_small(rows, latest, list(SCAN_KEYS), "left_semi").drop("feed_day"), lake, "curated", run, ["feed", "country", "state"])
    write_run(join_small(counts, latest, list(SCAN_KEYS), "left_semi").drop("feed_day"), lake, "aggregate", run, ["feed"])
    commit(entries, lake, run)


def refresh_report(spark: SparkSession, lake: str) -> DataFrame:
    """One row per run (feed and day): whether it succeeded, and the feed's part of the
    lake just after it: raw days held, the day of the curated table, and its rows and counts."""
    log = read_log(spark, lake)
    if log is None:
        return spark.createDataFrame([], "feed string, run_date date, succeeded boolean, raw_days long, published_day date, curated_rows long, aggregate_rows long")
    so_far = Window.partitionBy("feed").orderBy("feed_day")
    last = lambda c: F.last(F.when(F.col("complete"), F.col(c)), ignorenulls=True).over(so_far)
    return _runs(log).select(
        "feed", F.col("feed_day").alias("run_date"), F.col("complete").alias("succeeded"), F.count_if("complete").over(so_far).alias("raw_days"),
        last("feed_day").alias("published_day"), F.coalesce(last("curated_rows"), F.lit(0)).alias("curated_rows"),
        F.coalesce(last("aggregate_rows"), F.lit(0)).alias("aggregate_rows"))


def failed_runs(spark: SparkSession, lake: str) -> DataFrame:
    """Feeds and days whose scan has not been complete yet, with the page that broke it."""
    log = read_log(spark, lake)
    return spark.createDataFrame([], "feed string, feed_day date, first_bad_page int") if log is None else (
        _runs(log).where("not complete").select(*SCAN_KEYS, "first_bad_page"))


def read_lake(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """What the lake holds now in ``raw`` (all days), ``curated`` or ``aggregate``."""
    schema = {"raw": RAW_SCHEMA, "curated": CURATED_SCHEMA, "aggregate": COUNTS_SCHEMA}[table]
    log = read_log(spark, lake)
    if log is None:
        return spark.createDataFrame([], schema)
    runs = _runs(log).where("complete")
    return read_parts(spark, lake, table, schema, runs if table == "raw" else _published(runs), SCAN_KEYS if table == "raw" else ["feed"])


def refresh_lake_daily(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Refresh ``lake`` (default: a new one) from the stored fetches and report all its runs."""
    lake = lake or new_run_dir(spark, "daily_lake")
    refresh_lake(tables.feed_pages(spark, root), lake)
    return refresh_report(spark, lake)


REFRESH_LAKE_DAILY_SQL = f"""
WITH {FEED_CTES},
counts AS (SELECT feed, feed_day, trim(coalesce(element ->> '$.country', ''), ' ') AS country,
             regexp_replace(coalesce(element ->> '$.state', ''), '[^a-zA-Z0-9 ]', '', 'g') AS state,
             coalesce(element ->> '$.brewery_type', '') AS brewery_type, count(*) AS n FROM recs GROUP BY ALL),
sizes AS (SELECT feed, feed_day, sum(n) AS curated_rows, count(*) AS aggregate_rows FROM counts GROUP BY ALL),
r AS (SELECT s.feed, s.feed_day, s.complete, coalesce(curated_rows, 0) AS curated_rows, coalesce(aggregate_rows, 0) AS aggregate_rows
      FROM scans s LEFT JOIN sizes c ON s.feed = c.feed AND s.feed_day = c.feed_day)
SELECT r.feed, r.feed_day AS run_date, r.complete AS succeeded, count(b.feed_day) AS raw_days, max(b.feed_day) AS published_day,
       CAST(coalesce(arg_max(b.curated_rows, b.feed_day), 0) AS BIGINT) AS curated_rows,
       coalesce(arg_max(b.aggregate_rows, b.feed_day), 0) AS aggregate_rows
FROM r LEFT JOIN r b ON b.feed = r.feed AND b.feed_day <= r.feed_day AND b.complete GROUP BY ALL
"""

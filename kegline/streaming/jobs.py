"""Incremental versions of the daily jobs, run as Structured Streaming
queries over the stored tables. Each job processes what is available, then
stops; rerunning it with the same ``lake`` folder resumes from the
checkpoint. The final tables equal the batch jobs' results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kegline.functions.text import clean_country, clean_state, empty_to_null
from kegline.functions.time import HOUR_MICROS, UTC_DAY_MICROS
from kegline.operators import history as H
from kegline.plans.feed import RAW_FEED_SCHEMA
from kegline.schema import GOLD_KEYS, RECORDS_SCHEMA
from kegline.sources.feed import SCAN_KEYS, scan_records, scan_summary
from kegline.sources.lake import latest_version, new_run_dir, publish_version, read_parquet, write_parquet
from kegline.sources.snapshots import runs_from_hourly
from kegline.streaming.sinks import in_partitions, partition_filter, run_until_caught_up, stream_table, try_read, upsert_partitions

# --- daily gold counts -------------------------------------------------------

GOLD_STATE_SCHEMA = StructType(
    [StructField("hour", LongType())]
    + [StructField(k, StringType()) for k in GOLD_KEYS]
    + [StructField("n", LongType()), StructField("lo", LongType()), StructField("hi", LongType()),
       StructField("ingest_date", DateType())]
)
DAILY_GOLD_SCHEMA = StructType(
    [StructField(k, StringType()) for k in GOLD_KEYS]
    + [StructField("brewery_count", LongType()), StructField("ingest_date", DateType())]
)


def _hour(ts: str = "fetched_at"):
    return F.floor(F.unix_micros(ts) / HOUR_MICROS)


def gold_from_state(state: DataFrame) -> DataFrame:
    """Daily gold counts from (day, hour, keys) counts: only hours of each
    day's last fetch run count."""
    runs = runs_from_hourly(state.select("ingest_date", "hour", "lo", "hi")).select("ingest_date", "run_start_hour")
    kept = state.join(F.broadcast(runs), "ingest_date").where(F.col("hour") >= F.col("run_start_hour"))
    return kept.groupBy("ingest_date", *GOLD_KEYS).agg(F.sum("n").cast("long").alias("brewery_count"))


def snapshot_to_gold_stream(records: DataFrame, lake: str) -> None:
    """Maintain per-day gold counts while raw records arrive in any order.

    The stream keeps counts per (day, hour bucket, keys) with the hour's
    first and last fetch time in the state store; each micro-batch merges
    the changed groups into a state table and recomputes the touched days,
    so a rerun arriving later replaces the earlier run's rows."""
    spark = records.sparkSession
    keyed = records.select(
        "ingest_date", _hour().alias("hour"),
        empty_to_null(clean_country()).alias("country"), empty_to_null(clean_state()).alias("state"),
        F.coalesce("brewery_type", F.lit("")).alias("brewery_type"), F.unix_micros("fetched_at").alias("us"),
    )
    counts = keyed.groupBy("ingest_date", "hour", *GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_partitions(batch, f"{lake}/state", ["ingest_date", "hour", *GOLD_KEYS], ["ingest_date"],
                                    GOLD_STATE_SCHEMA)
        if not touched:
            return
        state = read_parquet(spark, f"{lake}/state", GOLD_STATE_SCHEMA).where(partition_filter(touched, ["ingest_date"]))
        gold = gold_from_state(state)
        write_parquet(gold, f"{lake}/gold_daily", partition_by=("ingest_date",), overwrite="dynamic")

    run_until_caught_up(counts, process, f"{lake}/_checkpoint")


def stream_snapshot_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per country, state and type maintained from the raw
    record stream; equal to the batch backfill once all rows arrived."""
    lake = new_run_dir(spark, "stream_gold")
    snapshot_to_gold_stream(stream_table(spark, root, "brewery_records", RECORDS_SCHEMA), lake)
    return read_parquet(spark, f"{lake}/gold_daily", DAILY_GOLD_SCHEMA).select(
        "ingest_date", *GOLD_KEYS, "brewery_count"
    )


# --- feed ingest -------------------------------------------------------------

PAGE_STATE_SCHEMA = StructType(
    [StructField("page", IntegerType()), StructField("fetch_id", LongType()), StructField("http_status", IntegerType()),
     StructField("fetched_at", TimestampType()), StructField("body", StringType()),
     StructField("feed", StringType()), StructField("feed_day", DateType())]
)
SCAN_STATUS_SCHEMA = StructType(
    [StructField("end_page", IntegerType()), StructField("complete", BooleanType()), StructField("records", LongType()),
     StructField("first_bad_page", IntegerType()), StructField("feed", StringType()), StructField("feed_day", DateType())]
)


def _latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every page."""
    return pages.groupBy(*SCAN_KEYS, "page").agg(
        F.max_by(F.struct("fetch_id", "http_status", "fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("f")
    ).select(*SCAN_KEYS, "page", "f.*")


def feed_ingest_stream(pages: DataFrame, lake: str) -> None:
    """Ingest feed pages as they are fetched. The latest fetch of every page is
    kept in a table by scan, so the stream itself holds no state; each
    micro-batch merges its pages into the touched scans, re-evaluates those
    scans and rewrites the raw folder of every complete one (so a refetched
    page never duplicates records) and the status of every touched scan
    (failed scans are reported there)."""
    spark = pages.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_partitions(_latest_pages(batch), f"{lake}/pages", [*SCAN_KEYS, "page"], list(SCAN_KEYS),
                                    PAGE_STATE_SCHEMA, _latest_pages)
        if not touched:
            return
        scan_pages = in_partitions(read_parquet(spark, f"{lake}/pages", PAGE_STATE_SCHEMA), touched, SCAN_KEYS)
        summary = scan_summary(scan_pages).persist()
        try:
            write_parquet(summary.select(*SCAN_STATUS_SCHEMA.fieldNames()), f"{lake}/scan_status",
                          partition_by=SCAN_KEYS, overwrite="dynamic")
            records = scan_records(scan_pages, summary).select(*RAW_FEED_SCHEMA.fieldNames())
            write_parquet(records, f"{lake}/bronze", partition_by=SCAN_KEYS, overwrite="dynamic")
        finally:
            summary.unpersist()

    run_until_caught_up(pages, process, f"{lake}/_checkpoint")


FEED_PAGES_SCHEMA = StructType(
    [StructField("fetch_id", LongType()), StructField("feed", StringType()), StructField("feed_day", DateType()),
     StructField("page", IntegerType()), StructField("per_page", IntegerType()),
     StructField("http_status", IntegerType()), StructField("fetched_at", TimestampType()),
     StructField("body", StringType())]
)


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Records of complete feed scans, ingested from the page stream."""
    lake = new_run_dir(spark, "stream_feed")
    feed_ingest_stream(stream_table(spark, root, "feed_pages", FEED_PAGES_SCHEMA), lake)
    return complete_feed_records(spark, lake)


def complete_feed_records(spark: SparkSession, lake: str) -> DataFrame:
    """Stored records of the scans whose latest status is complete. A scan
    that a later refetch made incomplete or empty keeps its folder from earlier
    runs but is no longer part of the result."""
    out = try_read(spark, f"{lake}/bronze", RAW_FEED_SCHEMA)
    status = try_read(spark, f"{lake}/scan_status", SCAN_STATUS_SCHEMA)
    if out is None or status is None:
        return spark.createDataFrame([], RAW_FEED_SCHEMA).select("feed", "feed_day", "page", "pos", "id", "record")
    complete = status.where("complete and records > 0").select(*SCAN_KEYS)
    return out.join(complete, list(SCAN_KEYS), "left_semi").select("feed", "feed_day", "page", "pos", "id", "record")


# --- current directory --------------------------------------------------------

VERSION_STATE_SCHEMA = StructType(
    [StructField("hour", LongType()), StructField("id", StringType()), StructField("fetched_at", TimestampType())]
    + [StructField(f, StringType()) for f in H.VALUE_FIELDS]
    + [StructField("lo", LongType()), StructField("hi", LongType()), StructField("ingest_date", DateType())]
)
HOURS_SCHEMA = StructType(
    [StructField("hour", LongType()), StructField("lo", LongType()), StructField("hi", LongType()),
     StructField("ingest_date", DateType())]
)
CURRENT_SCHEMA = StructType(
    [StructField("id", StringType())] + [StructField(f, StringType()) for f in H.VALUE_FIELDS]
    + [StructField("first_seen", DateType()), StructField("last_seen", DateType())]
)


def versions_from_state(state: DataFrame, all_hours: DataFrame) -> DataFrame:
    """Day versions (ingest_date, id, fields) from per-(day, hour, id) maxima,
    keeping only ids whose latest row lies in the day's last run."""
    runs = runs_from_hourly(all_hours).select("ingest_date", "run_start_hour")
    kept = state.join(F.broadcast(runs), "ingest_date").where(F.col("hour") >= F.col("run_start_hour"))
    best = kept.groupBy("ingest_date", "id").agg(F.max(F.struct("fetched_at", *H.VALUE_FIELDS)).alias("_v"))
    return best.select("ingest_date", "id", *[F.col(f"_v.{f}").alias(f) for f in H.VALUE_FIELDS])


DAY_FILES = 4  # of the directory's state


def _latest_per_hour(rows: DataFrame) -> DataFrame:
    """Each id's latest row per (day, hour bucket), with its first and last fetch time.
    A day's rows are dealt to ``DAY_FILES`` tasks, so they can be written as they are."""
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64("id"), F.lit(DAY_FILES))).repartition("ingest_date", "_file")
    return dealt.groupBy("ingest_date", "hour", "id", "_file").agg(
        F.max(F.struct("fetched_at", *H.VALUE_FIELDS)).alias("_v"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    ).select("ingest_date", "hour", "id", "_v.*", "lo", "hi")


def directory_upsert_stream(records: DataFrame, lake: str) -> None:
    """Keep the current directory up to date from the raw record stream.
    A table by day keeps each id's latest row per hour bucket, so the stream
    itself holds no state; rows without an id count towards the day's fetch
    runs only. Every micro-batch merges its rows, refreshes the hour bounds of the
    touched days (a small per-day table), finds the ids of the touched days
    and replaces exactly those ids in the current table (a keyed merge)."""
    spark = records.sparkSession
    rows = records.select(
        "ingest_date", _hour().alias("hour"), "id", "fetched_at", *H.VALUE_FIELDS,
        F.unix_micros("fetched_at").alias("lo"), F.unix_micros("fetched_at").alias("hi"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_partitions(_latest_per_hour(batch), f"{lake}/state", ["ingest_date", "hour", "id"], ["ingest_date"],
                                    VERSION_STATE_SCHEMA, _latest_per_hour, rebalance=False)
        if not touched:
            return
        full = read_parquet(spark, f"{lake}/state", VERSION_STATE_SCHEMA)
        touched_state = full.where(partition_filter(touched, ["ingest_date"]))
        day_hours = touched_state.groupBy("ingest_date", "hour").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        write_parquet(day_hours, f"{lake}/hours", partition_by=("ingest_date",), overwrite="dynamic")
        hours = read_parquet(spark, f"{lake}/hours", HOURS_SCHEMA)
        affected = touched_state.where("id is not null").select("id").distinct()
        versions = versions_from_state(full.join(affected, "id", "left_semi"), hours)
        fresh = H.upsert_current(None, versions)
        current, _ = latest_version(spark, f"{lake}/current")
        merged = fresh if current is None else current.join(affected, "id", "left_anti").unionByName(fresh)
        publish_version(merged, f"{lake}/current", None)  # a stop while writing leaves the last version

    run_until_caught_up(rows, process, f"{lake}/_checkpoint")


def stream_directory_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current directory maintained from the raw record stream."""
    lake = new_run_dir(spark, "stream_directory")
    directory_upsert_stream(stream_table(spark, root, "brewery_records", RECORDS_SCHEMA), lake)
    current, _ = latest_version(spark, f"{lake}/current")
    return H.with_presence(spark.createDataFrame([], CURRENT_SCHEMA) if current is None else current)


# --- daily counts with lateness ------------------------------------------------

LATENESS_MICROS = 6 * HOUR_MICROS
LATE_COUNT_SCHEMA = StructType(
    [StructField("country", StringType()), StructField("on_time_rows", LongType()), StructField("late_rows", LongType()),
     StructField("max_fetch_us", LongType()), StructField("ingest_date", DateType())]
)


def _close_us():
    return (F.unix_date("ingest_date").cast("long") + 1) * UTC_DAY_MICROS + LATENESS_MICROS


def daily_counts_with_lateness_stream(records: DataFrame, lake: str) -> None:
    """Daily counts per country split into on-time and late rows (fetched at
    or after the day's end plus the lateness), judged by each row's own
    times. Late rows go to a side table through Spark's exactly-once file
    sink. A day is closed once the largest fetch time seen passes its end
    plus the lateness; its counts are then written to ``closed``, and again only
    when more rows of that day arrive."""
    spark = records.sparkSession
    rows = records.select(
        "ingest_date", empty_to_null(clean_country()).alias("country"), "fetched_at",
        (F.unix_micros("fetched_at") < _close_us()).alias("on_time"),
    )
    late = records.where(F.unix_micros("fetched_at") >= _close_us())
    (
        late.writeStream.format("parquet").option("path", f"{lake}/late_rows")
        .option("checkpointLocation", f"{lake}/_checkpoint_late").trigger(availableNow=True).start()
        .awaitTermination()
    )
    counts = rows.groupBy("ingest_date", "country").agg(
        F.count_if("on_time").alias("on_time_rows"), F.count_if(~F.col("on_time")).alias("late_rows"),
        F.max(F.unix_micros("fetched_at")).alias("max_fetch_us"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_partitions(batch, f"{lake}/counts", ["ingest_date", "country"], ["ingest_date"],
                                    LATE_COUNT_SCHEMA)
        if not touched:
            return
        allc = read_parquet(spark, f"{lake}/counts", LATE_COUNT_SCHEMA)
        watermark = allc.agg(F.max("max_fetch_us")).first()[0]
        closed = allc.where(_close_us() <= F.lit(watermark))
        earlier = try_read(spark, f"{lake}/closed", LATE_COUNT_SCHEMA)
        if earlier is not None:
            unchanged = earlier.where(~partition_filter(touched, ["ingest_date"])).select("ingest_date").distinct()
            closed = closed.join(unchanged, "ingest_date", "left_anti")
        write_parquet(closed, f"{lake}/closed", partition_by=("ingest_date",), overwrite="dynamic")

    run_until_caught_up(counts, process, f"{lake}/_checkpoint")


def stream_daily_counts_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    """On-time and late record counts per day and country from the stream."""
    lake = new_run_dir(spark, "stream_lateness")
    daily_counts_with_lateness_stream(stream_table(spark, root, "brewery_records", RECORDS_SCHEMA), lake)
    return read_parquet(spark, f"{lake}/counts", LATE_COUNT_SCHEMA).select(
        "ingest_date", "country", "on_time_rows", "late_rows"
    )


# --- failed task alerts --------------------------------------------------------

TASK_STATE_SCHEMA = StructType(
    [StructField("deployment", StringType()), StructField("task", StringType()), StructField("tries", IntegerType()),
     StructField("failed", BooleanType()), StructField("failed_at", TimestampType()),
     StructField("upstream_failed", BooleanType()), StructField("run_date", DateType())]
)
ALERT_SCHEMA = StructType(
    [StructField("deployment", StringType()), StructField("task", StringType()), StructField("tries", IntegerType()),
     StructField("failed_at", TimestampType()), StructField("blocked", LongType()), StructField("run_date", DateType())]
)


def alerts_from_tasks(tasks: DataFrame) -> DataFrame:
    """One alert per failed task: tries, time of its last failure and how
    many other tasks of the same deployment and day it blocked."""
    blockers = tasks.where("upstream_failed").select(
        F.col("deployment").alias("_d"), F.col("run_date").alias("_r"), F.col("task").alias("_t")
    )
    failed = tasks.where("failed")
    j = failed.join(
        blockers,
        (failed["deployment"] == blockers["_d"]) & (failed["run_date"] == blockers["_r"]) & (failed["task"] != blockers["_t"]),
        "left",
    )
    return j.groupBy("deployment", "task", "run_date", "tries", "failed_at").agg(
        F.countDistinct("_t").alias("blocked")
    )


def failed_task_alerts_stream(runs: DataFrame, lake: str) -> None:
    """Raise one alert per task that failed, from the run-log stream. The
    per-task aggregates (max, any) ignore repeated rows, so a row delivered
    twice changes nothing; alerts are keyed and replaced, never appended."""
    spark = runs.sparkSession
    failed = F.col("state") == "failed"
    tasks = runs.groupBy("deployment", "task", "run_date").agg(
        F.max("try_number").alias("tries"),
        F.max(failed).alias("failed"),
        F.max_by(F.when(failed, F.col("ended_at")), F.when(failed, F.col("try_number"))).alias("failed_at"),
        F.max(F.col("state") == "upstream_failed").alias("upstream_failed"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_partitions(batch, f"{lake}/tasks", ["deployment", "task", "run_date"], ["run_date"],
                                    TASK_STATE_SCHEMA)
        if not touched:
            return
        day_tasks = read_parquet(spark, f"{lake}/tasks", TASK_STATE_SCHEMA).where(partition_filter(touched, ["run_date"]))
        alerts = alerts_from_tasks(day_tasks)
        write_parquet(alerts.select(*ALERT_SCHEMA.fieldNames()), f"{lake}/alerts", partition_by=("run_date",),
                      overwrite="dynamic")

    run_until_caught_up(tasks, process, f"{lake}/_checkpoint")


TASK_RUNS_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField("deployment", StringType()), StructField("task", StringType()),
     StructField("run_date", DateType()), StructField("try_number", IntegerType()), StructField("state", StringType()),
     StructField("started_at", TimestampType()), StructField("ended_at", TimestampType()),
     StructField("rows_out", LongType()), StructField("worker", StringType())]
)


def stream_failed_task_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for tasks that failed, raised once each from the run-log stream."""
    lake = new_run_dir(spark, "stream_alerts")
    failed_task_alerts_stream(stream_table(spark, root, "task_runs", TASK_RUNS_SCHEMA), lake)
    out = try_read(spark, f"{lake}/alerts", ALERT_SCHEMA)
    if out is None:
        out = spark.createDataFrame([], ALERT_SCHEMA)
    return out.select("deployment", "task", "run_date", "tries", "failed_at", "blocked")


STREAM_DAILY_COUNTS_WITH_LATENESS_SQL = """
SELECT ingest_date, nullif(trim(coalesce(country, ''), ' '), '') AS country,
       count(*) FILTER (WHERE epoch_us(fetched_at) < epoch_us(CAST(ingest_date + 1 AS TIMESTAMP)) + CAST(21600000000 AS BIGINT))
         AS on_time_rows,
       count(*) FILTER (WHERE epoch_us(fetched_at) >= epoch_us(CAST(ingest_date + 1 AS TIMESTAMP)) + CAST(21600000000 AS BIGINT))
         AS late_rows
FROM brewery_records GROUP BY ALL
"""

STREAM_FAILED_TASK_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs),
t AS (SELECT deployment, task, run_date, max(try_number) AS tries, bool_or(state = 'failed') AS failed,
             arg_max(ended_at, try_number) FILTER (WHERE state = 'failed') AS failed_at,
             bool_or(state = 'upstream_failed') AS upf FROM r GROUP BY ALL)
SELECT f.deployment, f.task, f.run_date, f.tries, f.failed_at, count(DISTINCT b.task) AS blocked
FROM t f LEFT JOIN t b ON b.deployment = f.deployment AND b.run_date = f.run_date AND b.task <> f.task AND b.upf
WHERE f.failed GROUP BY ALL
"""

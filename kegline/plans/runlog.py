"""Jobs over the run log of the daily bronze, silver, gold chain. Identical
repeated log rows count once (the table reader drops them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions.time import seconds_between, utc_date
from kegline.sources import tables

CHAIN = ("bronze", "silver", "gold")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return tables.task_runs(spark, root)


def _attempt_order():
    """Order of attempts: highest try_number, then latest started_at (NULL last)."""
    return F.struct("try_number", "started_at")


def task_attempt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome of each task per deployment and day: attempts, final
    state, whether any attempt succeeded, busy time and first/last times."""
    runs = _runs(spark, root)
    has_times = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    return runs.groupBy("deployment", "task", "run_date").agg(
        F.count_if(F.col("try_number") >= 1).alias("attempts"),
        F.max_by("state", _attempt_order()).alias("final_state"),
        F.max(F.col("state") == "success").alias("succeeded"),
        F.coalesce(F.sum(F.when(has_times, seconds_between("started_at", "ended_at"))), F.lit(0.0)).alias(
            "busy_seconds"
        ),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )


TASK_ATTEMPT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs)
SELECT deployment, task, run_date, count(*) FILTER (WHERE try_number >= 1) AS attempts,
       (list(state ORDER BY try_number DESC, started_at DESC NULLS LAST))[1] AS final_state,
       bool_or(state = 'success') AS succeeded,
       coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6), 0) AS busy_seconds,
       min(started_at) AS first_start, max(ended_at) AS last_end
FROM r GROUP BY ALL
"""


def retry_rate_by_task(spark: SparkSession, root: str) -> DataFrame:
    """Per task: runs (deployment-days with an attempt), how many needed a
    retry, failed for good or were blocked upstream, and the retry rate."""
    runs = _runs(spark, root)
    pairs = runs.groupBy("task", "deployment", "run_date").agg(
        F.max(F.col("try_number") >= 1).alias("ran"),
        F.max(F.col("try_number") >= 2).alias("retried"),
        F.max(F.col("state") == "success").alias("ok"),
        F.max(F.col("state") == "upstream_failed").alias("blocked"),
    )
    agg = pairs.groupBy("task").agg(
        F.count_if("ran").alias("runs"),
        F.count_if(F.col("ran") & F.col("retried")).alias("retried"),
        F.count_if(F.col("ran") & ~F.col("ok")).alias("failed"),
        F.count_if("blocked").alias("upstream_failed"),
    )
    return agg.withColumn(
        "retry_rate", F.when(F.col("runs") > 0, F.col("retried") / F.col("runs"))
    )


RETRY_RATE_BY_TASK_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs),
p AS (SELECT task, deployment, run_date, bool_or(try_number >= 1) AS ran, bool_or(try_number >= 2) AS retried,
             bool_or(state = 'success') AS ok, bool_or(state = 'upstream_failed') AS blocked FROM r GROUP BY ALL)
SELECT task, count(*) FILTER (WHERE ran) AS runs, count(*) FILTER (WHERE ran AND retried) AS retried,
       count(*) FILTER (WHERE ran AND NOT ok) AS failed, count(*) FILTER (WHERE blocked) AS upstream_failed,
       CASE WHEN count(*) FILTER (WHERE ran) > 0
            THEN (count(*) FILTER (WHERE ran AND retried)) / (count(*) FILTER (WHERE ran)) END AS retry_rate
FROM p GROUP BY task
"""


def run_duration_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile attempt duration per task and
    worker (bounded-memory sketches), with exact count and maximum."""
    runs = _runs(spark, root).where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    d = runs.select("task", "worker", seconds_between("started_at", "ended_at").alias("d"))
    agg = d.groupBy("task", "worker").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("d", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_p"),
        F.max("d").alias("max_seconds"),
    )
    return agg.select("task", "worker", "attempts", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                      "max_seconds")


def runs_crossing_midnight(spark: SparkSession, root: str) -> DataFrame:
    """Attempts ending on a later UTC day than they started, or starting on a
    day other than their run date."""
    runs = _runs(spark, root).where(F.col("started_at").isNotNull())
    mismatch = utc_date("started_at") != F.col("run_date")
    crosses = F.coalesce(utc_date("ended_at") > utc_date("started_at"), F.lit(False))
    out = runs.select(
        "run_id", "deployment", "task", "run_date", "started_at", "ended_at",
        mismatch.alias("start_date_mismatch"), crosses.alias("crosses_midnight"),
    )
    return out.where(F.col("start_date_mismatch") | F.col("crosses_midnight"))


RUNS_CROSSING_MIDNIGHT_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs WHERE started_at IS NOT NULL),
f AS (SELECT run_id, deployment, task, run_date, started_at, ended_at,
             CAST(started_at AT TIME ZONE 'UTC' AS DATE) <> run_date AS start_date_mismatch,
             coalesce(CAST(ended_at AT TIME ZONE 'UTC' AS DATE) > CAST(started_at AT TIME ZONE 'UTC' AS DATE), false)
               AS crosses_midnight FROM r)
SELECT * FROM f WHERE start_date_mismatch OR crosses_midnight
"""


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a deployment's chain
    did not complete (gold never succeeded). Works on one row per
    (deployment, day), so the window is bounded by the calendar."""
    runs = _runs(spark, root)
    days = runs.groupBy("deployment", "run_date").agg(
        F.max((F.col("task") == "gold") & (F.col("state") == "success")).alias("done")
    )
    open_days = days.where(~F.col("done"))
    idx = F.row_number().over(Window.partitionBy("deployment").orderBy("run_date"))
    islands = open_days.withColumn("_g", F.date_sub("run_date", idx))
    return islands.groupBy("deployment", "_g").agg(
        F.min("run_date").alias("streak_start"), F.max("run_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_g")


FAILURE_STREAKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs),
d AS (SELECT deployment, run_date, bool_or(task = 'gold' AND state = 'success') AS done FROM r GROUP BY ALL),
o AS (SELECT deployment, run_date,
             run_date - CAST(row_number() OVER (PARTITION BY deployment ORDER BY run_date) AS INTEGER) AS g
      FROM d WHERE NOT done)
SELECT deployment, min(run_date) AS streak_start, max(run_date) AS streak_end, count(*) AS days
FROM o GROUP BY deployment, g
"""


def pending_refresh_days(spark: SparkSession, root: str) -> DataFrame:
    """Per deployment and day: the first chain step to rerun, its last state
    and attempts; days whose three steps all succeeded are omitted."""
    runs = _runs(spark, root)
    aggs = []
    for t in CHAIN:
        is_t = F.col("task") == t
        aggs += [
            F.max(is_t & (F.col("state") == "success")).alias(f"{t}_ok"),
            F.max_by(F.when(is_t, F.col("state")), F.when(is_t, _attempt_order())).alias(f"{t}_state"),
            F.count_if(is_t & (F.col("try_number") >= 1)).alias(f"{t}_attempts"),
        ]
    per_day = runs.groupBy("deployment", "run_date").agg(*aggs)
    restart = F.when(~F.col("bronze_ok"), "bronze").when(~F.col("silver_ok"), "silver").when(~F.col("gold_ok"), "gold")

    def pick(suffix: str):
        return (
            F.when(restart == "bronze", F.col(f"bronze_{suffix}"))
            .when(restart == "silver", F.col(f"silver_{suffix}"))
            .otherwise(F.col(f"gold_{suffix}"))
        )

    out = per_day.select(
        "deployment", "run_date", restart.alias("restart_task"),
        pick("state").alias("last_state"), pick("attempts").cast("long").alias("attempts"),
    )
    return out.where(F.col("restart_task").isNotNull())


PENDING_REFRESH_DAYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs),
d AS (SELECT DISTINCT deployment, run_date FROM r),
t AS (SELECT deployment, run_date, task, bool_or(state = 'success') AS ok,
             (list(state ORDER BY try_number DESC, started_at DESC NULLS LAST))[1] AS last_state,
             count(*) FILTER (WHERE try_number >= 1) AS attempts FROM r GROUP BY ALL),
c AS (SELECT d.deployment, d.run_date,
        CASE WHEN NOT coalesce(b.ok, false) THEN 'bronze' WHEN NOT coalesce(s.ok, false) THEN 'silver'
             WHEN NOT coalesce(g.ok, false) THEN 'gold' END AS restart_task, b, s, g
      FROM d LEFT JOIN t b ON b.deployment = d.deployment AND b.run_date = d.run_date AND b.task = 'bronze'
             LEFT JOIN t s ON s.deployment = d.deployment AND s.run_date = d.run_date AND s.task = 'silver'
             LEFT JOIN t g ON g.deployment = d.deployment AND g.run_date = d.run_date AND g.task = 'gold')
SELECT deployment, run_date, restart_task,
       CASE restart_task WHEN 'bronze' THEN b.last_state WHEN 'silver' THEN s.last_state ELSE g.last_state END
         AS last_state,
       coalesce(CASE restart_task WHEN 'bronze' THEN b.attempts WHEN 'silver' THEN s.attempts
                ELSE g.attempts END, 0) AS attempts
FROM c WHERE restart_task IS NOT NULL
"""


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside the archive's date span with no raw records, with what the
    run log says about the bronze step on that day (all deployments)."""
    records = tables.brewery_records(spark, root)
    span = records.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi"))
    all_days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    present = records.select(F.col("ingest_date").alias("missing_date")).distinct()
    missing = all_days.join(present, "missing_date", "left_anti")
    bronze = _runs(spark, root).where(F.col("task") == "bronze")
    per_day = bronze.groupBy(F.col("run_date").alias("missing_date")).agg(
        F.count_if(F.col("try_number") >= 1).alias("bronze_attempts"),
        F.count_if((F.col("try_number") >= 1) & (F.col("state") == "success")).alias("bronze_successes"),
        F.countDistinct("deployment").alias("deployments"),
    )
    out = missing.join(per_day, "missing_date", "left")
    return out.select(
        "missing_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ("bronze_attempts", "bronze_successes", "deployments")]
    )


MISSING_SNAPSHOT_DAYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_runs WHERE task = 'bronze'),
s AS (SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS DATE) AS d
      FROM brewery_records),
m AS (SELECT d FROM s WHERE d NOT IN (SELECT DISTINCT ingest_date FROM brewery_records))
SELECT m.d AS missing_date,
       count(r.run_id) FILTER (WHERE r.try_number >= 1) AS bronze_attempts,
       count(r.run_id) FILTER (WHERE r.try_number >= 1 AND r.state = 'success') AS bronze_successes,
       count(DISTINCT r.deployment) AS deployments
FROM m LEFT JOIN r ON r.run_date = m.d GROUP BY m.d
"""

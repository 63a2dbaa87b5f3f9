"""Data-quality jobs over the daily snapshots of the raw archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kegline.operators import quality as Q
from kegline.operators.conform import curate
from kegline.operators.joins import join_small
from kegline.schema import CHECK_SCHEMA, DIRECTORY_SCHEMA
from kegline.sources import tables
from kegline.sources.lake import new_run_dir, read_parquet, write_parquet
from kegline.sources.snapshot_sql import SNAPSHOT_CTES
from kegline.sources.snapshots import day_snapshots

REQUIRED_KEYS = ("id", "country", "state")

DAILY_CURATED_SCHEMA = StructType(DIRECTORY_SCHEMA.fields + [StructField("ingest_date", DateType())])
DAILY_CHECK_SCHEMA = StructType(CHECK_SCHEMA.fields + [StructField("ingest_date", DateType())])
CHECK_COLUMNS = ["ingest_date", "check", "subject", "observed", "passed"]


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return day_snapshots(tables.brewery_records(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Per day, raw records of the kept snapshot lacking each required key
    (NULL only; '' and blanks are values), counted before any filling."""
    return Q.check_not_null(_snapshots(spark, root), REQUIRED_KEYS, by=["ingest_date"]).select(*CHECK_COLUMNS)


CHECK_NOT_NULL_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT ingest_date, 'not_null' AS "check", subject, observed, observed = 0 AS passed FROM (
  SELECT ingest_date, unnest(['id', 'country', 'state']) AS subject,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE country IS NULL),
                 count(*) FILTER (WHERE state IS NULL)]) AS observed
  FROM snapshots GROUP BY ingest_date)
"""


def curated_day_counts(snapshots: DataFrame, uri: str) -> DataFrame:
    """Write the curated rows of every snapshot day (a daily curated archive
    partitioned by day) and count the rows read back per day."""
    spark = snapshots.sparkSession
    write_parquet(curate(snapshots, keep=("ingest_date",)), uri, partition_by=("ingest_date",), overwrite="dynamic")
    back = read_parquet(spark, uri, DAILY_CURATED_SCHEMA)
    return back.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("curated_rows"))


def _row_count_checks(snaps: DataFrame, uri: str, subject: Column | None = None) -> DataFrame:
    raw = snaps.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    cur = curated_day_counts(snaps, uri)
    j = raw.join(cur, "ingest_date", "full")
    observed = (F.coalesce("curated_rows", F.lit(0)) - F.coalesce("raw_rows", F.lit(0))).cast("long")
    subj = subject if subject is not None else F.date_format("ingest_date", "yyyy-MM-dd")
    return j.select(
        "ingest_date", F.lit("row_count_preserved").alias("check"), subj.alias("subject"),
        observed.alias("observed"), (observed == 0).alias("passed"),
    )


def check_row_count_preserved(spark: SparkSession, root: str) -> DataFrame:
    """Per day, curated rows read back minus raw snapshot rows (0 when
    conforming and cleaning keep every row)."""
    snaps = _snapshots(spark, root)
    return _row_count_checks(snaps, f"{new_run_dir(spark, 'row_count_check')}/silver_daily")


CHECK_ROW_COUNT_PRESERVED_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT DISTINCT ingest_date, 'row_count_preserved' AS "check", strftime(ingest_date, '%Y-%m-%d') AS subject,
       CAST(0 AS BIGINT) AS observed, true AS passed
FROM snapshots
"""


def quality_report(spark: SparkSession, root: str, min_rows: int = 200, block_on_failure: bool = False) -> DataFrame:
    """Six checks per snapshot day: NULL id, country and state; rows kept by
    cleaning; more than ``min_rows`` rows; and rows whose type, exactly as
    stored, is not a known type code. Written as a report table per day. With
    ``block_on_failure``, a check of the snapshots that fails stops the job before
    it writes curated rows."""
    snaps = _snapshots(spark, root)
    run = new_run_dir(spark, "quality_report")
    types = tables.brewery_types(spark, root).select(F.col("type_code").alias("brewery_type"), F.lit(True).alias("_known"))
    typed = join_small(snaps.select("ingest_date", "brewery_type"), types, "brewery_type", "left")
    per_day = snaps.groupBy("ingest_date").agg(
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in REQUIRED_KEYS],
        F.count(F.lit(1)).alias("rows"),
    )
    unknown = typed.groupBy("ingest_date").agg(
        F.count_if(F.col("brewery_type").isNotNull() & F.col("_known").isNull()).alias("unknown")
    )
    base = per_day.join(unknown, "ingest_date")
    items = [F.struct(F.lit("not_null").alias("check"), F.lit(k).alias("subject"),
                      F.col(f"null_{k}").cast("long").alias("observed")) for k in REQUIRED_KEYS]
    items.append(F.struct(F.lit("min_rows").alias("check"), F.lit("snapshot").alias("subject"),
                          F.col("rows").cast("long").alias("observed")))
    items.append(F.struct(F.lit("known_type").alias("check"), F.lit("brewery_type").alias("subject"),
                          F.col("unknown").cast("long").alias("observed")))
    stacked = base.select("ingest_date", F.inline(F.array(*items)))
    stacked = stacked.withColumn(
        "passed", F.when(F.col("check") == "min_rows", F.col("observed") > min_rows).otherwise(F.col("observed") == 0)
    ).select(*CHECK_COLUMNS)
    if block_on_failure and (failed := stacked.where("not passed").first()):
        raise ValueError(f"quality check failed: {failed.asDict()}")
    preserved = _row_count_checks(snaps, f"{run}/silver_daily", F.lit("silver"))
    report = stacked.unionByName(preserved)
    write_parquet(report, f"{run}/quality_report", partition_by=("ingest_date",), overwrite="dynamic")
    return read_parquet(spark, f"{run}/quality_report", DAILY_CHECK_SCHEMA).select(*CHECK_COLUMNS)


QUALITY_REPORT_SQL = f"""
WITH {SNAPSHOT_CTES},
d AS (SELECT ingest_date, count(*) FILTER (WHERE id IS NULL) AS ni, count(*) FILTER (WHERE country IS NULL) AS nc,
             count(*) FILTER (WHERE state IS NULL) AS ns, count(*) AS n,
             count(*) FILTER (WHERE brewery_type IS NOT NULL
                              AND brewery_type NOT IN (SELECT type_code FROM brewery_types)) AS unknown
      FROM snapshots GROUP BY ingest_date),
u AS (SELECT ingest_date, unnest(['not_null', 'not_null', 'not_null', 'row_count_preserved', 'min_rows', 'known_type'])
               AS "check",
             unnest(['id', 'country', 'state', 'silver', 'snapshot', 'brewery_type']) AS subject,
             unnest([ni, nc, ns, 0, n, unknown]) AS observed FROM d)
SELECT ingest_date, "check", subject, observed,
       CASE WHEN "check" = 'min_rows' THEN observed > 200 ELSE observed = 0 END AS passed FROM u
"""

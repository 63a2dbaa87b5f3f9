"""The daily layered refresh: curated (silver) and aggregate (gold) tables,
their mirrored publish, the per-day backfill and a restartable resume."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from kegline.operators.aggregate import as_partition_keys
from kegline.operators.conform import curate
from kegline.operators.publish import fingerprint, write_mirrored
from kegline.schema import DIRECTORY_SCHEMA, GOLD_KEYS, GOLD_SCHEMA, LOCATION_KEYS
from kegline.sources import tables
from kegline.sources.lake import new_run_dir, read_parquet, write_parquet
from kegline.sources.snapshot_sql import CLEAN_COUNTRY_SQL, CLEAN_STATE_SQL, SNAPSHOT_CTES
from kegline.sources.snapshots import day_snapshots, latest_day, snapshot_of_day

REQUIRED_KEYS = ("id", "country", "state")

DAILY_GOLD_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField("ingest_date", DateType())])
DAILY_GOLD_COLUMNS = ["ingest_date", *GOLD_KEYS, "brewery_count"]


def publish_curated(snapshot: DataFrame, uri: str, report_uri: str | None = None,
                    block_on_failure: bool = False) -> DataFrame:
    """Conform and clean one snapshot and write it as the curated table,
    partitioned by country and state and replacing the whole table (so
    partitions that vanished are removed).

    NULL keys before filling and the raw rows are counted during the write
    itself, and compared with the rows read back; with ``report_uri`` the
    checks are stored. With ``block_on_failure`` a NULL key stops the write, and
    rows missing from the written table are an error."""
    spark = snapshot.sparkSession
    raw_obs = Observation("raw")
    # Columns are addressed by position: raw input may hold names that differ
    # only in case ('Country'), which name resolution would find ambiguous.
    names = snapshot.columns
    positional = snapshot.toDF(*[f"_c{i}" for i in range(len(names))])

    def is_null(key: str):
        return F.col(f"_c{names.index(key)}").isNull() if key in names else F.lit(True)

    raw = positional.observe(
        raw_obs, F.count(F.lit(1)).alias("rows"), *[F.count_if(is_null(k)).alias(f"null_{k}") for k in REQUIRED_KEYS]
    ).toDF(*names)
    if block_on_failure:
        nulls = positional.agg(*[F.count_if(is_null(k)).alias(k) for k in REQUIRED_KEYS]).first()
        if any(nulls[k] for k in REQUIRED_KEYS):
            raise ValueError(f"not-null check failed: {nulls.asDict()}")
    write_parquet(curate(raw), uri, partition_by=LOCATION_KEYS, overwrite="static")
    back = read_parquet(spark, uri, DIRECTORY_SCHEMA)
    if not (report_uri or block_on_failure):
        return back
    r = raw_obs.get
    lost = back.count() - int(r["rows"])
    if report_uri:
        checks = [("not_null", k, int(r[f"null_{k}"])) for k in REQUIRED_KEYS]
        checks.append(("row_count_preserved", "silver", lost))
        report = spark.createDataFrame(checks, "check string, subject string, observed long")
        write_parquet(report.withColumn("passed", F.col("observed") == 0), report_uri)
    if block_on_failure and lost:
        raise ValueError(f"the curated table has {lost} rows more than the snapshot")
    return back


def bronze_to_silver(spark: SparkSession, root: str, run_date: _dt.date | str | None = None, lake: str | None = None) -> DataFrame:
    """Conform and clean one day's raw snapshot (default: the latest day) and
    publish it in ``lake`` (default: a new folder) as the curated table partitioned
    by country and state; returns the table as read back (country or state ''
    reads back as NULL)."""
    records = tables.brewery_records(spark, root)
    day = run_date if run_date is not None else latest_day(records)
    run = lake or new_run_dir(spark, "bronze_to_silver")
    return publish_curated(
        snapshot_of_day(records, day), f"{run}/silver/breweries_per_location", f"{run}/reports/silver_checks"
    )


BRONZE_TO_SILVER_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(brewery_type, '') AS brewery_type,
       coalesce(address_1, '') AS address_1, coalesce(address_2, '') AS address_2, coalesce(address_3, '') AS address_3,
       coalesce(city, '') AS city, coalesce(state_province, '') AS state_province,
       coalesce(postal_code, '') AS postal_code, {CLEAN_COUNTRY_SQL} AS country,
       CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
       coalesce(phone, '') AS phone, coalesce(website_url, '') AS website_url, {CLEAN_STATE_SQL} AS state,
       coalesce(street, '') AS street
FROM latest
"""


def aggregate_curated(silver: DataFrame) -> DataFrame:
    """Gold counts from the stored curated table."""
    return silver.groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("brewery_count"))


def silver_to_gold(spark: SparkSession, root: str, run_date: _dt.date | str | None = None, lake: str | None = None) -> DataFrame:
    """Count the run date's curated breweries per country, state and type and
    publish the unpartitioned aggregate to a primary and a mirror root in
    ``lake`` (default: a new folder); it is an error if the two differ.
    The curated table is read with its explicit schema, so partition values
    keep their text."""
    records = tables.brewery_records(spark, root)
    day = run_date if run_date is not None else latest_day(records)
    run = lake or new_run_dir(spark, "silver_to_gold")
    publish_curated(snapshot_of_day(records, day), f"{run}/silver/breweries_per_location")
    silver = read_parquet(spark, f"{run}/silver/breweries_per_location", DIRECTORY_SCHEMA)
    targets = [f"{run}/primary/gold/breweries_per_type_location", f"{run}/mirror/gold/breweries_per_type_location"]
    write_mirrored(aggregate_curated(silver), targets, lambda df, uri: write_parquet(df, uri))
    prints = [fingerprint(read_parquet(spark, t, GOLD_SCHEMA)).first() for t in targets]
    if prints[0] != prints[1]:
        raise RuntimeError(f"{targets[1]} differs from {targets[0]}")
    return read_parquet(spark, targets[0], GOLD_SCHEMA)


SILVER_TO_GOLD_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state,
       coalesce(brewery_type, '') AS brewery_type, count(*) AS brewery_count
FROM latest GROUP BY ALL
"""


def publish_mirrored(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest day's curated and aggregate tables under a primary
    and a mirror root, then read every copy back: row counts and whether each
    copy holds the same multiset of rows as the other root's copy."""
    records = tables.brewery_records(spark, root)
    run = new_run_dir(spark, "publish_mirrored")
    roots = {"primary": f"{run}/primary", "mirror": f"{run}/mirror"}
    curated = curate(snapshot_of_day(records, latest_day(records)))
    write_mirrored(curated, [f"{r}/silver" for r in roots.values()],
                   lambda df, uri: write_parquet(df, uri, partition_by=LOCATION_KEYS))
    silver = read_parquet(spark, f"{roots['primary']}/silver", DIRECTORY_SCHEMA)
    write_mirrored(aggregate_curated(silver), [f"{r}/gold" for r in roots.values()],
                   lambda df, uri: write_parquet(df, uri))
    prints = []
    for name, r in roots.items():
        for dataset, path, schema in (("curated", "silver", DIRECTORY_SCHEMA), ("aggregate", "gold", GOLD_SCHEMA)):
            fp = fingerprint(read_parquet(spark, f"{r}/{path}", schema)).first()
            prints.append((name, dataset, fp["rows"], (fp["rows"], fp["h1"], fp["h2"])))
    other = {("primary", d): ("mirror", d) for d in ("curated", "aggregate")}
    other.update({v: k for k, v in other.items()})
    by_key = {(n, d): p for n, d, _, p in prints}
    rows = [(n, d, int(c), by_key[(n, d)] == by_key[other[(n, d)]]) for n, d, c, _ in prints]
    return spark.createDataFrame(rows, "root string, dataset string, row_count long, content_hash_equal boolean")


def gold_by_day(snapshots: DataFrame) -> DataFrame:
    """(ingest_date, country, state, brewery_type, brewery_count) for every
    day in ``snapshots``, counted as the curated table reads back."""
    curated = curate(snapshots, keep=("ingest_date",))
    keyed = as_partition_keys(curated.select("ingest_date", *GOLD_KEYS), LOCATION_KEYS)
    return keyed.groupBy("ingest_date", *GOLD_KEYS).agg(F.count(F.lit(1)).alias("brewery_count"))


def write_daily_gold(snapshots: DataFrame, uri: str) -> None:
    """Write one aggregate folder per day present in ``snapshots``, replacing
    those days only."""
    write_parquet(gold_by_day(snapshots), uri, partition_by=("ingest_date",), overwrite="dynamic")


def read_daily_gold(spark: SparkSession, uri: str) -> DataFrame:
    return read_parquet(spark, uri, DAILY_GOLD_SCHEMA).select(*DAILY_GOLD_COLUMNS)


def gold_backfill_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the per-country, state and type counts for every snapshot day
    in one pass over the archive, one aggregate folder per day."""
    uri = f"{new_run_dir(spark, 'gold_backfill')}/gold_daily"
    write_daily_gold(day_snapshots(tables.brewery_records(spark, root)), uri)
    return read_daily_gold(spark, uri)


GOLD_BACKFILL_ALL_DAYS_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT ingest_date, {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state,
       coalesce(brewery_type, '') AS brewery_type, count(*) AS brewery_count
FROM snapshots GROUP BY ALL
"""


def _ledger_days(spark: SparkSession, uri: str) -> set:
    try:
        return {r[0] for r in spark.read.parquet(uri).select("day").distinct().collect()}
    except AnalysisException:
        return set()


def resume_refresh(records: DataFrame, runs: DataFrame, deployment: str, lake: str, days_per_batch: int | None = None) -> None:
    """Run the daily aggregate refresh until every archive day is finished.

    Days without a successful gold run in the run log for ``deployment`` go
    first, then any other day still missing from the completion ledger. Each
    batch of days is written to folders of its own and counts only once the
    ledger names them, so a day is replaced whole or not at all: a stop at any
    point loses no finished day, leaves none half written, and a restart skips
    those that are finished."""
    spark = records.sparkSession
    ledger, gold = f"{lake}/ledger", f"{lake}/gold_daily"
    done = runs.where((F.col("deployment") == deployment) & (F.col("task") == "gold") & (F.col("state") == "success"))
    done_days = {r[0] for r in done.select("run_date").distinct().collect()}
    all_days = sorted(r[0] for r in records.select("ingest_date").distinct().collect())
    finished = _ledger_days(spark, ledger)
    pending = [d for d in all_days if d not in finished]
    pending.sort(key=lambda d: (d in done_days, d))
    size = days_per_batch or max(1, len(pending))
    for at in range(0, len(pending), size):
        batch, run = pending[at:at + size], uuid.uuid4().hex
        counts = gold_by_day(day_snapshots(records.where(F.col("ingest_date").isin(batch)))).withColumn("run", F.lit(run))
        write_parquet(counts, gold, partition_by=("ingest_date", "run"), overwrite="dynamic")
        spark.createDataFrame([(d, run) for d in batch], _LEDGER).write.mode("append").parquet(ledger)


_LEDGER = "day date, run string"


def read_finished_days(spark: SparkSession, lake: str) -> DataFrame:
    """The aggregates of the days that the ledger of ``lake`` names."""
    ledger = spark.read.schema(_LEDGER).parquet(f"{lake}/ledger")  # one row per calendar day
    finished = ledger.groupBy(F.col("day").alias("ingest_date")).agg(F.min("run").alias("run"))
    schema = StructType(DAILY_GOLD_SCHEMA.fields + [StructField("run", StringType())])
    rows = read_parquet(spark, f"{lake}/gold_daily", schema)
    return rows.join(F.broadcast(finished), ["ingest_date", "run"], "left_semi").select(*DAILY_GOLD_COLUMNS)


def resume_refresh_after_stop(spark: SparkSession, root: str, deployment: str | None = None, lake: str | None = None) -> DataFrame:
    """Restart the daily refresh after a stop, in ``lake`` (default: a new
    folder): days whose gold step did not succeed are processed first and every
    day ends with its aggregate."""
    runs = tables.task_runs(spark, root)
    if deployment is None:
        deployment = runs.agg(F.min("deployment")).first()[0]
    lake = lake or new_run_dir(spark, "resume_refresh")
    resume_refresh(tables.brewery_records(spark, root), runs, deployment, lake)
    return read_finished_days(spark, lake)

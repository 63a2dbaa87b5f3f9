"""Removing breweries from every layer and day of a stored lake, on request.

Each layer is a table with one folder per day. Days that hold a removed id are written
without it to the side first; then the lake's journal names them, and only then do they
take the old files' place. A job that stops in between is finished by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kegline.operators.conform import curate
from kegline.operators.joins import BROADCAST_MAX_ROWS, join_small
from kegline.plans.silver import DAILY_GOLD_SCHEMA, gold_by_day
from kegline.schema import DIRECTORY_SCHEMA, GOLD_KEYS, LOCATION_KEYS, RECORDS_SCHEMA
from kegline.sources import tables
from kegline.sources.commits import new_run
from kegline.sources.lake import new_run_dir, read_parquet, stored, write_parquet
from kegline.sources.snapshot_sql import SNAPSHOT_CTES
from kegline.sources.snapshots import latest_day, latest_snapshot, snapshot_of_day

DAY = "ingest_date"
SCHEMAS = {
    "raw": RECORDS_SCHEMA,
    "curated": StructType([*DIRECTORY_SCHEMA.fields, StructField(DAY, DateType())]),
    "aggregate": DAILY_GOLD_SCHEMA,
}
_JOURNAL = "run string, done boolean, layer string, ingest_date date, rows long"


def _folders(layer: str) -> tuple[str, ...]:
    return LOCATION_KEYS if layer == "curated" else ()


def store_layers(records: DataFrame, lake: str) -> None:
    """Store the raw archive by day, and the latest day's curated table and counts.
    Records without a day are left out."""
    snapshot = snapshot_of_day(records, latest_day(records))
    write_parquet(records.select(*RECORDS_SCHEMA.fieldNames()).where(F.col(DAY).isNotNull()), f"{lake}/raw", [DAY])
    write_parquet(curate(snapshot, keep=(DAY,)), f"{lake}/curated", [DAY, *LOCATION_KEYS])
    write_parquet(gold_by_day(snapshot), f"{lake}/aggregate", [DAY])


def read_layer(spark: SparkSession, lake: str, layer: str) -> DataFrame:
    """``raw``, ``curated`` or ``aggregate``, all days."""
    return read_parquet(spark, f"{lake}/{layer}", SCHEMAS[layer])


def _journal(spark: SparkSession, lake: str) -> list:
    """Entries of erasures that were staged but not finished: a few rows per stop."""
    try:
        entries = spark.read.schema(_JOURNAL).parquet(f"{lake}/erasures")
    except AnalysisException:  # no erasure yet
        return []
    return entries.join(entries.where("done").select("run"), "run", "left_anti").collect()


def _note(spark: SparkSession, lake: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, _JOURNAL).coalesce(1).write.mode("append").parquet(f"{lake}/erasures")


def finish_erasures(spark: SparkSession, lake: str) -> None:
    """Put staged days in place; repeating it gives the same lake."""
    pending = _journal(spark, lake)
    for run in sorted({e["run"] for e in pending}):
        for layer in SCHEMAS:
            days = {e[DAY]: e["rows"] for e in pending if e["run"] == run and e["layer"] == layer}
            left = [d for d, rows in days.items() if rows]
            staged = lambda: read_parquet(spark, f"{lake}/staged/{run}/{layer}", SCHEMAS[layer])
            if left and not _folders(layer):
                write_parquet(staged().where(F.col(DAY).isin(left)), f"{lake}/{layer}", [DAY], overwrite="dynamic", rebalance=False)
            # Whole days are replaced where folders below them, or all of their rows, may be gone.
            for day in days if _folders(layer) else days.keys() - set(left):
                rows = staged().where(F.col(DAY) == F.lit(day)) if left else spark.createDataFrame([], SCHEMAS[layer])
                write_parquet(rows.drop(DAY), f"{lake}/{layer}/{DAY}={day}", _folders(layer), rebalance=False)
        _note(spark, lake, [(run, True, None, None, None)])


def erase_breweries(ids: DataFrame, lake: str) -> DataFrame:
    """Remove all rows with one of ``ids`` (a column ``id``, exact text) from the lake
    and count the rest anew.

    Rows whose id is NULL or empty stay, and so do the files of days without such rows.
    It is an error if a layer still holds a removed id afterwards. Returns (layer,
    ingest_date, records_before, records_after); for counts, their sum."""
    spark = ids.sparkSession
    finish_erasures(spark, lake)
    ids = stored(ids.select("id").where("id is not null and id != ''").distinct(), "erasure")
    flagged = ids.withColumn("_gone", F.lit(True))

    def held(layer: str) -> DataFrame:
        rows = join_small(read_layer(spark, lake, layer), flagged, "id", "left")
        return rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("before"), F.count_if(F.col("_gone").isNull()).alias("after")).withColumn("layer", F.lit(layer))

    found = [tuple(r) for layer in ("raw", "curated") for r in held(layer).select("layer", DAY, "before", "after").collect()]  # one row per day
    after = {(layer, day): left for layer, day, _, left in found}
    counted = read_layer(spark, lake, "aggregate").groupBy(DAY).agg(F.sum("brewery_count").alias("n")).collect()
    found += [("aggregate", r[DAY], r["n"], after.get(("curated", r[DAY]), 0)) for r in counted]
    due = [(layer, day, left) for layer, day, before, left in found if before != left]
    if due:
        run = new_run()
        staged = f"{lake}/staged/{run}"
        scattered = ids.count() > BROADCAST_MAX_ROWS  # only then does the join below move rows
        for layer in ("raw", "curated"):
            days = [d for at, d, _ in due if at == layer]
            kept = join_small(read_layer(spark, lake, layer).where(F.col(DAY).isin(days)), ids, "id", "left_anti")
            write_parquet(kept.select(*SCHEMAS[layer].fieldNames()), f"{staged}/{layer}", [DAY, *_folders(layer)], rebalance=scattered)
        rows = read_parquet(spark, f"{staged}/curated", SCHEMAS["curated"])
        write_parquet(rows.groupBy(*GOLD_KEYS, DAY).agg(F.count(F.lit(1)).alias("brewery_count")), f"{staged}/aggregate", [DAY])
        _note(spark, lake, [(run, False, *entry) for entry in due])
        finish_erasures(spark, lake)
        left = reduce(DataFrame.union, [read_layer(spark, lake, layer).select("id") for layer in ("raw", "curated")])
        if not join_small(left, ids, "id", "left_semi").isEmpty():
            raise RuntimeError(f"{lake} still holds removed breweries")
    return spark.createDataFrame(found, "layer string, ingest_date date, records_before long, records_after long")


def erase_breweries_from_lake(spark: SparkSession, root: str, ids: DataFrame | None = None, lake: str | None = None) -> DataFrame:
    """Erase ``ids`` (default: breweries that the latest snapshot lists as closed) from
    ``lake`` (default: a new one, stored from the record archive)."""
    records = tables.brewery_records(spark, root)
    if lake is None:
        lake = new_run_dir(spark, "erasure")
        store_layers(records, lake)
    if ids is None:
        ids = latest_snapshot(records).where("brewery_type = 'closed'").select("id")
    return erase_breweries(ids, lake)


ERASE_BREWERIES_FROM_LAKE_SQL = f"""
WITH {SNAPSHOT_CTES},
gone AS (SELECT DISTINCT id FROM latest WHERE brewery_type = 'closed' AND id <> ''),
r AS (SELECT 'raw' AS layer, ingest_date, id FROM brewery_records WHERE ingest_date IS NOT NULL
      UNION ALL SELECT l.layer, ingest_date, id FROM latest, (VALUES ('curated'), ('aggregate')) l(layer))
SELECT layer, ingest_date, count(*) AS records_before, count(*) - count(gone.id) AS records_after
FROM r LEFT JOIN gone ON r.id = gone.id GROUP BY ALL
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kegline.plans import history, silver
from kegline.schema import RECORDS_SCHEMA
from kegline.sources.lake import latest_version, list_layer_files, new_run_dir, read_parquet
from kegline.streaming import jobs, sinks
from kegline.streaming.sinks import in_partitions

from tests.conftest import assert_same_rows


def test_many_partitions_are_found_at_once(spark):
    parts = spark.range(6000).selectExpr("if(id = 0, null, concat('feed', id % 100)) feed", "date_add(DATE'2024-01-01', int(id / 100)) feed_day")
    wanted = [tuple(r) for r in parts.limit(3000).collect()]
    assert {tuple(r) for r in in_partitions(parts, wanted, ["feed", "feed_day"]).collect()} == set(wanted)


def _split_source(spark, root, name, parts, out_root):
    """Split a stored table into ``parts`` files under ``out_root/name.parquet``."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    shuffled = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [shuffled.where(F.col("_k") == i).drop("_k") for i in range(parts)]


def test_gold_stream_restart_in_any_order(spark, root01):
    pieces = _split_source(spark, root01, "brewery_records", 4, None)
    src = new_run_dir(spark, "stream_src")
    lake = new_run_dir(spark, "stream_lake")
    # first two pieces, stop; then the rest arrives and the job restarts
    for i, piece in enumerate(pieces):
        piece.write.mode("overwrite").parquet(f"{src}/brewery_records.parquet/part={i}")
        if i in (1, 3):
            stream = spark.readStream.schema(RECORDS_SCHEMA).parquet(f"{src}/brewery_records.parquet/*")
            jobs.snapshot_to_gold_stream(stream, lake)
    got = read_parquet(spark, f"{lake}/gold_daily", jobs.DAILY_GOLD_SCHEMA).select(
        "ingest_date", "country", "state", "brewery_type", "brewery_count"
    )
    assert_same_rows(got, silver.GOLD_BACKFILL_ALL_DAYS_SQL, root01)


def test_directory_stream_restart(spark, root01):
    pieces = _split_source(spark, root01, "brewery_records", 3, None)
    src = new_run_dir(spark, "stream_src")
    lake = new_run_dir(spark, "stream_lake")
    for i, piece in enumerate(pieces):
        piece.write.mode("overwrite").parquet(f"{src}/brewery_records.parquet/part={i}")
        stream = spark.readStream.schema(RECORDS_SCHEMA).parquet(f"{src}/brewery_records.parquet/*")
        jobs.directory_upsert_stream(stream, lake)
    from kegline.operators.history import with_presence

    current, _ = latest_version(spark, f"{lake}/current")
    got = with_presence(current)
    assert_same_rows(got, history.CURRENT_DIRECTORY_UPSERT_SQL, root01)


def _deliver(spark, src, number, rows, schema):
    """Write one delivery of a stream and return the stream over all of them."""
    spark.createDataFrame(rows, schema).write.parquet(f"{src}/part={number}")
    return spark.readStream.schema(schema).parquet(f"{src}/*")


def test_rows_without_id_hold_a_fetch_run_together(spark):
    day = dt.date(2026, 1, 5)
    row = lambda id, minute: tuple(
        {"id": id, "name": id, "ingest_date": day, "fetched_at": dt.datetime(2026, 1, 5, 8) + dt.timedelta(minutes=minute)}.get(f.name)
        for f in RECORDS_SCHEMA
    )
    lake = new_run_dir(spark, "stream_lake")
    stream = _deliver(spark, new_run_dir(spark, "stream_src"), 0, [row("a", 0), row(None, 50), row("b", 100)], RECORDS_SCHEMA)
    jobs.directory_upsert_stream(stream, lake)
    current, _ = latest_version(spark, f"{lake}/current")
    assert {r.id for r in current.collect()} == {"a", "b"}


def test_scan_refetched_as_empty_yields_nothing(spark):
    day, at = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 8)
    page = lambda fetch, number, body: (fetch, "f", day, number, 2, 200, at + dt.timedelta(minutes=fetch), body)
    src, lake = new_run_dir(spark, "stream_src"), new_run_dir(spark, "stream_lake")
    jobs.feed_ingest_stream(_deliver(spark, src, 0, [page(1, 1, '[{"id": "a"}]'), page(2, 2, "[]")], jobs.FEED_PAGES_SCHEMA), lake)
    assert [r.id for r in jobs.complete_feed_records(spark, lake).collect()] == ["a"]
    jobs.feed_ingest_stream(_deliver(spark, src, 1, [page(3, 1, "[]")], jobs.FEED_PAGES_SCHEMA), lake)
    assert jobs.complete_feed_records(spark, lake).collect() == []


def test_closed_days_are_written_once(spark):
    def rows(number, country):
        day = dt.date(2026, 1, number)
        known = {"id": "a", "country": country, "ingest_date": day, "fetched_at": dt.datetime(2026, 1, number, 8)}
        return [tuple(known.get(f.name) for f in RECORDS_SCHEMA)]

    src, lake = new_run_dir(spark, "stream_src"), new_run_dir(spark, "stream_lake")
    files = lambda: {f.path for f in list_layer_files(spark, f"{lake}/closed").collect()}
    jobs.daily_counts_with_lateness_stream(_deliver(spark, src, 0, rows(1, "X") + rows(4, "X"), RECORDS_SCHEMA), lake)
    first = files()
    jobs.daily_counts_with_lateness_stream(_deliver(spark, src, 1, rows(9, "X"), RECORDS_SCHEMA), lake)
    assert len(first) == 1 and first < files() and len(files()) == 2


def test_directory_state_is_written_as_it_was_merged(spark, monkeypatch):
    moved, write = [], sinks.write_parquet
    monkeypatch.setattr(sinks, "write_parquet", lambda df, uri, **how: moved.append(how["rebalance"]) or write(df, uri, **how))
    src, lake = new_run_dir(spark, "test_state_src"), new_run_dir(spark, "test_state")
    rows = spark.range(100).select(*[
        (F.lit(dt.date(2026, 6, 1)) if f.name == "ingest_date" else F.lit(dt.datetime(2026, 6, 1, 1)) if f.name == "fetched_at"
         else F.col("id").cast("string") if f.name == "id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in RECORDS_SCHEMA.fields])
    rows.write.parquet(src)
    jobs.directory_upsert_stream(spark.readStream.schema(RECORDS_SCHEMA).parquet(src), lake)
    assert moved == [False]
    assert list_layer_files(spark, f"{lake}/state").count() <= jobs.DAY_FILES
    assert latest_version(spark, f"{lake}/current")[0].count() == 100

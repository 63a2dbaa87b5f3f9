import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.plans import quality, raw, silver
from kegline.sources import tables
from kegline.sources.lake import new_run_dir
from kegline.sources.raw_json import read_json_lines, write_json_arrays
from kegline.sources.snapshots import day_snapshots

from tests.conftest import assert_same_rows, data_root, rows_of

CASES = [
    (silver, "bronze_to_silver", silver.BRONZE_TO_SILVER_SQL),
    (silver, "silver_to_gold", silver.SILVER_TO_GOLD_SQL),
    (silver, "gold_backfill_all_days", silver.GOLD_BACKFILL_ALL_DAYS_SQL),
    (silver, "resume_refresh_after_stop", silver.GOLD_BACKFILL_ALL_DAYS_SQL),
    (quality, "check_not_null", quality.CHECK_NOT_NULL_SQL),
    (quality, "check_row_count_preserved", quality.CHECK_ROW_COUNT_PRESERVED_SQL),
    (quality, "quality_report", quality.QUALITY_REPORT_SQL),
    (raw, "read_snapshot_json_lines", raw.RAW_SNAPSHOT_SQL),
    (raw, "read_snapshot_json_array", raw.RAW_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, mod, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(mod, name)(spark, root), sql, root)


def test_publish_mirrored(spark, root01):
    got = {(r["root"], r["dataset"]): r for r in silver.publish_mirrored(spark, root01).collect()}
    assert set(got) == {(a, b) for a in ("primary", "mirror") for b in ("curated", "aggregate")}
    assert all(r["content_hash_equal"] for r in got.values())
    assert got[("primary", "curated")]["row_count"] == got[("mirror", "curated")]["row_count"]
    snap = silver.bronze_to_silver(spark, root01).count()
    assert got[("primary", "curated")]["row_count"] == snap


def test_silver_rerun_replaces_whole_table(spark, root01):
    records = tables.brewery_records(spark, root01)
    uri = new_run_dir(spark, "silver_test") + "/silver"
    from kegline.sources.snapshots import snapshot_of_day

    first = Counter(rows_of(silver.publish_curated(snapshot_of_day(records, dt.date(2026, 6, 1)), uri)))
    again = Counter(rows_of(silver.publish_curated(snapshot_of_day(records, dt.date(2026, 6, 1)), uri)))
    assert again == first and sum(first.values()) > 0
    # a day without rows empties the table: vanished partitions are removed
    empty = silver.publish_curated(snapshot_of_day(records, dt.date(1999, 1, 1)), uri)
    assert empty.count() == 0


def test_backfill_rerun_changes_one_day_only(spark, root01):
    records = tables.brewery_records(spark, root01)
    uri = new_run_dir(spark, "backfill_test") + "/gold"
    snaps = day_snapshots(records)
    silver.write_daily_gold(snaps, uri)
    before = Counter(rows_of(silver.read_daily_gold(spark, uri)))
    day = dt.date(2026, 6, 3)
    silver.write_daily_gold(snaps.where(F.col("ingest_date") == F.lit(day)), uri)
    after = Counter(rows_of(silver.read_daily_gold(spark, uri)))
    assert after == before


def test_resume_after_any_stop(spark, root01):
    records = tables.brewery_records(spark, root01)
    runs = tables.task_runs(spark, root01)
    expected = Counter(rows_of(silver.gold_backfill_all_days(spark, root01)))
    lake = new_run_dir(spark, "resume_test")
    # stopped after some days, and once more after a batch was written but not yet in the ledger
    silver.resume_refresh(records.where("ingest_date < '2026-06-05'"), runs, "dir-feed-000-a", lake, days_per_batch=3)
    half = silver.gold_by_day(day_snapshots(records.where("ingest_date < '2026-06-08'"))).withColumn("run", F.lit("stopped"))
    half.write.mode("append").partitionBy("ingest_date", "run").parquet(f"{lake}/gold_daily")
    silver.resume_refresh(records, runs, "dir-feed-000-a", lake)
    assert Counter(rows_of(silver.read_finished_days(spark, lake))) == expected
    silver.resume_refresh(records, runs, "dir-feed-000-a", lake)
    assert Counter(rows_of(silver.read_finished_days(spark, lake))) == expected


def test_quality_report_can_block(spark):
    with pytest.raises(ValueError, match="quality check failed"):
        quality.quality_report(spark, data_root("odd"), block_on_failure=True)


def test_json_array_layout_rejected_by_line_reader(spark, root001):
    uri = new_run_dir(spark, "layout_test") + "/bronze"
    write_json_arrays(tables.brewery_records(spark, root001), uri)
    with pytest.raises(Exception):
        read_json_lines(spark, uri).collect()

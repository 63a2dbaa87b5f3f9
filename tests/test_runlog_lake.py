import math

import pytest

from kegline.plans import lake, runlog

from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (runlog, "task_attempt_summary", runlog.TASK_ATTEMPT_SUMMARY_SQL),
    (runlog, "retry_rate_by_task", runlog.RETRY_RATE_BY_TASK_SQL),
    (runlog, "runs_crossing_midnight", runlog.RUNS_CROSSING_MIDNIGHT_SQL),
    (runlog, "failure_streaks", runlog.FAILURE_STREAKS_SQL),
    (runlog, "pending_refresh_days", runlog.PENDING_REFRESH_DAYS_SQL),
    (runlog, "missing_snapshot_days", runlog.MISSING_SNAPSHOT_DAYS_SQL),
    (lake, "layer_object_listing", lake.LAYER_OBJECT_LISTING_SQL),
    (lake, "layer_storage_usage", lake.LAYER_STORAGE_USAGE_SQL),
    (lake, "write_leftovers", lake.WRITE_LEFTOVERS_SQL),
    (lake, "bronze_listing_vs_archive", lake.BRONZE_LISTING_VS_ARCHIVE_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, mod, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(mod, name)(spark, root), sql, root)


def test_duration_percentiles_rank(spark, root01):
    got = {(r["task"], r["worker"]): r for r in runlog.run_duration_percentiles(spark, root01).collect()}
    _, rows = duck(
        root01,
        "SELECT task, worker, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 FROM (SELECT DISTINCT * FROM task_runs) "
        "WHERE started_at IS NOT NULL AND ended_at IS NOT NULL",
    )
    by = {}
    for t, w, d in rows:
        by.setdefault((t, w), []).append(d)
    assert set(by) == set(got)
    for k, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[k]["attempts"] == n and abs(got[k]["max_seconds"] - vals[-1]) < 1e-6
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got[k][col]) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_silver_partition_inventory_decodes(spark):
    from pyspark.sql import functions as F

    # made-up listing rows with escaped, default and literal-plus folder values
    rows = [
        ("gs://b/silver/breweries_per_location/country=S%C3%A3o/state=a+b/part-0.parquet", 10),
        ("gs://b/silver/breweries_per_location/country=__HIVE_DEFAULT_PARTITION__/state=x/part-1.parquet", 200000),
        ("gs://b/silver/breweries_per_location/country=P/state=x/_SUCCESS", 0),
        ("gs://b/silver/breweries_per_location/country=P/state=x/_temporary/0/part-2.parquet", 5),
    ]
    df = spark.createDataFrame(rows, "object_path string, size_bytes long").withColumn(
        "modified_at", F.current_timestamp()
    )
    got = {(r[1], r[2]): tuple(r) for r in lake.partition_inventory(df).collect()}
    assert got == {
        ("São", "a+b"): ("b", "São", "a+b", 1, 10, 10.0, 1),
        (None, "x"): ("b", None, "x", 1, 200000, 200000.0, 0),
    }

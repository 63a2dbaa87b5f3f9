from collections import Counter

from pyspark.sql import functions as F
from kegline.sources import tables
from kegline.sources.lake import new_run_dir
from kegline.sources.raw_json import scan_snapshot, write_json_lines

from tests.conftest import rows_of


def test_scan_snapshot_reads_one_day_with_nulls(spark, root001):
    records = tables.brewery_records(spark, root001)
    uri = new_run_dir(spark, "raw_layer") + "/bronze"
    write_json_lines(records, uri)
    day = records.agg(F.max("ingest_date")).first()[0]
    got = scan_snapshot(spark, uri, day.isoformat())
    want = records.where(F.col("ingest_date") == F.lit(day)).drop("fetched_at")
    assert Counter(rows_of(got)) == Counter(rows_of(want.select(*got.columns)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_rerun_replaces_one_day_only(spark, root001):
    records = tables.brewery_records(spark, root001)
    uri = new_run_dir(spark, "raw_layer") + "/bronze"
    write_json_lines(records, uri)
    day = records.agg(F.max("ingest_date")).first()[0]
    write_json_lines(records.where(F.col("ingest_date") == F.lit(day)).limit(3), uri)
    days = Counter(r[0] for r in spark.read.json(uri).select("ingest_date").collect())
    assert days[day.isoformat()] == 3 or days[day] == 3
    assert sum(days.values()) == records.where(F.col("ingest_date") != F.lit(day)).count() + 3


def test_json_arrays_split_into_bounded_files(spark, root001):
    import glob
    import json as _json

    from kegline.sources.raw_json import read_json_arrays, write_json_arrays

    records = tables.brewery_records(spark, root001)
    uri = new_run_dir(spark, "raw_arrays") + "/bronze"
    write_json_arrays(records, uri, objects_per_file=7)
    files = [f for f in glob.glob(uri + "/ingest_date=*/part-*")]
    sizes = [len(_json.load(open(f))) for f in files]
    assert max(sizes) <= 7 and sum(sizes) == records.count()
    back = read_json_arrays(spark, uri)
    assert Counter(rows_of(back)) == Counter(rows_of(records.drop("fetched_at").select(*back.columns)))

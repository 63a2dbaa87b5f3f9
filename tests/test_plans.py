import pytest

from kegline.plans import archive, gold

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_day_filter_and_prunes_columns(spark, root01):
    plan = _plan(gold.breweries_per_type_location(spark, root01))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date," in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("name:" not in s and "website_url" not in s for s in scans)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, root01):
    plan = _plan(archive.count_rows_per_day(spark, root01))
    assert "partial_count" in plan


def test_curated_table_prunes_partitions(spark, root001):
    from pyspark.sql import functions as F

    from kegline.plans.silver import publish_curated
    from kegline.schema import DIRECTORY_SCHEMA
    from kegline.sources import tables
    from kegline.sources.lake import new_run_dir, read_parquet
    from kegline.sources.snapshots import latest_snapshot

    uri = new_run_dir(spark, "plan_prune") + "/silver"
    publish_curated(latest_snapshot(tables.brewery_records(spark, root001)), uri).count()
    one = read_parquet(spark, uri, DIRECTORY_SCHEMA).where(F.col("country") == "United States")
    plan = _plan(one.groupBy("state").count())
    assert "PartitionFilters: [isnotnull(country" in plan and "United States" in plan
    assert "ReadSchema: struct<>" in plan or "ReadSchema: struct<" in plan

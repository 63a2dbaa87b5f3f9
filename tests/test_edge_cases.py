from collections import Counter

from pyspark.sql import functions as F

from kegline.operators.aggregate import count_by_keys
from kegline.plans.silver import aggregate_curated, publish_curated
from kegline.sources.lake import new_run_dir


def _raw(spark):
    # made-up raw records: dirty keys, wrong-case field, unknown field, numeric and text coordinates
    rows = [
        ("1", "micro", " Peru ", "São Paulo", "2.5", "n/a", None, "x"),
        ("2", None, "\tPeru", "Baden-Württemberg", "", None, None, None),
        (None, "brewpub", "   ", " Utah", "1.50", "-3", None, None),
        ("4", "micro", None, "東京", "abc", "1e5", "Chile", None),
        ("4", "micro", "a/b=c", "01", "+7.25", "90", None, None),
        ("6", "Micro", "Peru", "1", None, "", None, None),
    ]
    schema = ("id string, brewery_type string, country string, state string, longitude string, "
              "latitude string, Country string, tags string")
    return spark.createDataFrame(rows, schema)


def test_partition_round_trip(spark):
    uri = new_run_dir(spark, "edge") + "/silver"
    back = publish_curated(_raw(spark), uri)
    rows = back.collect()
    assert len(rows) == 6
    assert back.columns[9] == "country" and back.columns[14] == "state"
    by_id = Counter((r["country"], r["state"]) for r in rows)
    assert by_id[(None, " Utah")] == 1  # '' country reads back as NULL
    assert by_id[(None, None)] == 1  # '' country and '' state
    assert by_id[("a/b=c", "01")] == 1  # escaped in the folder name, exact on read
    assert by_id[("Peru", "1")] == 1  # '01' and '1' stay different strings
    assert dict(back.dtypes)["state"] == "string"
    gold = {tuple(r[:3]): r[3] for r in aggregate_curated(back).collect()}
    assert gold[(None, None, "micro")] == 1
    assert gold[(None, " Utah", "brewpub")] == 1
    assert gold[("Peru", "1", "Micro")] == 1
    assert sum(gold.values()) == 6


def test_overwrite_removes_vanished_partitions(spark):
    uri = new_run_dir(spark, "edge") + "/silver"
    publish_curated(_raw(spark), uri).collect()
    only_peru = _raw(spark).where(F.col("id") == "6")
    back = publish_curated(only_peru, uri).collect()
    assert [(r["country"], r["state"]) for r in back] == [("Peru", "1")]


def test_count_by_keys_skips_null_counted_column(spark):
    df = spark.createDataFrame([("a", None), ("a", "1"), ("a", "1")], "k string, id string")
    assert count_by_keys(df, ["k"], counted="id").first()["brewery_count"] == 2
    assert count_by_keys(df, ["k"]).first()["brewery_count"] == 3


def test_quality_gate_blocks_curated_write(spark):
    import os

    import pytest

    uri = new_run_dir(spark, "edge") + "/silver"
    with pytest.raises(ValueError):
        publish_curated(_raw(spark), uri, block_on_failure=True)
    assert not os.path.exists(uri)
    # made-up clean rows pass the gate and are written
    clean = spark.createDataFrame([("1", "Peru", "Lima")], "id string, country string, state string")
    assert publish_curated(clean, uri, block_on_failure=True).count() == 1


def test_curated_checks_report(spark):
    run = new_run_dir(spark, "edge")
    publish_curated(_raw(spark), run + "/silver", run + "/checks")
    got = {(r["check"], r["subject"]): (r["observed"], r["passed"]) for r in spark.read.parquet(run + "/checks").collect()}
    assert got[("not_null", "id")] == (1, False)
    assert got[("not_null", "country")] == (1, False)
    assert got[("not_null", "state")] == (0, True)
    assert got[("row_count_preserved", "silver")] == (0, True)


def test_empty_extract_gives_empty_typed_gold(spark):
    from kegline.schema import GOLD_SCHEMA
    from kegline.sources.lake import read_parquet, write_parquet

    run = new_run_dir(spark, "edge")
    empty = _raw(spark).where(F.lit(False))
    silver = publish_curated(empty, run + "/silver")
    assert silver.count() == 0
    write_parquet(aggregate_curated(silver), run + "/gold")
    gold = read_parquet(spark, run + "/gold", GOLD_SCHEMA)
    assert gold.count() == 0 and gold.columns == ["country", "state", "brewery_type", "brewery_count"]

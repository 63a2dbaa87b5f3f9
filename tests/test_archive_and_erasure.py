"""Snapshots kept as changes, and erasure from a stored lake, on made-up records."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.plans import erasure, snapshot_archive
from kegline.plans.snapshot_archive import ARCHIVE_SNAPSHOTS_AS_CHANGES_SQL, archive_days, archive_report, archive_snapshots_as_changes, restore_day
from kegline.schema import RECORDS_SCHEMA, SOURCE_FIELDS
from tests.conftest import assert_same_rows


def records(spark, *rows):
    """Records from (day, id, name, type) in Peru."""
    made = [{"ingest_date": dt.date(2026, 6, day), "fetched_at": dt.datetime(2026, 6, day, 1), "id": id_, "name": name, "brewery_type": kind, "country": "Peru", "state": state}
            for day, id_, name, kind, state in (r if len(r) == 5 else (*r, "Lima") for r in rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in RECORDS_SCHEMA.fieldNames()) for r in made], RECORDS_SCHEMA)


def restored(spark, archive, day):
    return Counter((r["id"], r["name"]) for r in restore_day(spark, archive, dt.date(2026, 6, day)).collect())


def report(rows):
    return {r[0].day: (r[1] and r[1].day, *r[2:]) for r in rows.collect()}


def test_days_restore_exactly_after_late_and_corrected_days(spark, tmp_path):
    archive = str(tmp_path / "archive")
    first, second, fourth = [(1, "a", "x", None)] * 3 + [(1, None, None, None)], [(2, "a", "x", None), (2, "b", "", None)], [(4, "b", None, None)]
    archive_days(records(spark, *first, *second), archive)
    archive_days(records(spark, *fourth), archive)
    assert report(archive_report(records(spark, *first, *second, *fourth), archive)) == {
        1: (None, 4, 4, 0, True), 2: (1, 2, 1, 3, True), 4: (2, 1, 1, 2, True)}
    corrected, late = [(2, "c", "x", None)], [(3, "b", None, None)]
    archive_days(records(spark, *corrected), archive)
    archive_days(records(spark, *late), archive)
    assert [restored(spark, archive, d) for d in (1, 2, 3, 4)] == [
        Counter({("a", "x"): 3, (None, None): 1}), Counter({("c", "x"): 1}), Counter({("b", None): 1}), Counter({("b", None): 1})]
    now = report(archive_report(records(spark, *first, *corrected, *late, *fourth), archive))
    assert now == {1: (None, 4, 4, 0, True), 2: (1, 1, 1, 4, True), 3: (2, 1, 1, 1, True), 4: (3, 1, 0, 0, True)}
    assert not report(archive_report(records(spark, *first, *second, *late, *fourth), archive))[2][-1]
    with pytest.raises(ValueError):
        restore_day(spark, archive, dt.date(2026, 6, 9))


def test_records_that_stay_the_same_are_held_once(spark, tmp_path, monkeypatch):
    sizes, stored = [], snapshot_archive.stored
    monkeypatch.setattr(snapshot_archive, "stored", lambda rows, job: sizes.append(rows.count()) or stored(rows, job))
    archive_days(records(spark, *[(day, id_, "x", None) for day in range(1, 8) for id_ in "aab"]), str(tmp_path / "archive"))
    assert sizes == [2]
    assert restored(spark, str(tmp_path / "archive"), 5) == Counter({("a", "x"): 2, ("b", "x"): 1})


def test_archive_of_the_stored_snapshots(spark, root01, odd_root):
    for root in (root01, odd_root):
        assert_same_rows(archive_snapshots_as_changes(spark, root), ARCHIVE_SNAPSHOTS_AS_CHANGES_SQL, root)


def files(lake):
    return {(os.path.join(at, n), os.path.getmtime(os.path.join(at, n))) for at, _, names in os.walk(lake) for n in names if n.endswith(".parquet")}


def held(spark, lake):
    raw = erasure.read_layer(spark, lake, "raw").select(F.dayofmonth("ingest_date"), "id", "name").collect()
    curated = erasure.read_layer(spark, lake, "curated").select("id", "state").collect()
    counts = erasure.read_layer(spark, lake, "aggregate").select("state", "brewery_type", "brewery_count").collect()
    return [Counter(map(tuple, rows)) for rows in (raw, curated, counts)]


ROWS = [(1, "a", "x", None), (2, "b", "x", None), (2, "b", "x", None), (3, "a", "y", None), (3, "b", "y", None),
        (4, "a", "y", "micro", "Cusco"), (4, "b", "z", "micro"), (4, "b", "z", "micro"), (4, None, "n", "micro"), (4, "", "e", None)]


def test_erased_breweries_leave_every_layer_and_other_days_alone(spark, tmp_path, monkeypatch):
    lake, stopped = str(tmp_path / "lake"), str(tmp_path / "stopped")
    for folder in (lake, stopped):
        erasure.store_layers(records(spark, *ROWS), folder)
    ids = spark.createDataFrame([("a",), ("",), (None,), ("A",), ("a",)], "id string")
    before = {f for f in files(lake) if "raw/ingest_date=2026-06-02" in f[0]}
    result = {(r[0], r[1].day): tuple(r[2:]) for r in erasure.erase_breweries(ids, lake).collect()}
    assert result == {("raw", 1): (1, 0), ("raw", 2): (2, 2), ("raw", 3): (2, 1), ("raw", 4): (5, 4), ("curated", 4): (5, 4), ("aggregate", 4): (5, 4)}
    assert before and before <= files(lake)
    expected = [Counter({(2, "b", "x"): 2, (3, "b", "y"): 1, (4, "b", "z"): 2, (4, None, "n"): 1, (4, "", "e"): 1}),
                Counter({("b", "Lima"): 2, ("", "Lima"): 2}), Counter({("Lima", "micro", 3): 1, ("Lima", "", 1): 1})]
    assert held(spark, lake) == expected

    now = files(lake)
    assert all(r["records_before"] == r["records_after"] for r in erasure.erase_breweries(ids, lake).collect())
    assert files(lake) == now

    writes = []

    def stop_early(df, uri, *args, **kwargs):
        if uri.startswith(f"{stopped}/curated"):
            raise InterruptedError
        writes.append(uri)
        return write(df, uri, *args, **kwargs)

    write = erasure.write_parquet
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "write_parquet", stop_early)
        erasure.erase_breweries(ids, stopped)
    assert f"{stopped}/raw" in writes
    erasure.erase_breweries(ids, stopped)
    assert held(spark, stopped) == expected


def test_erasure_of_all_breweries_and_of_closed_ones(spark, tmp_path, root01):
    lake = str(tmp_path / "lake")
    erasure.store_layers(records(spark, (1, "a", "x", None), (2, "a", "x", None)), lake)
    erasure.erase_breweries(spark.createDataFrame([("a",)], "id string"), lake)
    assert held(spark, lake) == [Counter()] * 3
    assert_same_rows(erasure.erase_breweries_from_lake(spark, root01), erasure.ERASE_BREWERIES_FROM_LAKE_SQL, root01)


def test_erasure_of_few_breweries_moves_no_rows(spark, tmp_path, monkeypatch):
    lake, moved, write = str(tmp_path / "lake"), [], erasure.write_parquet
    erasure.store_layers(records(spark, (1, "a", "x", None), (2, "a", "x", None), (2, "b", "y", None)), lake)

    def noted(df, uri, *args, **how):
        if how.get("rebalance", True):
            moved.append(uri.split("/")[-1])
        write(df, uri, *args, **how)

    monkeypatch.setattr(erasure, "write_parquet", noted)
    erasure.erase_breweries(spark.createDataFrame([("a",)], "id string"), lake)
    assert moved == ["aggregate"]
    assert [r.id for r in erasure.read_layer(spark, lake, "raw").collect()] == ["b"]

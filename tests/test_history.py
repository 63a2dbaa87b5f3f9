import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.operators import history as H
from kegline.plans import history
from kegline.sources import tables
from kegline.sources.snapshots import day_snapshots

from tests.conftest import assert_same_rows, data_root, rows_of

CASES = [
    ("snapshot_day_diff", history.SNAPSHOT_DAY_DIFF_SQL),
    ("type_transition_matrix", history.TYPE_TRANSITION_MATRIX_SQL),
    ("brewery_lifecycle", history.BREWERY_LIFECYCLE_SQL),
    ("current_directory_upsert", history.CURRENT_DIRECTORY_UPSERT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(history, name)(spark, root), sql, root)


def _brute_history(versions):
    """Plain-Python history from (day, id, content) rows, for comparison."""
    days = sorted({r[0] for r in versions})
    by = {}
    for r in versions:
        by.setdefault(r[1], {})[r[0]] = tuple(r[2:])
    out = []
    for i, d_versions in by.items():
        cur = None
        n = 0
        for k, d in enumerate(days):
            c = d_versions.get(d)
            if cur is not None and (c is None or c != cur[1]):
                out.append((cur[2], cur[0], d, False, i) + cur[1])
                cur = None
            if c is not None and cur is None:
                n += 1
                cur = (d, c, n)
        if cur is not None:
            out.append((cur[2], cur[0], None, True, i) + cur[1])
    return Counter(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_matches_brute_force(spark, sf):
    root = data_root(sf)
    versions = H.day_versions(day_snapshots(tables.brewery_records(spark, root)))
    expected = _brute_history([tuple(r) for r in versions.collect()])
    got = Counter(rows_of(history.brewery_history_scd2(spark, root)))
    assert got == expected


def test_incremental_merge_equals_batch_and_rerun_is_noop(spark, root01):
    versions = H.day_versions(day_snapshots(tables.brewery_records(spark, root01))).persist()
    days = sorted(r[0] for r in versions.select("ingest_date").distinct().collect())[:6]
    hist = H.build_history(versions.where(F.col("ingest_date") == F.lit(days[0])))
    for d in days[1:]:
        hist = H.merge_history_day(hist, versions, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    batch = H.build_history(versions.where(F.col("ingest_date").isin(days)))
    assert Counter(rows_of(hist)) == Counter(rows_of(batch))
    again = H.merge_history_day(hist, versions, days[-1])
    assert Counter(rows_of(again)) == Counter(rows_of(hist))


def test_upsert_any_order_then_replay(spark, root01):
    versions = H.day_versions(day_snapshots(tables.brewery_records(spark, root01))).persist()
    days = sorted(r[0] for r in versions.select("ingest_date").distinct().collect())
    in_order = H.upsert_current(None, versions)
    cur = None
    for d in reversed(days[:5]):
        cur = H.upsert_current(cur, versions.where(F.col("ingest_date") == F.lit(d)))
    for d in days:
        cur = H.upsert_current(cur, versions.where(F.col("ingest_date") == F.lit(d)))
    cur = H.upsert_current(cur, versions.where(F.col("ingest_date") == F.lit(days[-1])))
    assert Counter(rows_of(cur)) == Counter(rows_of(in_order))
    assert cur.groupBy("id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_field_change_counts(spark, sf):
    root = data_root(sf)
    assert_same_rows(history.field_change_counts(spark, root), history.FIELD_CHANGE_COUNTS_SQL, root)


def _made_up_days(spark, folder, days):
    """Made-up directory records: per day, the hour of the fetch and the names by id."""
    rows = [(i, name, dt.date(2026, 6, day), dt.datetime(2026, 6, day, hour)) for day, hour, names in days for i, name in names.items()]
    records = spark.createDataFrame(rows, "id string, name string, ingest_date date, fetched_at timestamp")
    missing = [F.lit(None).cast("string").alias(f) for f in H.VALUE_FIELDS if f != "name"]
    records.select("*", *missing).write.parquet(f"{folder}/brewery_records.parquet")
    return str(folder)


def test_tables_continue_and_take_a_corrected_day(spark, tmp_path):
    first = [(1, 5, {"a": "A", "b": "B"}), (2, 5, {"a": "Z", "b": "B"})]
    later = [*first, (2, 9, {"a": "A", "c": "C"}), (3, 5, {"a": "A", "b": "B"})]
    roots = [_made_up_days(spark, tmp_path / str(k), days) for k, days in enumerate((first, later))]
    lake, second = str(tmp_path / "lake"), dt.date(2026, 6, 2)

    def short(df):
        return {(r["id"], r["version"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in df.collect()}

    assert short(history.brewery_history_scd2(spark, roots[0], lake)) == {("a", 1, "A", 1, 2), ("a", 2, "Z", 2, None), ("b", 1, "B", 1, None)}
    history.current_directory_upsert(spark, roots[0], lake)
    merged = history.brewery_history_scd2(spark, roots[1], lake, since=second)
    assert short(merged) == {("a", 1, "A", 1, None), ("b", 1, "B", 1, 2), ("b", 2, "B", 3, None), ("c", 1, "C", 2, 3)}
    assert Counter(rows_of(merged)) == Counter(rows_of(history.brewery_history_scd2(spark, roots[1])))
    assert short(history.brewery_history_scd2(spark, roots[1], lake)) == short(merged)  # nothing new
    current = history.current_directory_upsert(spark, roots[1], lake, since=second)
    got = {r["id"]: (r["name"], r["first_seen"].day, r["last_seen"].day, r["present_in_latest"]) for r in current.collect()}
    assert got == {"a": ("A", 1, 3, True), "b": ("B", 1, 3, True), "c": ("C", 2, 2, False)}


def test_a_brewery_that_only_a_replaced_fetch_listed_leaves_the_directory(spark, tmp_path):
    first = [(1, 5, {"a": "A", "b": "B"}), (2, 5, {"a": "A", "b": "B", "c": "C"})]
    roots = [_made_up_days(spark, tmp_path / str(k), days) for k, days in enumerate((first, [*first, (2, 9, {"a": "A"})]))]
    lake = str(tmp_path / "lake")
    history.current_directory_upsert(spark, roots[0], lake)
    current = history.current_directory_upsert(spark, roots[1], lake, since=dt.date(2026, 6, 2))
    assert {(r["id"], r["last_seen"].day, r["present_in_latest"]) for r in current.collect()} == {("a", 2, True), ("b", 1, False)}


def test_corrected_version_of_a_day_wins(spark):
    day = lambda name: spark.createDataFrame([("a", name, dt.date(2026, 6, 1))], "id string, name string, ingest_date date").select(
        "*", *[F.lit(None).cast("string").alias(f) for f in H.VALUE_FIELDS if f != "name"]
    )
    assert H.upsert_current(H.upsert_current(None, day("Z")), day("A")).first()["name"] == "A"


def test_history_of_rows_partitioned_by_id_joins_only_the_days(spark):
    rows = [("a", day, name) for day, name in ((1, "x"), (2, "x"), (3, None), (5, None), (6, "x"))] + [("b", 1, "y"), ("b", 5, "y")]
    fields = [F.col("name") if f == "name" else F.lit(None).cast("string").alias(f) for f in H.VALUE_FIELDS]
    made = spark.createDataFrame(rows, "id string, day int, name string").select("id", F.make_date(F.lit(2026), F.lit(6), "day").alias("ingest_date"), *fields)
    found = H.build_history(made.repartition("id"))
    day = lambda d: d and d.day
    assert sorted((r.id, r.version, day(r.valid_from), day(r.valid_to)) for r in found.collect()) == [
        ("a", 1, 1, 3), ("a", 2, 3, 6), ("a", 3, 6, None), ("b", 1, 1, 2), ("b", 2, 5, 6)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1

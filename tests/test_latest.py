import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.plans import latest
from kegline.sources import tables
from kegline.sources.snapshot_sql import SNAPSHOT_CTES
from kegline.sources.snapshots import latest_snapshot

from tests.conftest import assert_same_rows, duck

CASES = [
    ("gold_rollup_totals", latest.GOLD_ROLLUP_TOTALS_SQL),
    ("type_share_by_country", latest.TYPE_SHARE_BY_COUNTRY_SQL),
    ("top_states_per_country", latest.TOP_STATES_PER_COUNTRY_SQL),
    ("type_lookup_join", latest.TYPE_LOOKUP_JOIN_SQL),
    ("geo_grid_density", latest.GEO_GRID_DENSITY_SQL),
    ("website_host_counts", latest.WEBSITE_HOST_COUNTS_SQL),
    ("city_brewery_counts", latest.CITY_BREWERY_COUNTS_SQL),
    ("name_city_duplicates", latest.NAME_CITY_DUPLICATES_SQL),
    ("impute_missing_coordinates", latest.IMPUTE_MISSING_COORDINATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root01, name, sql):
    assert_same_rows(getattr(latest, name)(spark, root01), sql, root01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_root, name, sql):
    assert_same_rows(getattr(latest, name)(spark, odd_root), sql, odd_root)


def test_rollup_levels_sum_to_total(spark, root01):
    rows = latest.gold_rollup_totals(spark, root01).groupBy("level").agg(F.sum("brewery_count")).collect()
    sums = {r[0]: r[1] for r in rows}
    assert len(set(sums.values())) == 1 and set(sums) == {"type", "state", "country", "total"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    got = {r["country"]: r for r in latest.approx_coordinate_quantiles(spark, root01).collect()}
    _, pts = duck(
        root01,
        f"""WITH {SNAPSHOT_CTES}
        SELECT nullif(trim(coalesce(country,''),' '),'') AS c, TRY_CAST(longitude AS DOUBLE), TRY_CAST(latitude AS DOUBLE)
        FROM latest WHERE regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
          AND regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
          AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180 AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90""",
    )
    by = {}
    for c, lon, lat in pts:
        by.setdefault(c, ([], []))
        by[c][0].append(lon)
        by[c][1].append(lat)
    assert set(by) == set(got)
    for c, (lons, lats) in by.items():
        n = len(lons)
        assert got[c]["points"] == n
        for vals, prefix in ((sorted(lons), "lon"), (sorted(lats), "lat")):
            for i, q in enumerate((0.25, 0.5, 0.75)):
                v = got[c][f"{prefix}_q{i + 1}"]
                exact = max(1, math.ceil(q * n))
                ranks = [j + 1 for j, x in enumerate(vals) if x == v]
                assert ranks and min(abs(r - exact) for r in ranks) <= max(0.01 * n, 0), (c, prefix, q)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stratified_sample_exact_sizes(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    snap = latest_snapshot(tables.brewery_records(spark, root01))
    sizes = {r[0]: r[1] for r in snap.groupBy("country").count().collect()}
    sample = latest.stratified_sample_per_country(spark, root01, fraction=0.01, seed=7)
    rows = sample.collect()
    per = Counter(r["country"] for r in rows)
    for c, n in sizes.items():
        assert per[c] == math.ceil(0.01 * n), c
        assert all(r["stratum_rows"] == n for r in rows if r["country"] == c)
    # sub-multiset of the snapshot
    cols = ["id", "name", "country", "state", "city", "brewery_type", "ingest_date", "fetched_at"]
    pool = Counter(tuple(r) for r in snap.select(*cols).collect())
    drawn = Counter(tuple(r[c] for c in cols) for r in rows)
    assert not (drawn - pool)
    again = latest.stratified_sample_per_country(spark, root01, fraction=0.01, seed=7).collect()
    assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in rows)


def test_equal_rows_are_drawn_one_by_one(spark):
    from kegline.operators.sample import stratified_sample

    df = spark.range(40).selectExpr("'x' as country", "id", "explode(sequence(1, 10)) as n").drop("n")
    drawn = stratified_sample(df, ["country"], 0.3, seed=1).groupBy("id").count().collect()
    assert sum(r["count"] for r in drawn) == 120
    assert len(drawn) > 30 and max(r["count"] for r in drawn) < 10


def test_stratified_sample_large_fraction(spark):
    # made-up rows: one hot stratum, a NULL stratum and repeated rows
    rows = [("a", i % 7) for i in range(500)] + [(None, 1)] * 9 + [("b", 3)]
    df = spark.createDataFrame(rows, "country string, v int")
    from kegline.operators.sample import stratified_sample

    got = stratified_sample(df, ["country"], 0.3, seed=1).collect()
    per = Counter(r["country"] for r in got)
    assert per == {"a": 150, None: 3, "b": 1}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_type_label_summary(spark, sf):
    from tests.conftest import data_root

    root = data_root(sf)
    assert_same_rows(latest.type_label_summary(spark, root), latest.TYPE_LABEL_SUMMARY_SQL, root)

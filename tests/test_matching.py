from collections import Counter

import pytest
from pyspark.sql import functions as F

from kegline.operators.geo import pairs_within
from kegline.operators.graph import connected_components
from kegline.plans import matching
from kegline.sources import tables
from kegline.sources.snapshots import latest_snapshot

from tests.conftest import assert_same_rows, duck


def test_within_1km_matches_sql(spark, root01):
    assert_same_rows(matching.breweries_within_1km(spark, root01), matching.BREWERIES_WITHIN_1KM_SQL, root01)


def test_within_1km_odd(spark, odd_root):
    assert_same_rows(matching.breweries_within_1km(spark, odd_root), matching.BREWERIES_WITHIN_1KM_SQL, odd_root)


def test_pairs_near_pole_and_date_line(spark):
    # made-up points: across the date line, near the pole, and far apart
    pts = [("a", 179.9995, 10.0), ("b", -179.9995, 10.0), ("c", 0.0, 89.9999), ("d", 120.0, 89.9999),
           ("e", 0.0, 0.0), ("f", 0.0, 0.0)]
    df = spark.createDataFrame(pts, "id string, lon double, lat double")
    got = {(r[0], r[1]) for r in pairs_within(df, 1.0).collect()}
    assert got == {("a", "b"), ("c", "d"), ("e", "f")}


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        find(i)
        by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), set()).add(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g if len(g) > 1}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_linked_groups_brute_force(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    snap = latest_snapshot(tables.brewery_records(spark, root01))
    edges = [tuple(r) for r in matching.link_keys(snap).collect()]
    expected = _brute_components(edges)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in matching.linked_brewery_groups(spark, root01).collect()}
    assert got == expected


def test_components_chain(spark):
    # made-up chain a-b-c-d linked through alternating keys, plus a separate pair
    edges = spark.createDataFrame(
        [("d", "k1"), ("c", "k1"), ("c", "k2"), ("b", "k2"), ("b", "k3"), ("a", "k3"), ("x", "k9"), ("y", "k9")],
        "id string, key string",
    )
    got = {r[0]: r[1] for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_impute_type_quality(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    rows = matching.impute_brewery_type(spark, root01).collect()
    codes = {r[0] for r in tables.brewery_types(spark, root01).select("type_code").collect()}
    snap_n = latest_snapshot(tables.brewery_records(spark, root01)).count()
    assert len(rows) == snap_n
    assert all(r["predicted_type"] in codes for r in rows)
    labelled = [r for r in rows if r["code"] is not None]
    acc = sum(r["code"] == r["predicted_type"] for r in labelled) / len(labelled)
    majority = Counter(r["code"] for r in labelled).most_common(1)[0][1] / len(labelled)
    assert acc >= majority
    # labels are the snapshot's own codes
    _, exp = duck(root01, f"""WITH {matching.SNAPSHOT_CTES}
        SELECT lower(trim(brewery_type, ' ')) FROM latest""")
    exp_codes = Counter(c if c in codes else None for (c,) in exp)
    assert Counter(r["code"] for r in rows) == exp_codes


def test_names_match_within_two_edits(spark):
    # made-up directory rows
    rows = [
        ("1", "Hoppy Hollow Brewing Co", "Austin"), ("2", "Hopy Holow Brewery", "austin "), ("3", "H\u00f6ppy Hollow", "Austin"),
        ("4", "Hoppy Hollow Brewing Co", "Austin"), ("5", "Hoppy Hollow", "Dallas"), ("6", "Granite Peak", "Austin"),
        ("7", "\u00d9nique \u0179ubr", "Austin"), ("8", "Unique Zubr", "Austin"), ("9", "Hppy Hllw", "Austin"),
        (None, "Hoppy Hollow", "Austin"), ("10", None, "Austin"),
    ]
    records = spark.createDataFrame(rows, "id string, name string, city string").selectExpr("*", "'US' country", "'Texas' state")
    got = {(r["id"], r["match_name"], r["distance"], r["match_id"], r["match_ids"]) for r in matching.match_names(records).collect()}
    plain, typo, accent, short = "hoppy hollow brewing co", "hopy holow brewery", "h\u00f6ppy hollow", "hppy hllw"
    assert got == {
        ("1", typo, 2, "2", 1), ("1", accent, 0, "3", 1), ("4", typo, 2, "2", 1), ("4", accent, 0, "3", 1),
        ("2", plain, 2, "1", 2), ("2", accent, 2, "3", 1), ("3", plain, 0, "1", 2), ("3", typo, 2, "2", 1),
        ("7", "unique zubr", 0, "8", 1), ("8", "\u00f9nique \u017aubr", 0, "7", 1),
    }
    assert short not in {name for _, name, *_ in got}


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fuzzy_pairs_match_brute_force(spark, sf):
    from tests.conftest import data_root

    root = data_root(sf)
    got = matching.fuzzy_name_matches(spark, root).collect()
    snap = latest_snapshot(tables.brewery_records(spark, root)).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    from kegline.functions.text import clean_country, clean_state, normalise_name

    ent = snap.select(
        clean_country("country").alias("c"), clean_state("state").alias("s"),
        F.lower(F.trim(F.coalesce("city", F.lit("")))).alias("t"),
        normalise_name("name").alias("n"), matching._match_key(F.col("name")).alias("m"),
    ).where(F.col("m") != "").distinct().collect()
    by_area = {}
    for r in ent:
        by_area.setdefault((r["c"], r["s"], r["t"]), set()).add((r["n"], r["m"]))
    expected = set()
    for area, items in by_area.items():
        items = sorted(items)
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (na, ma), (nb, mb) = items[i], items[j]
                if na != nb and _lev(ma, mb) <= 2:
                    expected.add(area + (min(na, nb), max(na, nb)))
    assert {(r["country"], r["state"], r["city"], *sorted((r["name"], r["match_name"]))) for r in got} == expected

"""Nearest points and guide listings, compared with brute force."""

import math
import random
import unicodedata

from kegline.operators import nearest
from kegline.plans.guides import GENERIC_WORDS, match_guide_listings, match_listings
from kegline.plans.matching import NEAREST_BREWERIES_SQL, nearest_breweries
from kegline.sources import tables
from kegline.sources.snapshots import latest_snapshot
from tests.conftest import assert_same_rows


def km(a, b):
    (lon1, lat1), (lon2, lat2) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def check_nearest(spark, places, k):
    points = {f"p{i}": p for i, p in enumerate(places)}
    expected = {(a, n + 1, b) for a in points for n, (_, b) in enumerate(sorted(
        (round(km(points[a], points[b]) * 1e6), b) for b in points if b != a)[:k])}
    rows = nearest.nearest_points(spark.createDataFrame([(i, *map(float, p)) for i, p in points.items()], "id string, lon double, lat double"), k).collect()
    assert {(r["id"], r["rank"], r["near_id"]) for r in rows} == expected and len(rows) == len(expected)


def test_nearest_points_in_a_town_an_ocean_and_around_the_edges_of_the_map(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CUBE_PLACES", 8)
    rng = random.Random(3)
    town = [(13.4 + rng.gauss(0, 0.02), 52.5 + rng.gauss(0, 0.01)) for _ in range(120)]
    same_place = [(13.4, 52.5)] * 9
    edges = [(180, 0), (-180, 0.1), (179.9, 0), (-179.9, -0.1), (0, 90), (120, 89.9), (-60, 89.9), (0, -90), (-150, 5), (-140, -40)]
    check_nearest(spark, town + same_place + edges, 5)


def test_few_or_no_points_have_fewer_neighbours(spark):
    check_nearest(spark, [(0, 0), (180, 0), (0, 0)], 5)
    check_nearest(spark, [(0, 0)], 5)
    check_nearest(spark, [], 5)


def test_nearest_breweries_equal_all_pairs(spark, root01, odd_root):
    for root in (root01, odd_root):
        assert_same_rows(nearest_breweries(spark, root), NEAREST_BREWERIES_SQL, root)


def plain(text):
    letters = (c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M")
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", "".join(letters)).lower())
    return " ".join(kept.split()) or None


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def own_words(name):
    return " ".join(w for w in (name or "").split() if w not in GENERIC_WORDS) or None


def all_pairs(listings, directory):
    known = {(r["id"], *[plain(r[c]) for c in ("name", "city", "state", "country")]) for r in directory if r["id"] is not None}
    result = set()
    for r in listings:
        name, city, *area = [plain(r[c]) for c in ("name", "city", "state", "country")]
        found = []
        for id_, name2, city2, *area2 in known:
            if city is None or city != city2 or any(a and b and a != b for a, b in zip(area, area2)):
                continue
            ways = [edits(a, b) for a, b in ((name, name2), (own_words(name), own_words(name2))) if a and b and abs(len(a) - len(b)) < 3]
            if ways and min(ways) <= 2:
                found.append((min(ways), edits(name, name2), id_))
        best = min(found, default=(None, None, None))
        result.add((r["listing_id"], best[2], best[0], len({f[2] for f in found})))
    return result


def test_listings_made_up_for_this_test(spark):
    fields = "name string, city string, state string, country string"
    directory = [("a", "Blue Moose Brewing", "Graz", None, "Austria"), ("b", "Blue Moose Ales", "Graz", "Styria", "Austria"),
                 ("b", "Bleu Moose", "Graz", "Styria", "Austria"), ("c", "Ox", "Graz", None, None), (None, "Elk", "Graz", None, None),
                 ("d", "Brewery", "Graz", None, None), ("e", "Zöe's  Taproom", "São Paulo", "SP", "Brazil"), ("f", None, "Graz", None, None)]
    typed = [("BLUE-MOOSE", "graz ", None, None), ("Blu Mose Brewing", "Graz", "Tyrol", ""), ("Blue Moose", None, None, None), ("x", "Graz", None, None),
             ("Elk", "Graz", None, None), ("Brewery", "Graz", None, None), ("Zoës", "Sao Paulo", None, "brazil"), ("--", "Graz", None, None), (None, None, None, None),
             ("BLUE-MOOSE", "graz ", None, None)]
    listings = spark.createDataFrame([(i, *t) for i, t in enumerate(typed)], f"listing_id long, {fields}")
    known = spark.createDataFrame(directory, f"id string, {fields}")
    rows = match_listings(listings, known).collect()
    assert len(rows) == len(typed)
    assert {tuple(r) for r in rows} == all_pairs(listings.collect(), known.collect())
    assert {r.listing_id: r.id for r in rows} == {0: "b", 1: "a", 2: None, 3: "c", 4: None, 5: "d", 6: "e", 7: None, 8: None, 9: "b"}


def test_pieces_of_listings_are_not_broadcast(spark):
    listings = spark.range(50).selectExpr("id AS listing_id", "concat('Old Mill ', id) AS name", "'Ulm' AS city", "'' AS state", "'' AS country")
    found = match_listings(listings, listings.withColumnRenamed("listing_id", "id").selectExpr("cast(id AS string) AS id", "name", "city", "state", "country"))
    assert found.where("distance = 0").count() == 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "piece" in line and "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_guide_listings_equal_all_pairs(spark, root01, odd_root):
    for root in (root01, odd_root):
        listings = tables.read_table(spark, root, "guide_listings").collect()
        expected = all_pairs(listings, latest_snapshot(tables.brewery_records(spark, root)).collect())
        rows = match_guide_listings(spark, root).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(listings)

"""Entity jobs over the latest snapshot: nearby breweries, linked businesses,
type imputation and fuzzy name matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions.geo import plain_decimal_to_double, valid_coordinate_pair
from kegline.functions.text import clean_country, clean_state, normalise_name, url_host
from kegline.operators.geo import pairs_within
from kegline.operators.graph import connected_components
from kegline.operators.impute import predict_by_group_majority
from kegline.operators.joins import join_small
from kegline.operators.nearest import nearest_points
from kegline.sources import tables
from kegline.sources.snapshot_sql import SNAPSHOT_CTES, VALID_PAIR_SQL
from kegline.sources.snapshots import latest_snapshot


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(tables.brewery_records(spark, root))


def _located(spark: SparkSession, root: str) -> DataFrame:
    """(id, lon, lat) of the latest snapshot. An id with several rows is placed at
    its first row by fetched_at (ties: smallest longitude, then latitude)."""
    snap = _latest(spark, root).where(F.col("id").isNotNull() & valid_coordinate_pair())
    pts = snap.select(
        "id", "fetched_at",
        plain_decimal_to_double("longitude").alias("lon"), plain_decimal_to_double("latitude").alias("lat"),
    )
    first = pts.groupBy("id").agg(F.min(F.struct("fetched_at", "lon", "lat")).alias("_p"))
    return first.select("id", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))


def breweries_within_1km(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Pairs of distinct breweries of the latest snapshot at most
    ``radius_km`` apart (great circle)."""
    return pairs_within(_located(spark, root), radius_km)


def nearest_breweries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other breweries of each brewery of the latest snapshot."""
    return nearest_points(_located(spark, root), k)


BREWERIES_WITHIN_1KM_SQL = f"""
WITH {SNAPSHOT_CTES},
p AS (SELECT id, TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat, fetched_at
      FROM latest WHERE id IS NOT NULL AND {VALID_PAIR_SQL}),
f AS (SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, lon, lat) AS rn FROM p)
      WHERE rn = 1),
d AS (SELECT a.id AS id_a, b.id AS id_b,
             2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))
               AS distance_km
      FROM f a JOIN f b ON a.id < b.id AND abs(a.lat - b.lat) < 0.02)
SELECT * FROM d WHERE distance_km <= 1.0
"""

NEAREST_BREWERIES_SQL = f"""
WITH {SNAPSHOT_CTES},
p AS (SELECT id, TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(latitude AS DOUBLE) AS lat, fetched_at
      FROM latest WHERE id IS NOT NULL AND {VALID_PAIR_SQL}),
f AS (SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, lon, lat) AS rn FROM p)
      WHERE rn = 1),
d AS (SELECT a.id, b.id AS near_id,
             2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))
               AS distance_km
      FROM f a JOIN f b ON a.id <> b.id)
SELECT id, CAST(rank AS INT) AS rank, near_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(distance_km * 1e6), near_id) AS rank FROM d)
WHERE rank <= 5
"""


def link_keys(snapshot: DataFrame) -> DataFrame:
    """(id, key) edges: a shared exact phone or a shared website host."""
    rows = snapshot.where(F.col("id").isNotNull())
    phones = rows.where(F.col("phone").isNotNull() & (F.col("phone") != "")).select(
        "id", F.concat(F.lit("phone:"), "phone").alias("key")
    )
    host = url_host("website_url")
    hosts = rows.select("id", host.alias("h")).where(F.col("h").isNotNull() & (F.col("h") != "")).select(
        "id", F.concat(F.lit("host:"), "h").alias("key")
    )
    return phones.unionByName(hosts)


def linked_brewery_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ids that are probably one business: linked through a shared
    phone number or website host, transitively. Only groups of two or more."""
    comps = connected_components(link_keys(_latest(spark, root)))
    sized = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = comps.join(sized, "label").where(F.col("group_size") > 1)
    return out.select("id", F.col("label").alias("group_id"), "group_size")


def impute_brewery_type(spark: SparkSession, root: str) -> DataFrame:
    """Predict a known type code for every latest-snapshot row from its name
    and location; rows with a known code keep it in ``code``.

    Features: the last one and two words of the normalised name and the
    state, backed off to coarser groups, then the overall majority."""
    snap = _latest(spark, root)
    types = tables.brewery_types(spark, root).select(F.col("type_code").alias("_code"))
    coded = snap.select("id", "name", "state", "city", F.lower(F.trim("brewery_type")).alias("_raw_code"))
    known = join_small(coded, types, coded["_raw_code"] == types["_code"], "left")
    words = F.split(normalise_name(F.coalesce("name", F.lit(""))), " ")
    feats = known.select(
        "id",
        F.col("_code").alias("code"),
        F.element_at(words, -1).alias("w1"),
        F.concat_ws(" ", F.slice(words, -2, 2)).alias("w2"),
        clean_state("state").alias("st"),
    )
    levels = [["w2", "st"], ["w2"], ["w1"]]
    pred = predict_by_group_majority(feats, "code", levels, "predicted_type")
    return pred.select("id", "code", "predicted_type")


# Name words that say what kind of business it is rather than which one, and
# are dropped before fuzzy name comparison.
NAME_SUFFIX_WORDS = (
    "brewing", "brewery", "breweries", "brewpub", "brewhouse", "brew", "brews", "beer", "beers",
    "company", "co", "inc", "llc", "ltd", "the", "and",
)


# Accented lower-case Latin letters by their base letter.
ACCENTED = {
    "a": "àáâãäåāăą", "c": "çćč", "d": "ď", "e": "èéêëēėęě", "i": "ìíîïīį", "l": "ł", "n": "ñńň",
    "o": "òóôõöøōő", "r": "ŕř", "s": "śšş", "t": "ť", "u": "ùúûüūůűų", "y": "ýÿ", "z": "źżž",
}


def fold_accents(c):
    """Remove diacritics: NFD-style decomposition is not built in, so common
    accented Latin letters are mapped to their base letters."""
    return F.translate(c, "".join(ACCENTED.values()), "".join(k * len(v) for k, v in ACCENTED.items()))


def _match_key(name_col):
    norm = normalise_name(fold_accents(F.lower(name_col)))
    words = F.filter(F.split(norm, " "), lambda w: (w != "") & ~w.isin(*NAME_SUFFIX_WORDS))
    return F.array_join(words, " ")


EDITS = 2


def piece_key(text: Column, length: Column, number: int, shift: int = 0) -> Column:
    """A key of one of the ``EDITS + 1`` even pieces that a text of ``length``
    has, cut out of ``text`` ``shift`` characters further on; NULL beyond its ends."""
    start, end = (F.floor(length * k / (EDITS + 1)).cast("int") for k in (number, number + 1))
    cut = F.substring(text, start + shift + 1, end - start)
    inside = (length > 0) & (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.xxhash64(F.lit(number), length, cut))


def match_names(records: DataFrame) -> DataFrame:
    """Directory records whose names differ slightly within one area (cleaned
    country and state, lower-cased city).

    Names match if they differ but their match keys (accents folded, generic
    words dropped) are at most two insertions, deletions or substitutions
    apart. If a key is cut into three pieces, two edits leave one of them
    whole, at most two characters from its place; keys are compared only where
    they share such a piece, which finds every match with a bounded number of
    pieces for names of any length.

    Returns one row per id and matching name: the area, id, its normalised name,
    match_name, distance, and match_id and match_ids, the smallest id with that
    name in the area and how many ids have it (each of them has its own rows).
    Records without an id or a name are ignored."""
    area = ["country", "state", "city"]
    entries = records.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        clean_country("country").alias("country"), clean_state("state").alias("state"),
        F.lower(F.trim(F.coalesce("city", F.lit("")))).alias("city"),
        normalise_name("name").alias("name"), _match_key(F.col("name")).alias("key"), "id",
    ).where(F.col("key") != "").distinct()
    names = entries.groupBy(*area, "name", "key").agg(F.min("id").alias("match_id"), F.count("*").alias("match_ids"))

    key, size = F.col("key"), F.length("key")
    own = [piece_key(key, size, k) for k in range(EDITS + 1)]
    others = [
        piece_key(key, size - less, k, shift)
        for less in range(EDITS + 1) for k in range(EDITS + 1) for shift in range(-EDITS, EDITS + 1)
    ]

    def cut(pieces: list[Column], side: str) -> DataFrame:
        shared = F.explode(F.array_distinct(F.array_compact(F.array(*pieces)))).alias("piece")
        return names.select(*area, F.col("name").alias(f"name_{side}"), F.col("key").alias(f"key_{side}"), shared)

    distance = F.levenshtein("key_a", "key_b", EDITS)  # -1 beyond
    once = (F.length("key_a") < F.length("key_b")) | (F.col("name_a") < F.col("name_b"))
    pairs = cut(own, "a").join(cut(others, "b"), [*area, "piece"]).where(
        (F.col("name_a") != F.col("name_b")) & once & (distance >= 0)
    ).select(*area, "name_a", "name_b", distance.alias("distance")).distinct()
    ways = F.inline(F.array(*(
        F.struct(F.col(x).alias("name"), F.col(y).alias("match_name")) for x, y in (("name_a", "name_b"), ("name_b", "name_a"))
    )))
    matches = pairs.select(*area, "distance", ways)
    matched = names.select(*area, F.col("name").alias("match_name"), "match_id", "match_ids")
    return entries.drop("key").join(matches, [*area, "name"]).join(matched, [*area, "match_name"]).select(
        *area, "id", "name", "match_name", "distance", "match_id", "match_ids"
    )


def fuzzy_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Breweries of the latest snapshot whose names differ slightly from
    others' in the same area."""
    return match_names(_latest(spark, root))

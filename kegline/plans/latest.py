"""Reports over the latest day's kept snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions.geo import plain_decimal_to_double, valid_coordinate_pair
from kegline.functions.text import clean_country, clean_state, empty_to_null, normalise_name, url_host
from kegline.operators.joins import join_small
from kegline.operators.sample import stratified_sample
from kegline.operators.stats import exact_median
from kegline.sources import tables
from kegline.sources.snapshot_sql import CLEAN_COUNTRY_SQL, CLEAN_STATE_SQL, SNAPSHOT_CTES, VALID_PAIR_SQL
from kegline.sources.snapshots import latest_snapshot


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(tables.brewery_records(spark, root))


def _gold_keys(df: DataFrame) -> DataFrame:
    """Cleaned (country, state) with '' as NULL, and type with NULL as ''."""
    return df.select(
        empty_to_null(clean_country()).alias("country"),
        empty_to_null(clean_state()).alias("state"),
        F.coalesce(F.col("brewery_type"), F.lit("")).alias("brewery_type"),
    )


def gold_rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (country, state, type) with subtotals per (country, state)
    and per country and a grand total; ``level`` tells subtotal NULLs from
    NULL keys. Rows are counted once at the finest grain (a partial
    aggregate), and the rollup's row expansion runs on that small result."""
    fine = _gold_keys(_latest(spark, root)).groupBy("country", "state", "brewery_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    rolled = fine.rollup("country", "state", "brewery_type").agg(
        F.sum("n").alias("brewery_count"), F.grouping_id().alias("g")
    )
    level = (
        F.when(F.col("g") == 0, "type")
        .when(F.col("g") == 1, "state")
        .when(F.col("g") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "country", "state", "brewery_type", F.col("brewery_count").cast("long")
    )


GOLD_ROLLUP_TOTALS_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state,
             coalesce(brewery_type, '') AS brewery_type FROM latest)
SELECT CASE grouping(country, state, brewery_type) WHEN 0 THEN 'type' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, brewery_type, count(*) AS brewery_count
FROM k GROUP BY ROLLUP (country, state, brewery_type)
"""


def type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brewery type within each country (NULL country is one group)."""
    counts = _gold_keys(_latest(spark, root)).groupBy("country", "brewery_type").agg(
        F.count(F.lit(1)).alias("breweries")
    )
    total = F.sum("breweries").over(Window.partitionBy("country"))
    return counts.withColumn("country_breweries", total.cast("long")).withColumn(
        "share", F.col("breweries") / F.col("country_breweries")
    )


TYPE_SHARE_BY_COUNTRY_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT {CLEAN_COUNTRY_SQL} AS country, coalesce(brewery_type, '') AS brewery_type FROM latest),
c AS (SELECT country, brewery_type, count(*) AS breweries FROM k GROUP BY ALL)
SELECT country, brewery_type, breweries,
       CAST(sum(breweries) OVER (PARTITION BY country) AS BIGINT) AS country_breweries,
       breweries / sum(breweries) OVER (PARTITION BY country) AS share
FROM c
"""


def top_states_per_country(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The ``top`` states with most breweries per country (ties by state).
    The ranking window runs over per-(country, state) counts, not raw rows."""
    counts = (
        _gold_keys(_latest(spark, root))
        .where(F.col("country").isNotNull() & F.col("state").isNotNull())
        .groupBy("country", "state")
        .agg(F.count(F.lit(1)).alias("breweries"))
    )
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("breweries"), F.asc("state")))
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("country", "rank", "state", "breweries")
    )


TOP_STATES_PER_COUNTRY_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state FROM latest),
c AS (SELECT country, state, count(*) AS breweries FROM k
      WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
r AS (SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY breweries DESC, state ASC) AS INTEGER) AS rank,
             state, breweries FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def type_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Attach label and active flag of the type lookup to every latest-snapshot
    row; the code is the type lower-cased and trimmed of spaces. The lookup is
    broadcast after a size check."""
    snap = _latest(spark, root).select(
        "id", F.col("brewery_type").alias("raw_type"), F.lower(F.trim("brewery_type")).alias("type_code")
    )
    types = tables.brewery_types(spark, root).select("type_code", "label", "is_active")
    joined = join_small(snap, types, "type_code", "left")
    return joined.select(
        "id", "raw_type", "type_code", "label", "is_active", F.col("label").isNotNull().alias("known")
    )


TYPE_LOOKUP_JOIN_SQL = f"""
WITH {SNAPSHOT_CTES},
s AS (SELECT id, brewery_type AS raw_type, lower(trim(brewery_type, ' ')) AS type_code FROM latest)
SELECT s.id, s.raw_type, s.type_code, t.label, t.is_active, t.type_code IS NOT NULL AS known
FROM s LEFT JOIN brewery_types t ON s.type_code = t.type_code
"""


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Breweries and distinct ids per one-degree (longitude, latitude) cell."""
    snap = _latest(spark, root).where(valid_coordinate_pair())
    cells = snap.select(
        F.floor(plain_decimal_to_double("longitude")).cast("int").alias("cell_lon"),
        F.floor(plain_decimal_to_double("latitude")).cast("int").alias("cell_lat"),
        "id",
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("breweries"), F.countDistinct("id").alias("distinct_ids")
    )


GEO_GRID_DENSITY_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT CAST(floor(TRY_CAST(longitude AS DOUBLE)) AS INTEGER) AS cell_lon,
       CAST(floor(TRY_CAST(latitude AS DOUBLE)) AS INTEGER) AS cell_lat,
       count(*) AS breweries, count(DISTINCT id) AS distinct_ids
FROM latest WHERE {VALID_PAIR_SQL} GROUP BY ALL
"""


def website_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Breweries, distinct ids and distinct countries per website host."""
    snap = _latest(spark, root)
    hosts = snap.where(F.col("website_url") != "").select(url_host().alias("host"), "id", "country")
    return (
        hosts.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("breweries"),
            F.countDistinct("id").alias("distinct_ids"),
            F.countDistinct("country").alias("countries"),
        )
    )


WEBSITE_HOST_COUNTS_SQL = f"""
WITH {SNAPSHOT_CTES},
h AS (SELECT regexp_replace(lower(regexp_extract(website_url, '://([^/?#:]*)', 1)), '^www\\.', '') AS host,
             id, country
      FROM latest WHERE website_url <> '' AND strpos(website_url, '://') > 0)
SELECT host, count(*) AS breweries, count(DISTINCT id) AS distinct_ids, count(DISTINCT country) AS countries
FROM h GROUP BY host
"""


def city_brewery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Breweries and distinct ids per city within cleaned (country, state),
    with the city's share of its state's rows."""
    snap = _latest(spark, root).select(
        empty_to_null(clean_country()).alias("country"),
        empty_to_null(clean_state()).alias("state"),
        "city",
        "id",
    )
    counts = snap.groupBy("country", "state", "city").agg(
        F.count(F.lit(1)).alias("breweries"), F.countDistinct("id").alias("distinct_ids")
    )
    state_rows = F.sum("breweries").over(Window.partitionBy("country", "state"))
    return counts.withColumn("state_share", F.col("breweries") / state_rows)


CITY_BREWERY_COUNTS_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state, city, id FROM latest),
c AS (SELECT country, state, city, count(*) AS breweries, count(DISTINCT id) AS distinct_ids
      FROM k GROUP BY ALL)
SELECT *, breweries / sum(breweries) OVER (PARTITION BY country, state) AS state_share FROM c
"""


def approx_coordinate_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of valid longitudes and latitudes per cleaned
    country. ``percentile_approx`` keeps a bounded sketch per group and
    merges partial sketches, so a large country costs no more memory."""
    snap = _latest(spark, root).where(valid_coordinate_pair())
    pts = snap.select(
        empty_to_null(clean_country()).alias("country"),
        plain_decimal_to_double("longitude").alias("lon"),
        plain_decimal_to_double("latitude").alias("lat"),
    )
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = pts.groupBy("country").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("lon", qs, accuracy).alias("lon_q"),
        F.percentile_approx("lat", qs, accuracy).alias("lat_q"),
    )
    return agg.select(
        "country",
        "points",
        *[F.col("lon_q")[i].alias(f"lon_q{i + 1}") for i in range(3)],
        *[F.col("lat_q")[i].alias(f"lat_q{i + 1}") for i in range(3)],
    )


def stratified_sample_per_country(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) latest-snapshot rows from every raw-country
    stratum of n rows, for manual review."""
    snap = _latest(spark, root)
    sample = stratified_sample(snap, ["country"], fraction, seed)
    return sample.select(
        "id", "name", "country", "state", "city", "brewery_type", "ingest_date", "fetched_at", "stratum_rows"
    )


def name_city_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Different ids listed with the same normalised name in the same city."""
    snap = _latest(spark, root).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    keyed = snap.select(
        normalise_name("name").alias("name_key"),
        F.lower(F.trim("city")).alias("city_key"),
        "country",
        "id",
    ).where(F.col("name_key") != "")
    ids = keyed.distinct()
    groups = ids.groupBy("name_key", "city_key", "country").agg(
        F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("id")).alias("id_list")
    )
    return groups.where(F.col("ids") > 1)


NAME_CITY_DUPLICATES_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT DISTINCT trim(regexp_replace(lower(name), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) AS name_key,
             lower(trim(city, ' ')) AS city_key, country, id
      FROM latest WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT name_key, city_key, country, count(*) AS ids, list_sort(list(id)) AS id_list
FROM k WHERE name_key <> '' GROUP BY ALL HAVING count(*) > 1
"""


def impute_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Replace invalid coordinate pairs by the median valid longitude and
    latitude of the same raw (country, state, city); 'none' where the place
    has no valid pair. Exact medians are computed per place (two passes that
    never buffer a whole place) and joined back."""
    snap = _latest(spark, root).withColumn("_ok", valid_coordinate_pair())
    place = ["country", "state", "city"]
    valid = snap.where("_ok").select(
        *place, plain_decimal_to_double("longitude").alias("lon"), plain_decimal_to_double("latitude").alias("lat")
    )
    m_lon = exact_median(valid, place, "lon", "m_lon")
    m_lat = exact_median(valid, place, "lat", "m_lat")
    medians = m_lon.join(m_lat, [m_lon[c].eqNullSafe(m_lat[c]) for c in place]).select(
        *[m_lon[c] for c in place], "m_lon", "m_lat"
    )
    cond = [snap[c].eqNullSafe(medians[c]) for c in place]
    joined = snap.join(medians, cond, "left")
    given = F.col("_ok")
    return joined.select(
        snap["id"],
        F.when(given, plain_decimal_to_double(snap["longitude"])).otherwise(F.col("m_lon")).alias("longitude"),
        F.when(given, plain_decimal_to_double(snap["latitude"])).otherwise(F.col("m_lat")).alias("latitude"),
        F.when(given, "given").when(F.col("m_lon").isNotNull(), "city_median").otherwise("none").alias("source"),
    )


IMPUTE_MISSING_COORDINATES_SQL = f"""
WITH {SNAPSHOT_CTES},
s AS (SELECT *, {VALID_PAIR_SQL} AS ok FROM latest),
m AS (SELECT country, state, city, median(TRY_CAST(longitude AS DOUBLE)) AS m_lon,
             median(TRY_CAST(latitude AS DOUBLE)) AS m_lat FROM s WHERE ok GROUP BY ALL)
SELECT s.id,
       CASE WHEN ok THEN TRY_CAST(s.longitude AS DOUBLE) ELSE m.m_lon END AS longitude,
       CASE WHEN ok THEN TRY_CAST(s.latitude AS DOUBLE) ELSE m.m_lat END AS latitude,
       CASE WHEN ok THEN 'given' WHEN m.m_lon IS NOT NULL THEN 'city_median' ELSE 'none' END AS source
FROM s LEFT JOIN m ON s.country IS NOT DISTINCT FROM m.country AND s.state IS NOT DISTINCT FROM m.state
                   AND s.city IS NOT DISTINCT FROM m.city
"""


def type_label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest-snapshot breweries per type code of the lookup (code = type
    lower-cased and trimmed of spaces), with its label and active flag, the
    number of distinct raw spellings mapped to it and the share of all rows.
    Codes missing from the lookup form one row with NULL code ('unknown')."""
    snap = _latest(spark, root).select(
        F.col("brewery_type").alias("raw_type"), F.lower(F.trim("brewery_type")).alias("_code")
    )
    per_raw = snap.groupBy("raw_type", "_code").agg(F.count(F.lit(1)).alias("n"))
    types = tables.brewery_types(spark, root).select(
        F.col("type_code").alias("_code"), "label", "is_active", "sort_order"
    )
    joined = join_small(per_raw, types, "_code", "left")
    grouped = joined.groupBy(
        F.when(F.col("label").isNotNull(), F.col("_code")).alias("type_code"), "label", "is_active", "sort_order"
    ).agg(F.sum("n").cast("long").alias("breweries"), F.count(F.lit(1)).alias("raw_spellings"))
    # A global window over at most one row per known type code plus one.
    total = F.sum("breweries").over(Window.partitionBy())
    return grouped.select(
        "type_code", "label", "is_active", "breweries", "raw_spellings",
        (F.col("breweries") / total).alias("share"),
    )


TYPE_LABEL_SUMMARY_SQL = f"""
WITH {SNAPSHOT_CTES},
r AS (SELECT brewery_type AS raw_type, lower(trim(brewery_type, ' ')) AS code, count(*) AS n FROM latest GROUP BY ALL),
j AS (SELECT CASE WHEN t.label IS NOT NULL THEN r.code END AS type_code, t.label, t.is_active, r.n
      FROM r LEFT JOIN brewery_types t ON r.code = t.type_code),
g AS (SELECT type_code, label, is_active, CAST(sum(n) AS BIGINT) AS breweries, count(*) AS raw_spellings
      FROM j GROUP BY ALL)
SELECT *, breweries / sum(breweries) OVER () AS share FROM g
"""

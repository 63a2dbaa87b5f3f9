"""Jobs over the whole raw record archive: cleaning diagnostics, per-day
counts, repeats, validation and approximate statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.functions.geo import is_plain_decimal, plain_decimal_to_double
from kegline.functions.text import (
    clean_country,
    clean_state,
    empty_to_null,
    fold_whitespace_lower,
    strip_non_alnum,
)
from kegline.functions.time import UTC_DAY_MICROS, utc_date
from kegline.operators.conform import clean_location_keys, conform
from kegline.schema import DIRECTORY_FIELDS, RECORDS_SCHEMA
from kegline.sources import tables
from kegline.sources.lake import new_run_dir, write_parquet
from kegline.sources.snapshot_sql import CLEAN_COUNTRY_SQL, SNAPSHOT_CTES
from kegline.sources.snapshots import day_snapshots, fetch_run_bounds, latest_day, snapshot_of_day

# Same characters as Java's (?U)\s (the Unicode White_Space property), for DuckDB.
UNICODE_SPACE_CLASS_SQL = "[\\x{09}-\\x{0D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.brewery_records(spark, root)


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings that fold to the same key (whitespace runs to one
    space, trimmed, lower-cased) after cleaning; shows that tabs, no-break
    spaces and case survive the curated cleaning."""
    keyed = _records(spark, root).select(
        F.col("country").alias("raw_country"), clean_country("country").alias("cleaned")
    )
    counts = keyed.groupBy("raw_country", "cleaned").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("folded", fold_whitespace_lower("cleaned"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        counts.withColumn("_v", variants)
        .where(F.col("_v") > 1)
        .select("folded", "raw_country", "cleaned", "rows")
    )


COUNTRY_SPELLING_VARIANTS_SQL = f"""
WITH c AS (
  SELECT country AS raw_country, trim(coalesce(country, ''), ' ') AS cleaned, count(*) AS rows
  FROM brewery_records GROUP BY ALL),
f AS (SELECT lower(trim(regexp_replace(cleaned, '{UNICODE_SPACE_CLASS_SQL}', ' ', 'g'), ' ')) AS folded, * FROM c)
SELECT folded, raw_country, cleaned, rows FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) > 1)
"""


def state_cleaning_loss(spark: SparkSession, root: str) -> DataFrame:
    """Raw states that the cleaning alters: what they become, whether they
    empty out, and how many other raw states they merge with."""
    raw = _records(spark, root).where(F.col("state").isNotNull())
    counts = raw.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("cleaned_state", strip_non_alnum("raw_state"))
    merged = F.count(F.lit(1)).over(Window.partitionBy("cleaned_state")) - 1
    return (
        counts.withColumn("other_raw_values", merged.cast("long"))
        .where(F.col("raw_state") != F.col("cleaned_state"))
        .select(
            "raw_state", "cleaned_state", (F.col("cleaned_state") == "").alias("emptied"), "rows", "other_raw_values"
        )
    )


STATE_CLEANING_LOSS_SQL = """
WITH c AS (SELECT state AS raw_state, regexp_replace(state, '[^a-zA-Z0-9 ]', '', 'g') AS cleaned_state,
                  count(*) AS rows
           FROM brewery_records WHERE state IS NOT NULL GROUP BY ALL),
m AS (SELECT *, count(*) OVER (PARTITION BY cleaned_state) - 1 AS other_raw_values FROM c)
SELECT raw_state, cleaned_state, cleaned_state = '' AS emptied, rows, other_raw_values
FROM m WHERE raw_state <> cleaned_state
"""


def coordinate_reason(lon: str = "longitude", lat: str = "latitude"):
    """'missing', 'unparsable', 'out_of_range' or 'ok' for a raw coordinate pair."""
    lo, la = F.col(lon), F.col(lat)
    missing = lo.isNull() | la.isNull() | (lo == "") | (la == "")
    unparsable = ~is_plain_decimal(lo) | ~is_plain_decimal(la)
    in_range = plain_decimal_to_double(lo).between(-180.0, 180.0) & plain_decimal_to_double(la).between(-90.0, 90.0)
    return (
        F.when(missing, "missing").when(unparsable, "unparsable").when(~in_range, "out_of_range").otherwise("ok")
    )


def split_coordinates(records: DataFrame, out_dir: str) -> DataFrame:
    """Write usable rows (coordinates as doubles) to ``out_dir/usable`` and the
    rest with their reason to ``out_dir/quarantine``; return (ingest_date,
    reason) read back from both. Each table is its own filtered pass over the
    input, so nothing is held in memory between the writes."""
    spark = records.sparkSession
    classified = records.withColumn("reason", coordinate_reason())
    ok = classified.where(F.col("reason") == "ok").withColumns(
        {"longitude": plain_decimal_to_double("longitude"), "latitude": plain_decimal_to_double("latitude")}
    )
    write_parquet(ok.drop("reason"), f"{out_dir}/usable")
    write_parquet(classified.where(F.col("reason") != "ok"), f"{out_dir}/quarantine")
    usable = spark.read.parquet(f"{out_dir}/usable").select("ingest_date", F.lit("ok").alias("reason"))
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").select("ingest_date", "reason")
    return usable.unionByName(quarantined)


def coordinate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split every raw record into usable coordinates and a quarantine of
    missing, unparsable or out-of-range ones; count rows per day and reason."""
    split = split_coordinates(_records(spark, root), new_run_dir(spark, "coordinate_quarantine"))
    return split.groupBy("ingest_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


COORDINATE_QUARANTINE_SQL = """
WITH r AS (
  SELECT ingest_date,
    CASE WHEN longitude IS NULL OR latitude IS NULL OR longitude = '' OR latitude = '' THEN 'missing'
         WHEN NOT regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
           OR NOT regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'unparsable'
         WHEN NOT (TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180
                   AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90) THEN 'out_of_range'
         ELSE 'ok' END AS reason
  FROM brewery_records)
SELECT ingest_date, reason, count(*) AS rows FROM r GROUP BY ALL
"""


def approx_distinct_ids_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct ids per (day, cleaned country), using a
    HyperLogLog++ sketch that merges across tasks in fixed memory."""
    df = _records(spark, root).select("ingest_date", empty_to_null(clean_country()).alias("country"), "id")
    agg = df.groupBy("ingest_date", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("approx_ids")
    )
    return agg.withColumn("approx_ids", F.least("approx_ids", "rows"))


def approx_top_cities(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` (country, city) pairs with most records over the archive.
    Pair counts are pre-aggregated on every task and the top-k is taken per
    partition before a final merge, so no task sees all pairs."""
    counts = _records(spark, root).groupBy("country", "city").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc_nulls_first("country"), F.asc_nulls_first("city")).limit(top)


def _daily_country_counts(records: DataFrame) -> DataFrame:
    snaps = day_snapshots(records)
    return snaps.groupBy("ingest_date", empty_to_null(clean_country()).alias("country")).agg(
        F.count(F.lit(1)).alias("breweries")
    )


def _previous_days(counts: DataFrame) -> DataFrame:
    """Each snapshot day with the latest earlier snapshot day (one row per day)."""
    days = counts.select("ingest_date").distinct()
    # A single-partition window over at most one row per calendar day.
    prev = F.lag("ingest_date").over(Window.orderBy("ingest_date"))
    return days.withColumn("previous_date", prev)


def daily_count_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily breweries per cleaned country with the previous snapshot day's
    count and the day-over-day change. Works on the per-(day, country) counts,
    which are small whatever the archive size."""
    counts = _daily_country_counts(_records(spark, root))
    days = _previous_days(counts)
    cur = counts.join(days, "ingest_date")
    prev = counts.select(
        F.col("ingest_date").alias("p_date"), F.col("country").alias("p_country"), F.col("breweries").alias("p_n")
    )
    j = cur.join(prev, (cur["previous_date"] == prev["p_date"]) & cur["country"].eqNullSafe(prev["p_country"]), "left")
    previous = F.when(F.col("previous_date").isNotNull(), F.coalesce("p_n", F.lit(0)))
    return j.select(
        "ingest_date",
        "country",
        "breweries",
        "previous_date",
        previous.cast("long").alias("previous_breweries"),
        (F.col("breweries") - previous).cast("long").alias("delta"),
    )


DAILY_COUNT_TREND_SQL = f"""
WITH {SNAPSHOT_CTES},
c AS (SELECT ingest_date, {CLEAN_COUNTRY_SQL} AS country, count(*) AS breweries FROM snapshots GROUP BY ALL),
d AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
      FROM (SELECT DISTINCT ingest_date FROM c))
SELECT c.ingest_date, c.country, c.breweries, d.previous_date,
       CASE WHEN d.previous_date IS NOT NULL THEN coalesce(p.breweries, 0) END AS previous_breweries,
       c.breweries - CASE WHEN d.previous_date IS NOT NULL THEN coalesce(p.breweries, 0) END AS delta
FROM c JOIN d ON c.ingest_date = d.ingest_date
LEFT JOIN c p ON p.ingest_date = d.previous_date AND p.country IS NOT DISTINCT FROM c.country
"""


def daily_count_anomalies(spark: SparkSession, root: str, window_days: int = 7, min_days: int = 3,
                          threshold: float = 0.05) -> DataFrame:
    """Days where a country's count is at least ``threshold`` (relative) away
    from the median of its previous up to ``window_days`` counts (at least
    ``min_days`` of them)."""
    counts = _daily_country_counts(_records(spark, root))
    w = Window.partitionBy("country").orderBy("ingest_date").rowsBetween(-window_days, -1)
    hist = counts.withColumn("_h", F.sort_array(F.collect_list(F.col("breweries").cast("double")).over(w)))
    n = F.size("_h")
    mid_hi = F.element_at("_h", (n / 2 + 1).cast("int"))
    mid_lo = F.element_at("_h", (n / 2).cast("int"))
    median = F.when(n % 2 == 1, F.element_at("_h", ((n + 1) / 2).cast("int"))).otherwise((mid_lo + mid_hi) / 2)
    out = hist.where(n >= min_days).withColumn("baseline", median)
    out = out.withColumn("change", (F.col("breweries") - F.col("baseline")) / F.col("baseline"))
    return out.where(F.abs("change") >= threshold).select("ingest_date", "country", "breweries", "baseline", "change")


DAILY_COUNT_ANOMALIES_SQL = f"""
WITH {SNAPSHOT_CTES},
c AS (SELECT ingest_date, {CLEAN_COUNTRY_SQL} AS country, count(*) AS breweries FROM snapshots GROUP BY ALL),
h AS (SELECT *, list(breweries) OVER (PARTITION BY country ORDER BY ingest_date
                                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS hist FROM c),
b AS (SELECT *, list_aggregate(hist, 'median') AS baseline FROM h WHERE len(hist) >= 3)
SELECT ingest_date, country, breweries, CAST(baseline AS DOUBLE) AS baseline,
       (breweries - baseline) / baseline AS change
FROM b WHERE abs((breweries - baseline) / baseline) >= 0.05
"""


def late_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Days with rows fetched after the day ended (runs crossing midnight,
    reruns): rows, late rows, largest lag past midnight and fetch runs."""
    records = _records(spark, root)
    next_day_us = (F.unix_date("ingest_date").cast("long") + 1) * UTC_DAY_MICROS
    per_day = records.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(utc_date("fetched_at") > F.col("ingest_date")).alias("late_rows"),
        F.max(F.unix_micros("fetched_at") - next_day_us).alias("_lag_us"),
    )
    runs = fetch_run_bounds(records).select("ingest_date", "fetch_runs")
    late = per_day.where(F.col("late_rows") > 0).join(runs, "ingest_date")
    return late.select(
        "ingest_date", "rows", "late_rows",
        F.floor(F.col("_lag_us") / 1_000_000).cast("long").alias("max_lag_seconds"), "fetch_runs",
    )


LATE_FETCH_REPORT_SQL = f"""
WITH {SNAPSHOT_CTES},
d AS (SELECT ingest_date, count(*) AS rows,
             count(*) FILTER (WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) > ingest_date) AS late_rows,
             max(epoch_us(fetched_at)) - (epoch_us(CAST(ingest_date + 1 AS TIMESTAMP))) AS lag_us
      FROM brewery_records GROUP BY ingest_date)
SELECT d.ingest_date, rows, late_rows, CAST(floor(lag_us / 1000000) AS BIGINT) AS max_lag_seconds, b.fetch_runs
FROM d JOIN bounds b ON d.ingest_date = b.ingest_date WHERE late_rows > 0
"""


def count_rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: all stored rows, rows of the kept snapshot, fetch runs and
    distinct ids of the snapshot."""
    records = _records(spark, root)
    stored = records.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    snap = day_snapshots(records).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"), F.countDistinct("id").alias("distinct_ids")
    )
    runs = fetch_run_bounds(records).select("ingest_date", "fetch_runs")
    return stored.join(snap, "ingest_date").join(runs, "ingest_date").select(
        "ingest_date", "stored_rows", "snapshot_rows", "fetch_runs", "distinct_ids"
    )


COUNT_ROWS_PER_DAY_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT s.ingest_date, (SELECT count(*) FROM brewery_records r WHERE r.ingest_date = s.ingest_date) AS stored_rows,
       count(*) AS snapshot_rows, any_value(b.fetch_runs) AS fetch_runs, count(DISTINCT s.id) AS distinct_ids
FROM snapshots s JOIN bounds b ON s.ingest_date = b.ingest_date GROUP BY s.ingest_date
"""


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records whose id is NULL, all columns unchanged ('' is not NULL)."""
    records = _records(spark, root)
    return records.where(F.col("id").isNull()).select(*RECORDS_SCHEMA.fieldNames())


NULL_KEY_ROWS_SQL = f"SELECT {', '.join(RECORDS_SCHEMA.fieldNames())} FROM brewery_records WHERE id IS NULL"


def clean_location_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record conformed and cleaned, next to its raw country and state."""
    records = _records(spark, root)
    both = records.select(
        F.coalesce("id", F.lit("")).alias("id"),
        F.col("country").alias("raw_country"),
        F.coalesce("country", F.lit("")).alias("country"),
        F.col("state").alias("raw_state"),
        F.coalesce("state", F.lit("")).alias("state"),
    )
    cleaned = clean_location_keys(both)
    return cleaned.select("id", "raw_country", "country", "raw_state", "state")


CLEAN_LOCATION_KEYS_SQL = """
SELECT coalesce(id, '') AS id, country AS raw_country, trim(coalesce(country, ''), ' ') AS country,
       state AS raw_state, regexp_replace(coalesce(state, ''), '[^a-zA-Z0-9 ]', '', 'g') AS state
FROM brewery_records
"""


def conform_directory_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every record projected onto the 16-field directory schema."""
    return conform(_records(spark, root))


CONFORM_DIRECTORY_SCHEMA_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END AS {c}"
    if c in ("longitude", "latitude")
    else f"coalesce({c}, '') AS {c}"
    for c in DIRECTORY_FIELDS
) + " FROM brewery_records"


def select_snapshot_day(spark: SparkSession, root: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """One day's kept snapshot (default: the latest day), columns unchanged."""
    records = _records(spark, root)
    day = run_date if run_date is not None else latest_day(records)
    return snapshot_of_day(records, day).select(*RECORDS_SCHEMA.fieldNames())


SELECT_SNAPSHOT_DAY_SQL = f"WITH {SNAPSHOT_CTES} SELECT {', '.join(RECORDS_SCHEMA.fieldNames())} FROM latest"


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned (country, state) pairs with first and last snapshot day, days
    seen, raw spellings mapping to them and rows in the latest snapshot.
    Raw rows are first reduced to counts per (clean pair, raw pair, day)."""
    records = _records(spark, root)
    snaps = day_snapshots(records)
    fine = snaps.groupBy(
        empty_to_null(clean_country()).alias("country"),
        empty_to_null(clean_state()).alias("state"),
        F.col("country").alias("raw_country"),
        F.col("state").alias("raw_state"),
        "ingest_date",
    ).agg(F.count(F.lit(1)).alias("n"))
    last = latest_day(records)
    return fine.groupBy("country", "state").agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.countDistinct("ingest_date").alias("days"),
        F.countDistinct(F.struct("raw_country", "raw_state")).alias("raw_variants"),
        F.coalesce(F.sum(F.when(F.col("ingest_date") == F.lit(last), F.col("n"))), F.lit(0)).cast("long").alias(
            "latest_rows"
        ),
    )


LOCATION_DIMENSION_SQL = f"""
WITH {SNAPSHOT_CTES},
k AS (SELECT {CLEAN_COUNTRY_SQL} AS country,
             nullif(regexp_replace(coalesce(state, ''), '[^a-zA-Z0-9 ]', '', 'g'), '') AS state,
             country AS raw_country, state AS raw_state, ingest_date FROM snapshots)
SELECT country, state, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
       count(DISTINCT ingest_date) AS days,
       count(DISTINCT struct_pack(a := raw_country, b := raw_state)) AS raw_variants,
       count(*) FILTER (WHERE ingest_date = (SELECT max(ingest_date) FROM brewery_records)) AS latest_rows
FROM k GROUP BY ALL
"""


def dedupe_day_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct record of each day's snapshot with its copy count
    (all 17 source fields equal, NULL equal to NULL)."""
    snaps = day_snapshots(_records(spark, root))
    return snaps.groupBy(*DIRECTORY_FIELDS, "ingest_date", "updated_at").agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_DAY_RECORDS_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT {', '.join(DIRECTORY_FIELDS)}, ingest_date, updated_at, count(*) AS copies FROM snapshots GROUP BY ALL
"""


def repeated_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once in a day's snapshot, with the number of
    distinct contents and the fields that disagree. Rows are first reduced to
    distinct contents; disagreement is found from min, max and NULL counts,
    so no distinct aggregate is needed."""
    snaps = day_snapshots(_records(spark, root)).where(F.col("id").isNotNull())
    contents = snaps.groupBy("ingest_date", *DIRECTORY_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    fields = [f for f in DIRECTORY_FIELDS if f != "id"]
    aggs = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for i, f in enumerate(fields):
        aggs += [
            F.min(f).alias(f"_mn{i}"),
            F.max(f).alias(f"_mx{i}"),
            F.count_if(F.col(f).isNull()).alias(f"_nl{i}"),
        ]
    per_id = contents.groupBy("ingest_date", "id").agg(*aggs).where(F.col("rows") > 1)
    differs = [
        F.when(
            (F.col(f"_mn{i}") != F.col(f"_mx{i}"))
            | ((F.col(f"_nl{i}") > 0) & (F.col(f"_nl{i}") < F.col("versions"))),
            F.lit(f),
        )
        for i, f in enumerate(fields)
    ]
    diff = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return per_id.select("ingest_date", "id", F.col("rows").cast("long"), "versions", diff.alias("differing_fields"))


def repeated_id_conflicts_sql() -> str:
    parts = ", ".join(
        f"CASE WHEN count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{f}' END"
        for f in DIRECTORY_FIELDS
    )
    return f"""
WITH {SNAPSHOT_CTES},
c AS (SELECT ingest_date, {', '.join(DIRECTORY_FIELDS)}, count(*) AS n FROM snapshots WHERE id IS NOT NULL GROUP BY ALL)
SELECT ingest_date, id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       list_filter([{parts}], lambda x: x IS NOT NULL) AS differing_fields
FROM c GROUP BY ingest_date, id HAVING sum(n) > 1
"""


REPEATED_ID_CONFLICTS_SQL = repeated_id_conflicts_sql()

# Names of the validation rules, in the order they are checked.
VALIDATION_RULES = ("id_missing", "country_missing", "state_missing", "coordinates_invalid", "phone_format", "url_format")


def broken_rules():
    """array<string> of the validation rules a raw record breaks."""
    c = F.col
    bad_coord = []
    for name, lim in (("longitude", 180.0), ("latitude", 90.0)):
        v = c(name)
        given = v.isNotNull() & (v != "")
        bad_coord.append(given & (~is_plain_decimal(v) | ~F.coalesce(plain_decimal_to_double(v).between(-lim, lim), F.lit(False))))
    checks = {
        "id_missing": c("id").isNull() | (c("id") == ""),
        "country_missing": c("country").isNull() | (F.trim("country") == ""),
        "state_missing": c("state").isNull() | (c("state") == ""),
        "coordinates_invalid": bad_coord[0] | bad_coord[1],
        "phone_format": c("phone").isNotNull() & ~c("phone").rlike(r"^[0-9]{10}\z"),
        "url_format": c("website_url").isNotNull()
        & ~(c("website_url").startswith("http://") | c("website_url").startswith("https://")),
    }
    arr = F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES])
    return F.filter(arr, lambda x: x.isNotNull())


def validate_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Check every row once and write it in one pass to ``out_dir``,
    partitioned by outcome: ``status=quarantine`` holds rows breaking any
    rule with the list of broken rules, ``status=valid`` the rows that go
    onward. Returns (ingest_date, rules) read back, with ['valid'] for valid
    rows."""
    spark = records.sparkSession
    checked = records.withColumn("broken_rules", broken_rules())
    checked = checked.withColumn("status", F.when(F.size("broken_rules") == 0, "valid").otherwise("quarantine"))
    write_parquet(checked, out_dir, partition_by=("status",))
    back = spark.read.parquet(out_dir)
    rules = F.when(F.col("status") == "valid", F.array(F.lit("valid"))).otherwise(F.col("broken_rules"))
    return back.select("ingest_date", rules.alias("rules"))


def validate_and_quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Validate every raw record against the field rules, quarantine failing
    rows and count rows per (day, broken rule), with 'valid' for clean rows."""
    checked = validate_records(_records(spark, root), new_run_dir(spark, "validate_records"))
    return checked.select("ingest_date", F.explode("rules").alias("rule")).groupBy("ingest_date", "rule").agg(
        F.count(F.lit(1)).alias("rows")
    )


VALIDATE_AND_QUARANTINE_RECORDS_SQL = """
WITH f AS (
  SELECT ingest_date, list_filter([
    CASE WHEN id IS NULL OR id = '' THEN 'id_missing' END,
    CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'country_missing' END,
    CASE WHEN state IS NULL OR state = '' THEN 'state_missing' END,
    CASE WHEN (longitude IS NOT NULL AND longitude <> '' AND NOT coalesce(
                 regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
                 AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180, false))
           OR (latitude IS NOT NULL AND latitude <> '' AND NOT coalesce(
                 regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
                 AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90, false)) THEN 'coordinates_invalid' END,
    CASE WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}') THEN 'phone_format' END,
    CASE WHEN website_url IS NOT NULL AND NOT (starts_with(website_url, 'http://')
              OR starts_with(website_url, 'https://')) THEN 'url_format' END], lambda x: x IS NOT NULL) AS rules
  FROM brewery_records)
SELECT ingest_date, rule, count(*) AS rows
FROM (SELECT ingest_date, unnest(CASE WHEN len(rules) = 0 THEN ['valid'] ELSE rules END) AS rule FROM f)
GROUP BY ALL
"""

"""One directory from all feeds: the newest record of every brewery, and which feeds list it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.plans.feed import FEED_CTES, records_to_directory
from kegline.schema import DIRECTORY_FIELDS
from kegline.sources import tables
from kegline.sources.feed import SCAN_KEYS, scan_records, scan_summary
from kegline.sources.lake import new_run_dir, stored, write_parquet


def combine_feeds(pages: DataFrame) -> DataFrame:
    """Merge each feed's newest complete scan by brewery id.

    A brewery's row is its record that was fetched last, as a whole; ties go to the
    smallest feed, then the highest page and place. Records without an id are left
    out. ``source_feed`` gave the row, ``feeds`` are all that list the brewery."""
    scans = stored(scan_summary(pages).where("complete"), "combined_feeds")
    latest = scans.groupBy("feed").agg(F.max("feed_day").alias("feed_day"))
    records = scan_records(pages, stored(scans.join(latest, list(SCAN_KEYS), "left_semi"), "combined_feeds")).where("id != ''")
    order = F.struct(-F.unix_micros("fetched_at"), "feed", -F.col("page"), -F.col("pos"))
    merged = records.groupBy("id").agg(
        F.min_by(F.struct("record", "feed"), order).alias("newest"), F.array_sort(F.collect_set("feed")).alias("feeds"))
    rows = records_to_directory(merged.select("newest.record", F.col("newest.feed").alias("source_feed"), "feeds"))
    return rows.select(*DIRECTORY_FIELDS, "source_feed", "feeds")


def combined_feed_directory(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    """Write the merged directory of the stored fetches to ``uri`` (default: a new folder) and return it."""
    uri = uri or f"{new_run_dir(spark, 'combined_directory')}/breweries"
    merged = combine_feeds(tables.feed_pages(spark, root))
    write_parquet(merged, uri)
    return spark.read.schema(merged.schema).parquet(uri)


_TEXT = ", ".join(
    f"CASE WHEN regexp_full_match(element ->> '$.{f}', '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(element ->> '$.{f}' AS DOUBLE) END AS {f}"
    if f in ("longitude", "latitude") else f"coalesce(element ->> '$.{f}', '') AS {f}" for f in DIRECTORY_FIELDS)
COMBINED_FEED_DIRECTORY_SQL = f"""
WITH {FEED_CTES},
d AS (SELECT feed, max(feed_day) AS feed_day FROM scans WHERE complete GROUP BY ALL),
n AS (SELECT r.*, l.fetched_at, element ->> '$.id' AS key FROM recs r JOIN d ON r.feed = d.feed AND r.feed_day = d.feed_day
      JOIN lp l ON l.feed = r.feed AND l.feed_day = r.feed_day AND l.page = r.page),
o AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, feed, page DESC, pos DESC) AS place,
             list_sort(list(DISTINCT feed) OVER (PARTITION BY key)) AS feeds FROM n WHERE key <> '')
SELECT {_TEXT}, feed AS source_feed, feeds FROM o WHERE place = 1
"""

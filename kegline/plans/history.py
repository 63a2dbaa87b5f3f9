"""History jobs over the daily snapshots of the raw archive."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.operators import history as H
from kegline.schema import DIRECTORY_FIELDS
from kegline.sources import tables
from kegline.sources.lake import latest_version, new_run_dir, publish_version
from kegline.sources.snapshot_sql import SNAPSHOT_CTES
from kegline.sources.snapshots import day_snapshots


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return H.day_versions(day_snapshots(tables.brewery_records(spark, root)))


def snapshot_day_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed or changed from each snapshot day to the next."""
    return H.diff_days(_versions(spark, root))


def _merge_new_days(
    records: DataFrame, table: str, since: _dt.date | None,
    build: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, DataFrame, _dt.date], DataFrame],
) -> DataFrame:
    """Bring ``table`` up to date: each day after the last one merged is merged by
    itself. With ``since``, this goes on from the table as it was before that day, so
    nothing of the replaced days stays. A new table, or one without such a version,
    starts with all days but the latest at once. One id's versions of a day are read
    for that day only."""
    spark = records.sparkSession
    known = records.where("id is not null and ingest_date is not null")
    days = sorted(r[0] for r in known.select("ingest_date").distinct().collect())  # one row per calendar day
    rows, upto = latest_version(spark, table, before=since)
    if rows is None:
        upto = max(days[:-1], default=None)
        earlier = day_snapshots(records.where(F.col("ingest_date") <= F.lit(upto).cast("date")))
        earlier = earlier.where("id is not null").repartition("id")  # the only shuffle of whole records
        rows = publish_version(build(H.day_versions(earlier)), table, upto)
    for day in days:
        if upto is None or day > upto:
            versions = H.day_versions(day_snapshots(records.where(F.col("ingest_date") == F.lit(day))))
            rows = publish_version(merge(rows, versions, day), table, day)
    return rows


def brewery_history_scd2(spark: SparkSession, root: str, lake: str | None = None, since: _dt.date | None = None) -> DataFrame:
    """Slowly changing history of every brewery, kept in ``lake`` from run to run
    (default: a new folder). Each run merges the days that came since the last;
    name the day in ``since`` if an earlier one was fetched again."""
    table = f"{lake or new_run_dir(spark, 'brewery_history')}/brewery_history"
    return _merge_new_days(tables.brewery_records(spark, root), table, since, H.build_history, H.merge_history_day)


def current_directory_upsert(spark: SparkSession, root: str, lake: str | None = None, since: _dt.date | None = None) -> DataFrame:
    """Current directory: one row per id ever seen with its latest version,
    first and last day seen and whether the latest day lists it. Kept in
    ``lake`` and merged by id, day by day, like the history."""
    table = f"{lake or new_run_dir(spark, 'current_directory')}/current_directory"
    return H.with_presence(_merge_new_days(
        tables.brewery_records(spark, root), table, since,
        lambda versions: H.upsert_current(None, versions), lambda current, versions, _: H.upsert_current(current, versions),
    ))


def brewery_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per id: first and last snapshot day, days listed, snapshot days missed
    in between, and the first day it turned 'closed' after another type."""
    snaps = day_snapshots(tables.brewery_records(spark, root)).where(F.col("id").isNotNull())
    per_day = snaps.groupBy("id", "ingest_date").agg(
        F.max(F.col("brewery_type") == "closed").alias("closed"),
        F.max(~F.col("brewery_type").eqNullSafe(F.lit("closed"))).alias("other"),
    )
    days = snaps.select("ingest_date").distinct()
    # Numbering the distinct snapshot days is a single-partition window over
    # at most one row per calendar day.
    index = F.broadcast(days.select("ingest_date", F.row_number().over(Window.orderBy("ingest_date")).alias("_i")))
    per_day = per_day.join(index, "ingest_date")
    first_other = F.min(F.when(F.col("other"), F.col("ingest_date"))).over(Window.partitionBy("id"))
    per_day = per_day.withColumn("_fo", first_other)
    return per_day.groupBy("id").agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_listed"),
        (F.max("_i") - F.min("_i") + 1 - F.count(F.lit(1))).cast("long").alias("gaps"),
        F.min(F.when(F.col("closed") & (F.col("ingest_date") > F.col("_fo")), F.col("ingest_date"))).alias("closed_on"),
    )


def type_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How ids move between types from one snapshot day to the next."""
    snaps = day_snapshots(tables.brewery_records(spark, root)).where(F.col("id").isNotNull())
    typed = snaps.groupBy("ingest_date", "id").agg(F.max(F.struct("fetched_at", "brewery_type")).alias("_t"))
    typed = typed.select("ingest_date", "id", F.coalesce(F.lower(F.trim("_t.brewery_type")), F.lit("")).alias("t"))
    links = F.broadcast(H.day_links(typed).select("ingest_date", "next_date"))
    a = typed.join(links, "ingest_date")
    b = typed.select(F.col("ingest_date").alias("_d"), F.col("id").alias("_id"), F.col("t").alias("to_type"))
    pairs = a.join(b, (a["next_date"] == b["_d"]) & (a["id"] == b["_id"])).where(F.col("t") != F.col("to_type"))
    return pairs.groupBy(F.col("t").alias("from_type"), "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("ids")
    )


_VERSIONS_SQL = f"""
v AS (SELECT ingest_date, id, {', '.join(f for f in DIRECTORY_FIELDS if f != 'id')} FROM (
        SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY fetched_at DESC,
          {', '.join(f + ' DESC NULLS LAST' for f in DIRECTORY_FIELDS if f != 'id')}) AS rn
        FROM snapshots WHERE id IS NOT NULL) WHERE rn = 1),
dl AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date,
              lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
       FROM (SELECT DISTINCT ingest_date FROM snapshots))
"""

_DIFF_FIELDS = ", ".join(f"CASE WHEN c.{f} IS DISTINCT FROM p.{f} THEN '{f}' END" for f in DIRECTORY_FIELDS)

SNAPSHOT_DAY_DIFF_SQL = f"""
WITH {SNAPSHOT_CTES}, {_VERSIONS_SQL},
c AS (SELECT v.*, dl.previous_date FROM v JOIN dl USING (ingest_date)),
p AS (SELECT v.*, dl.next_date FROM v JOIN dl USING (ingest_date) WHERE dl.next_date IS NOT NULL),
j AS (SELECT coalesce(c.ingest_date, p.next_date) AS ingest_date, coalesce(c.previous_date, p.ingest_date) AS previous_date,
             coalesce(c.id, p.id) AS id,
             CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' END AS ar,
             list_filter([{_DIFF_FIELDS}], lambda x: x IS NOT NULL) AS diffs
      FROM c FULL JOIN p ON c.ingest_date = p.next_date AND c.id = p.id)
SELECT ingest_date, previous_date, id, coalesce(ar, 'changed') AS change,
       CASE WHEN ar IS NULL THEN diffs ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE previous_date IS NOT NULL AND (ar IS NOT NULL OR len(diffs) > 0)
"""

TYPE_TRANSITION_MATRIX_SQL = f"""
WITH {SNAPSHOT_CTES},
t AS (SELECT ingest_date, id, coalesce(lower(trim(brewery_type, ' ')), '') AS t FROM (
        SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY fetched_at DESC,
                                     brewery_type DESC NULLS LAST) AS rn
        FROM snapshots WHERE id IS NOT NULL) WHERE rn = 1),
dl AS (SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
       FROM (SELECT DISTINCT ingest_date FROM t))
SELECT a.t AS from_type, b.t AS to_type, count(*) AS transitions, count(DISTINCT a.id) AS ids
FROM t a JOIN dl ON a.ingest_date = dl.ingest_date JOIN t b ON b.ingest_date = dl.next_date AND b.id = a.id
WHERE a.t <> b.t GROUP BY ALL
"""

BREWERY_LIFECYCLE_SQL = f"""
WITH {SNAPSHOT_CTES},
d AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS i FROM (SELECT DISTINCT ingest_date FROM snapshots)),
p AS (SELECT id, s.ingest_date, any_value(d.i) AS i, bool_or(brewery_type = 'closed') AS closed,
             bool_or(brewery_type IS DISTINCT FROM 'closed') AS other
      FROM snapshots s JOIN d ON s.ingest_date = d.ingest_date WHERE id IS NOT NULL GROUP BY id, s.ingest_date),
f AS (SELECT *, min(ingest_date) FILTER (WHERE other) OVER (PARTITION BY id) AS fo FROM p)
SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen, count(*) AS days_listed,
       max(i) - min(i) + 1 - count(*) AS gaps, min(ingest_date) FILTER (WHERE closed AND ingest_date > fo) AS closed_on
FROM f GROUP BY id
"""

CURRENT_DIRECTORY_UPSERT_SQL = f"""
WITH {SNAPSHOT_CTES}, {_VERSIONS_SQL},
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC) AS rn,
             min(ingest_date) OVER (PARTITION BY id) AS first_seen FROM v)
SELECT {', '.join(DIRECTORY_FIELDS)}, first_seen, ingest_date AS last_seen,
       ingest_date = (SELECT max(ingest_date) FROM snapshots) AS present_in_latest
FROM l WHERE rn = 1
"""


def field_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day and directory field: how many ids changed that field
    since the previous snapshot day. Shows which attributes churn (phones,
    websites, names) and spots days where a feed change rewrote a field."""
    diff = H.diff_days(_versions(spark, root)).where(F.col("change") == "changed")
    per_field = diff.select("ingest_date", "previous_date", F.explode("changed_fields").alias("field"))
    return per_field.groupBy("ingest_date", "previous_date", "field").agg(F.count(F.lit(1)).alias("changed_ids"))


FIELD_CHANGE_COUNTS_SQL = f"""
WITH d AS ({SNAPSHOT_DAY_DIFF_SQL})
SELECT ingest_date, previous_date, field, count(*) AS changed_ids
FROM (SELECT ingest_date, previous_date, unnest(changed_fields) AS field FROM d WHERE change = 'changed')
GROUP BY ALL
"""

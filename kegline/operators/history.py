"""Per-id history across daily snapshots: versions, day-to-day changes,
slowly changing history and the current directory.

An id's version on a day is its snapshot row with the latest fetched_at,
ties broken by the greatest content (fields in order, as text, NULL lowest).
Consecutive snapshot days are linked through a per-day table (one row per
calendar day, so it is broadcast); every other step is an aggregate or a
join keyed by (day, id), and windows only run per id over at most one row
per snapshot day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.schema import DIRECTORY_FIELDS

CONTENT = DIRECTORY_FIELDS
VALUE_FIELDS = tuple(f for f in DIRECTORY_FIELDS if f != "id")


def day_versions(snapshots: DataFrame) -> DataFrame:
    """(ingest_date, id, ...fields): one version per id and snapshot day."""
    best = F.max(F.struct("fetched_at", *VALUE_FIELDS)).alias("_v")
    v = snapshots.where(F.col("id").isNotNull()).groupBy("ingest_date", "id").agg(best)
    return v.select("ingest_date", "id", *[F.col(f"_v.{f}").alias(f) for f in VALUE_FIELDS])


def day_links(days: DataFrame) -> DataFrame:
    """(ingest_date, previous_date, next_date) over the distinct snapshot days."""
    # A single-partition window over at most one row per calendar day.
    w = Window.orderBy("ingest_date")
    d = days.select("ingest_date").distinct()
    return d.select("ingest_date", F.lag("ingest_date").over(w).alias("previous_date"),
                    F.lead("ingest_date").over(w).alias("next_date"))


def same_content(a: DataFrame, b: DataFrame, fields=VALUE_FIELDS) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def _prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def diff_days(versions: DataFrame) -> DataFrame:
    """Ids added, removed or changed between each snapshot day and the
    previous one, with the names of changed fields."""
    links = F.broadcast(day_links(versions))
    cur = versions.join(links.select("ingest_date", "previous_date"), "ingest_date")
    prev = versions.join(links.select("ingest_date", "next_date"), "ingest_date").where(F.col("next_date").isNotNull())
    prev = _prefixed(prev, "p_")
    j = cur.join(
        prev, (cur["ingest_date"] == prev["p_next_date"]) & (cur["id"] == prev["p_id"]), "full"
    )
    day = F.coalesce(cur["ingest_date"], prev["p_next_date"])
    previous = F.coalesce(cur["previous_date"], prev["p_ingest_date"])
    changed = F.filter(
        F.array(*[F.when(~cur[f].eqNullSafe(prev["p_" + f]), F.lit(f)) for f in CONTENT]), lambda x: x.isNotNull()
    )
    change = (
        F.when(prev["p_id"].isNull(), "added").when(cur["id"].isNull(), "removed")
        .when(F.size(changed) > 0, "changed")
    )
    out = j.select(
        day.alias("ingest_date"), previous.alias("previous_date"), F.coalesce(cur["id"], prev["p_id"]).alias("id"),
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
    return out.where(F.col("previous_date").isNotNull() & F.col("change").isNotNull())


def build_history(versions: DataFrame) -> DataFrame:
    """Slowly changing history (one row per version with validity dates)
    built from all snapshot days at once.

    A version starts where an id's row doesn't repeat that of the snapshot day
    before. It is valid until the snapshot day after its last row (NULL when none),
    which is the one before the id's next version. All steps work on the rows of one id,
    so ``versions`` that are partitioned by id aren't shuffled again."""
    links = F.broadcast(day_links(versions))
    own = Window.partitionBy("id")
    by_day = own.orderBy("ingest_date")
    rows = versions.join(links, "ingest_date").withColumns({
        "_before": F.lag(F.struct("ingest_date", "next_date", *VALUE_FIELDS)).over(by_day),
        "_last": F.max(F.struct("ingest_date", "next_date")).over(own),
    })
    same = F.col("_before.ingest_date").eqNullSafe(F.col("previous_date"))
    for f in VALUE_FIELDS:
        same = same & F.col(f"_before.{f}").eqNullSafe(F.col(f))
    starts = rows.where(F.col("_before").isNull() | ~same)
    following = F.lead(F.struct(F.col("_before.next_date").alias("t"))).over(by_day)
    starts = starts.withColumn("valid_to", F.when(following.isNull(), F.col("_last.next_date")).otherwise(following["t"]))
    return starts.select(
        F.row_number().over(by_day).cast("int").alias("version"),
        F.col("ingest_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "id",
        *VALUE_FIELDS,
    )


def history_before(history: DataFrame, day: _dt.date) -> DataFrame:
    """The history as it was before ``day`` was merged: versions that began
    since are gone, and those that ended since are open again."""
    ended = F.coalesce(F.col("valid_to") < F.lit(day), F.lit(False))
    return history.where(F.col("valid_from") < F.lit(day)).withColumns(
        {"valid_to": F.when(ended, F.col("valid_to")), "is_current": ~ended}
    )


def merge_history_day(history: DataFrame, versions: DataFrame, day: _dt.date) -> DataFrame:
    """Merge one snapshot day's versions into a history table: unchanged ids
    keep their open version, changed ids close it and open a new one, absent
    ids are closed and new or returning ids open a version.

    What ``day`` or later days had changed is taken back first, so merging a
    day again changes nothing, and a corrected day replaces its old rows. Days
    after it then have to be merged again, in order."""
    history = history_before(history, day)
    cols = history.columns
    new = versions.where(F.col("ingest_date") == F.lit(day)).drop("ingest_date")
    open_ = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    maxv = history.groupBy("id").agg(F.max("version").alias("_maxv"))
    o = _prefixed(open_, "o_")
    j = new.join(o, new["id"] == o["o_id"], "full")
    same = F.lit(True)
    for f in VALUE_FIELDS:
        same = same & new[f].eqNullSafe(o["o_" + f])
    j = j.withColumn("_same", new["id"].isNotNull() & o["o_id"].isNotNull() & same)
    keep_open = j.where("_same").select(*[F.col("o_" + c).alias(c) for c in cols])
    to_close = j.where(o["o_id"].isNotNull() & ~F.col("_same")).select(
        *[(F.lit(day).alias(c) if c == "valid_to" else F.lit(False).alias(c) if c == "is_current"
           else F.col("o_" + c).alias(c)) for c in cols]
    )
    opened = j.where(new["id"].isNotNull() & ~F.col("_same")).select(new["id"].alias("id"), *[new[f] for f in VALUE_FIELDS])
    opened = opened.join(maxv, "id", "left").select(
        (F.coalesce("_maxv", F.lit(0)) + 1).cast("int").alias("version"),
        F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        "id", *VALUE_FIELDS,
    )
    return closed.unionByName(keep_open).unionByName(to_close).unionByName(opened).select(*cols)


def upsert_current(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Keyed merge of day versions into the current directory (id, fields,
    first_seen, last_seen). Each id keeps the version of its latest day, so
    merging days in any order, or a day twice, gives the same table. Of two
    versions of one day, the one merged last stays."""
    incoming = versions.select(
        "id", *VALUE_FIELDS, F.col("ingest_date").alias("first_seen"), F.col("ingest_date").alias("last_seen"), F.lit(1).alias("_new")
    )
    both = incoming if current is None else current.withColumn("_new", F.lit(0)).select(*incoming.columns).unionByName(incoming)
    merged = both.groupBy("id").agg(
        F.max(F.struct("last_seen", "_new", *VALUE_FIELDS)).alias("_v"), F.min("first_seen").alias("first_seen")
    )
    return merged.select(
        "id", *[F.col(f"_v.{f}").alias(f) for f in VALUE_FIELDS], "first_seen", F.col("_v.last_seen").alias("last_seen")
    )


def with_presence(current: DataFrame) -> DataFrame:
    """Adds present_in_latest: last_seen equals the latest day in the table."""
    top = current.agg(F.max("last_seen")).first()[0]
    return current.withColumn("present_in_latest", F.coalesce(F.col("last_seen") == F.lit(top), F.lit(False)))

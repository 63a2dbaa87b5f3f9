"""Daily snapshots kept as changes: one full day, then what each day added and removed.

The archive's log names the run that holds each day's changes. A day that is archived
again, or late, is replaced together with the changes of the day after it, in one
commit, so every other day restores to what it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from kegline.operators.publish import row_hashes
from kegline.schema import RAW_TEXT_SCHEMA, SOURCE_FIELDS
from kegline.sources import tables
from kegline.sources.commits import commit, new_run, newest, read_log, read_parts, write_run
from kegline.sources.lake import new_run_dir, stored
from kegline.sources.snapshot_sql import SNAPSHOT_CTES
from kegline.sources.snapshots import day_snapshots

TABLE = "changes"
DAY = "ingest_date"
# ``copies`` says how many more (or, below 0, fewer) copies of the record the day has.
CHANGES_SCHEMA = StructType([*RAW_TEXT_SCHEMA.fields, StructField("copies", LongType()), StructField(DAY, DateType())])
_LOG = "ingest_date date, previous_date date, records long, added long, removed long, run string, number long"


def archived_days(spark: SparkSession, archive: str) -> DataFrame:
    """One row per archived day: the day before it, its records, and how many it added and removed."""
    log = read_log(spark, archive)
    return spark.createDataFrame([], _LOG) if log is None else newest(log, [DAY])


def _counted(spark: SparkSession, archive: str, days: Sequence[_dt.date]) -> DataFrame:
    """(day, fields, copies) of archived ``days``, added up from the changes until then."""
    if not days:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    parts = archived_days(spark, archive).where(F.col(DAY) <= F.lit(max(days)))
    changes = read_parts(spark, archive, TABLE, CHANGES_SCHEMA, parts, [DAY])
    upto = F.explode(F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col(DAY)))
    sums = changes.select(*SOURCE_FIELDS, "copies", upto.alias("_day")).groupBy("_day", *SOURCE_FIELDS).agg(F.sum("copies").alias("copies"))
    return sums.where("copies != 0").select(*SOURCE_FIELDS, "copies", F.col("_day").alias(DAY))


def restore_day(spark: SparkSession, archive: str, day: _dt.date) -> DataFrame:
    """The records of one archived day, each as often as its snapshot held it."""
    known = archived_days(spark, archive).where(F.col(DAY) == F.lit(day))
    if known.isEmpty():
        raise ValueError(f"{day} is not in the archive")
    rows = _counted(spark, archive, [day])
    return rows.select(*SOURCE_FIELDS, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*SOURCE_FIELDS)


def archive_days(snapshots: DataFrame, archive: str) -> None:
    """Add the days of ``snapshots`` (the source fields and ingest_date) to the archive,
    or replace them. Rows without a day are left out.

    Only these days and the one after each are written. What earlier runs archived is
    read only where a day has to be compared with it."""
    spark = snapshots.sparkSession
    # Most records stay the same for many days, so each is kept once with its days. Equal
    # records are brought together first, which is the only shuffle of whole snapshots.
    rows = snapshots.where(F.col(DAY).isNotNull()).select(*SOURCE_FIELDS, DAY).repartition(*SOURCE_FIELDS)
    rows = rows.groupBy(*SOURCE_FIELDS, DAY).agg(F.count(F.lit(1)).alias("copies"))
    records = stored(rows.groupBy(*SOURCE_FIELDS).agg(F.collect_list(F.struct("copies", DAY)).alias("days")), "snapshot_archive")
    rows = records.select(*SOURCE_FIELDS, F.inline("days"))
    given = {r[0] for r in rows.select(DAY).distinct().collect()}  # one row per calendar day
    if not given:
        return
    days = sorted(given | {r[0] for r in archived_days(spark, archive).select(DAY).collect()})
    before = dict(zip(days[1:], days))
    changed = [d for d in days if d in given or before.get(d) in given]
    compared = {before[d] for d in changed if d in before} | set(changed)
    others = _counted(spark, archive, sorted(compared - given))
    contents = rows.unionByName(others)

    # Each day's copies count for the day itself and against the next one.
    links = spark.createDataFrame([(d, d, 1) for d in changed] + [(before[d], d, -1) for d in changed if d in before], "_from date, _to date, sign int")
    held = others.select(*SOURCE_FIELDS, F.array(F.struct("copies", DAY)).alias("days"))
    together = records.unionByName(held).repartition(*SOURCE_FIELDS).select(*SOURCE_FIELDS, F.inline("days"))
    signed = together.join(F.broadcast(links), F.col(DAY) == F.col("_from"))
    changes = signed.groupBy("_to", *SOURCE_FIELDS).agg(F.sum(F.col("copies") * F.col("sign")).alias("copies")).where("copies != 0")
    run = new_run()
    write_run(changes.select(*SOURCE_FIELDS, "copies", F.col("_to").alias(DAY)), archive, TABLE, run, [DAY])

    parts = spark.createDataFrame([(d, before.get(d)) for d in changed], "ingest_date date, previous_date date")
    written = read_parts(spark, archive, TABLE, CHANGES_SCHEMA, parts.withColumn("run", F.lit(run)), [DAY])
    more, fewer = (F.sum(F.greatest(F.col("copies") * s, F.lit(0))) for s in (1, -1))
    sizes = contents.groupBy(DAY).agg(F.sum("copies").alias("records"))
    entries = parts.join(sizes, DAY, "left").join(written.groupBy(DAY).agg(more.alias("added"), fewer.alias("removed")), DAY, "left")
    commit(entries.fillna(0, ["records", "added", "removed"]), archive, run)


def archive_report(snapshots: DataFrame, archive: str) -> DataFrame:
    """One row per archived day: what it changed, and ``restored_equal``, whether it
    restores to the same records, as often, as ``snapshots`` hold.

    All days are compared at once: sums of record hashes, which each day's changes raise
    or lower, have to equal those of its snapshot."""
    spark = snapshots.sparkSession
    days = archived_days(spark, archive)
    changes = read_parts(spark, archive, TABLE, CHANGES_SCHEMA, days, [DAY])
    hashes = [F.xxhash64(F.lit(n), *[x for c in SOURCE_FIELDS for x in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)") for n in (1, 2)]
    moved = changes.select(DAY, "copies", *[h.alias(f"h{n}") for n, h in enumerate(hashes, 1)]).groupBy(DAY).agg(
        F.sum("copies").alias("rows"), *[F.sum((F.col(h) * F.col("copies")).cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")])
    so_far = Window.orderBy(DAY)  # over one row per calendar day
    sums = ("rows", "h1", "h2")
    restored = days.join(moved, DAY, "left").select(
        DAY, "previous_date", "records", "added", "removed", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums])
    held = snapshots.select(*SOURCE_FIELDS, DAY).groupBy(DAY)
    held = held.agg(*row_hashes(snapshots.select(*SOURCE_FIELDS))).select(F.col(DAY).alias("_day"), *[F.col(c).alias(f"_{c}") for c in sums])
    equal = F.lit(True)
    for c in sums:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return restored.join(held, F.col(DAY) == F.col("_day"), "left").select(
        DAY, "previous_date", "records", "added", "removed", equal.alias("restored_equal"))


def archive_snapshots_as_changes(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Archive every day's snapshot in ``archive`` (default: a new one) as changes, and
    report each day's size, changes and whether it can be restored."""
    snapshots = day_snapshots(tables.brewery_records(spark, root))
    archive = archive or new_run_dir(spark, "snapshot_archive")
    archive_days(snapshots, archive)
    return archive_report(snapshots, archive)


_FIELDS = ", ".join(SOURCE_FIELDS)

ARCHIVE_SNAPSHOTS_AS_CHANGES_SQL = f"""
WITH {SNAPSHOT_CTES},
days AS (SELECT ingest_date, count(*) AS records, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date,
                lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date FROM snapshots GROUP BY ingest_date),
n AS (SELECT ingest_date, {_FIELDS}, count(*) AS n FROM snapshots GROUP BY ALL),
d AS (SELECT day, {_FIELDS}, sum(n) AS n FROM (
        SELECT ingest_date AS day, {_FIELDS}, n FROM n
        UNION ALL SELECT next_date, {_FIELDS}, -n FROM n JOIN days USING (ingest_date) WHERE next_date IS NOT NULL) GROUP BY ALL)
SELECT ingest_date, previous_date, records, CAST(sum(greatest(d.n, 0)) AS BIGINT) AS added,
       CAST(sum(greatest(-d.n, 0)) AS BIGINT) AS removed, true AS restored_equal
FROM days JOIN d ON day = ingest_date GROUP BY ALL
"""

"""Keeping stored copies of the curated table in shape: repairing a mirror and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.operators.publish import fingerprint, row_hashes
from kegline.schema import LOCATION_KEYS
from kegline.sources.lake import stored
from kegline.sources.locations import location_files, read_locations, write_locations

FILE_BYTES = 128 << 20


def _at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of some locations; NULL is a location like others."""
    named = places.select(*[F.col(k).alias(f"_{k}") for k in LOCATION_KEYS])
    return rows.join(named, F.col("country").eqNullSafe(F.col("_country")) & F.col("state").eqNullSafe(F.col("_state")), "left_semi")


def sync_mirror(spark: SparkSession, primary: str, mirror: str) -> DataFrame:
    """Make the curated table at ``mirror`` equal to that at ``primary``.

    Both copies are fingerprinted by location. Only locations that differ are copied,
    and those that the primary lacks are removed, in one commit; it is an error if the
    copies differ afterwards. Returns (country, state, action, row_count) for every
    location of either: 'added', 'removed', 'replaced' or 'same', and the rows that
    the mirror holds there now."""
    def prints(root: str, name: str) -> DataFrame:
        rows = read_locations(spark, root)
        return rows.groupBy(*LOCATION_KEYS).agg(F.struct(*row_hashes(rows)).alias(name))

    # Tagged and grouped instead of joined, as NULL is a value here.
    sides = prints(primary, "p").withColumn("m", F.lit(None)).unionByName(prints(mirror, "m").withColumn("p", F.lit(None)))
    both = sides.groupBy(*LOCATION_KEYS).agg(F.first("p", True).alias("p"), F.first("m", True).alias("m"))
    action = F.when(F.col("m").isNull(), "added").when(F.col("p").isNull(), "removed").when(F.col("p") == F.col("m"), "same").otherwise("replaced")
    plan = stored(both.select(*LOCATION_KEYS, action.alias("action"), F.coalesce("p.rows", F.lit(0)).alias("row_count")), "mirror")
    if not plan.where("action != 'same'").isEmpty():
        rows = _at(read_locations(spark, primary), plan.where("action in ('added', 'replaced')"))
        write_locations(rows, mirror, removed=plan.where("action = 'removed'"))
        if fingerprint(read_locations(spark, primary)).first() != fingerprint(read_locations(spark, mirror)).first():
            raise RuntimeError(f"{mirror} differs from {primary} after the copy")
    return plan


def compact_locations(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the curated table at ``root`` into files of about ``file_bytes``.

    Only locations with more files than they need are rewritten, each into one file
    unless its rows take more room, and all count with one commit, once the new files
    hold the same rows as the old ones. Returns (country, state, row_count,
    files_before, files_after) for every location."""
    before = stored(location_files(spark, root), "compaction")
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    done = F.col("file_bytes").eqNullSafe(F.lit(file_bytes))
    due = stored(before.where((F.col("files") > needed) & ~done).select(*LOCATION_KEYS, needed.alias("files")), "compaction")
    if not due.isEmpty():
        rows = fingerprint(read_locations(spark, root)).first()
        write_locations(_at(read_locations(spark, root), due), root, files=due, file_bytes=file_bytes)
        if fingerprint(read_locations(spark, root)).first() != rows:
            raise RuntimeError(f"the rows of {root} changed while its files were merged")
    counts = before.select(*LOCATION_KEYS, F.col("files").alias("b"), F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("n")).union(
        location_files(spark, root).select(*LOCATION_KEYS, F.lit(None), "files", "row_count"))
    return counts.groupBy(*LOCATION_KEYS).agg(F.max("n").alias("row_count"), F.max("b").alias("files_before"), F.max("a").alias("files_after"))

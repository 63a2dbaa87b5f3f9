"""A curated table whose locations (country and state) are replaced one by one.

Each location's files lie in the folder of the run that wrote them last. Replacing
or removing some of them is one commit; the files of all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions.text import empty_to_null
from kegline.schema import DIRECTORY_SCHEMA, LOCATION_KEYS
from kegline.sources.commits import commit, new_run, newest, read_log, read_parts
from kegline.sources.lake import stored

TABLE = "breweries"
DETAILS = "country string, state string, held boolean, file_bytes long, run string, number long"
_ROW = "_file"


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """The locations that the table holds, with their runs; '' is stored and read as NULL."""
    log = read_log(spark, root)
    return spark.createDataFrame([], DETAILS) if log is None else newest(log, LOCATION_KEYS).where("held")


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``; an empty country or state reads back as NULL."""
    return read_parts(spark, root, TABLE, DIRECTORY_SCHEMA, _entries(spark, root), LOCATION_KEYS)


def write_locations(rows: DataFrame, root: str, removed: DataFrame | None = None, files: DataFrame | None = None, file_bytes: int | None = None) -> None:
    """Replace the locations that ``rows`` hold, and remove those of ``removed``.

    ``files`` (country, state, files) says over how many files to spread a location's
    rows (default: 1); ``file_bytes`` notes the file size that this was made for."""
    spark, run = rows.sparkSession, new_run()
    rows = rows.withColumns({k: empty_to_null(k) for k in LOCATION_KEYS})
    if files is None:
        spread = rows.withColumn(_ROW, F.lit(0))
    else:
        wanted = files.select(*[F.col(k).alias(f"_{k}") for k in LOCATION_KEYS], "files")
        same = F.col("country").eqNullSafe(F.col("_country")) & F.col("state").eqNullSafe(F.col("_state"))
        spread = rows.join(wanted, same, "left").withColumn(_ROW, F.floor(F.rand(0) * F.coalesce("files", F.lit(1))))
    spread = spread.repartition(*LOCATION_KEYS, _ROW).select(*rows.columns)
    spread.write.partitionBy(*LOCATION_KEYS).parquet(f"{root}/{TABLE}/run={run}")
    commit_locations(spark, root, run, removed, file_bytes)


def commit_locations(spark: SparkSession, root: str, run: str, removed: DataFrame | None = None, file_bytes: int | None = None) -> None:
    """Let the files of ``run`` stand for the locations that they hold."""
    back = spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{root}/{TABLE}/run={run}").select(*LOCATION_KEYS).distinct().withColumn("held", F.lit(True))
    if removed is not None:
        back = back.union(removed.select(*LOCATION_KEYS, F.lit(False)))
    commit(stored(back.withColumn("file_bytes", F.lit(file_bytes).cast("long")), "locations"), root, run)


def location_files(spark: SparkSession, root: str) -> DataFrame:
    """Per location: its data files, their bytes, its rows, and the file size it was written for.
    No column is read, only what the files tell about themselves."""
    entries = _entries(spark, root)
    runs = [r["run"] for r in entries.select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], "country string, state string, files long, bytes long, row_count long, file_bytes long")
    rows = spark.read.schema(DIRECTORY_SCHEMA).option("basePath", f"{root}/{TABLE}").parquet(*[f"{root}/{TABLE}/run={r}" for r in runs])
    per_file = rows.groupBy(*LOCATION_KEYS, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_file.withColumn("run", F.regexp_extract("file_path", r"/run=([0-9a-f]+)/", 1))
    named = entries.select(*[F.col(k).alias(f"_{k}") for k in LOCATION_KEYS], F.col("run").alias("_run"), "file_bytes")
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("state").eqNullSafe(F.col("_state")) & (F.col("run") == F.col("_run"))
    return per_file.join(named, same).groupBy(*LOCATION_KEYS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("n").alias("row_count"), F.first("file_bytes").alias("file_bytes"))

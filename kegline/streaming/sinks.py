"""Stream sources and micro-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kegline.sources.lake import read_parquet, work_root, write_parquet
from kegline.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``<root>/<name>.parquet`` (a file or a folder of
    files) read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    try:
        is_dir = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        ).getFileStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)).isDirectory()
    except Exception:
        is_dir = False
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update") -> None:
    """Process everything available now in micro-batches and stop. Progress
    and operator state live in ``checkpoint``; running again resumes."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def try_read(spark: SparkSession, uri: str, schema: StructType) -> DataFrame | None:
    try:
        return read_parquet(spark, uri, schema)
    except AnalysisException:
        return None


def partition_filter(values: Sequence[tuple], columns: Sequence[str]):
    """OR of per-partition equality conjunctions (a pruning filter)."""
    if len(columns) == 1 and all(row[0] is not None for row in values):
        return F.col(columns[0]).isin([row[0] for row in values])
    terms = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, row)])
        for row in values
    ]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def in_partitions(df: DataFrame, values: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` in the given partitions, which may be many: each column's
    values prune the folders to read, and a join with the partitions decides."""
    for k, c in enumerate(columns):
        filled = F.col(c).isin(list({row[k] for row in values if row[k] is not None}))
        df = df.where(filled | F.col(c).isNull() if any(row[k] is None for row in values) else filled)
    if len(columns) == 1:
        return df
    schema = StructType([StructField(f"_{c}", df.schema[c].dataType) for c in columns])
    named = F.broadcast(df.sparkSession.createDataFrame(list(values), schema))
    return df.join(named, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), "left_semi")


def upsert_partitions(updates: DataFrame, uri: str, keys: Sequence[str], partition_by: Sequence[str],
                      schema: StructType, combine: Callable[[DataFrame], DataFrame] | None = None,
                      rebalance: bool = True) -> list[tuple]:
    """Merge ``updates`` into the table at ``uri`` by ``keys``: rows with an
    updated key are replaced, others kept. With ``combine``, old and new rows
    are put through it together instead, and it returns one row per key. Only the partitions the updates
    touch are read and rewritten (a dynamic overwrite), and the merged rows
    are checkpointed first so the rewrite never reads the files it replaces.
    Replaying the same updates gives the same table. ``rebalance=False`` spares a
    shuffle where the merged rows already come partition by partition. Returns the
    touched partition values."""
    spark = updates.sparkSession
    work_root(spark)
    updates = updates.select(*schema.fieldNames())
    touched = [tuple(r) for r in updates.select(*partition_by).distinct().collect()]
    if not touched:
        return touched
    existing = try_read(spark, uri, schema)
    if existing is not None:
        existing = in_partitions(existing, touched, partition_by)
        if combine:
            merged = combine(existing.unionByName(updates)).select(*schema.fieldNames())
        else:
            cond = reduce(lambda a, b: a & b, [existing[k].eqNullSafe(updates[k]) for k in keys])
            merged = existing.join(updates, cond, "left_anti").unionByName(updates)
    else:
        merged = updates
    write_parquet(merged.checkpoint(), uri, partition_by=partition_by, overwrite="dynamic", rebalance=rebalance)
    return touched

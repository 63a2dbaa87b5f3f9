"""Where jobs write: run folders under the shared folder the session names in
``spark.checkpoint.dir``, and the writers and readers of lake tables."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own (and the setting is then set);
    a cluster session without it is an error, since a machine-local folder
    is not visible to executors."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="kegline-")
        spark.conf.set("spark.checkpoint.dir", root)
    root = root.rstrip("/")
    _ensure_context_checkpoint_dir(spark, root)
    return root


def _ensure_context_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """``DataFrame.checkpoint()`` writes to the SparkContext's checkpoint
    folder; point it at the session's setting when it is not set yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (never reused, never cleared)."""
    return f"{work_root(spark)}/kegline/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a run folder of ``job`` and read back: later steps start
    from the files, which outlive lost executors, and plan with their true size."""
    uri = new_run_dir(df.sparkSession, job)
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


_VERSIONS = "number long, upto date, folder string"


def _newest(spark: SparkSession, table: str, before: _dt.date | None = None):
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{table}/versions")
        if before is not None:
            versions = versions.where(F.col("upto").isNull() | (F.col("upto") < F.lit(before)))
        return versions.orderBy(F.desc("number")).first()
    except AnalysisException:  # no version yet
        return None


def latest_version(spark: SparkSession, table: str, before: _dt.date | None = None) -> tuple[DataFrame | None, _dt.date | None]:
    """The newest complete version of a table that ``publish_version`` keeps,
    and the last day merged into it; (None, None) if there is none. With ``before``,
    the newest version into which neither that day nor a later one was merged."""
    newest = _newest(spark, table, before)
    return (None, None) if newest is None else (spark.read.parquet(f"{table}/{newest['folder']}"), newest["upto"])


def publish_version(df: DataFrame, table: str, upto: _dt.date | None) -> DataFrame:
    """Write ``df`` as the next version of ``table``, which may be made from the
    last one. It counts once it is written whole: a run that stops halfway
    changes nothing for readers. Earlier versions stay."""
    spark, newest, folder = df.sparkSession, _newest(df.sparkSession, table), uuid.uuid4().hex
    df.write.parquet(f"{table}/{folder}")
    entry = [(newest["number"] + 1 if newest else 1, upto, folder)]
    spark.createDataFrame(entry, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return spark.read.schema(df.schema).parquet(f"{table}/{folder}")


def write_parquet(
    df: DataFrame,
    uri: str,
    partition_by: tuple[str, ...] | list[str] = (),
    overwrite: str = "static",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``uri``.

    ``overwrite='static'`` replaces the whole table, so partitions that
    vanished are removed; ``'dynamic'`` replaces only the partitions present
    in ``df`` (a per-day rewrite that leaves other days alone). Rows are
    rebalanced on the partition keys first so each partition folder gets few,
    well-sized files; adaptive execution splits a hot partition key (such as
    one state holding a large share of rows) across several tasks. Rows that come
    from a table with the same folders, file by file, don't need that shuffle:
    ``rebalance=False``."""
    if overwrite == "dynamic" and partition_by and not _exists(df.sparkSession, uri):
        # Nothing to preserve yet: a static commit gives the same table and
        # skips moving every partition folder one by one.
        overwrite = "static"
    writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    w = writer_df.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    if not partition_by:
        w.parquet(uri)
        return
    w.partitionBy(*partition_by).parquet(uri)


def _exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists (True when it cannot be checked)."""
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(uri)
        return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
    except Exception:
        return True


def read_parquet(spark: SparkSession, uri: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table, with an explicit schema when given so partition
    values keep their text ('01' stays '01') and column order is fixed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(uri)
    return df.select(*schema.fieldNames()) if schema is not None else df


def list_layer_files(spark: SparkSession, layer_uri: str) -> DataFrame:
    """Data files stored under one layer folder (recursively), with their
    size: (path, relative_dir, length). Only file metadata is read. Hidden
    ('.') and marker ('_') files are skipped, and since the folder itself is
    listed, a sibling such as 'bronze_old' is never mistaken for 'bronze'."""
    base = layer_uri.rstrip("/")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base).select("path", "length")
    )
    rel = F.regexp_replace("path", r"^.*?" + base.split("://")[-1].replace(".", r"\.") + "/", "")
    return files.select(
        "path", F.regexp_replace(rel, r"/?[^/]*$", "").alias("relative_dir"), "length"
    )

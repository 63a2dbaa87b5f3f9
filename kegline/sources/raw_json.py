"""Raw snapshot layouts: JSON Lines (one object per line) and the original
raw layer's pretty-printed JSON arrays (one array per file).

Both keep NULL fields as JSON null, so a field-presence check on the stored
snapshot never reports a false gap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from kegline.schema import RAW_TEXT_SCHEMA, SOURCE_FIELDS

DAY_COLUMN = "ingest_date"

RAW_SNAPSHOT_SCHEMA = StructType(RAW_TEXT_SCHEMA.fields + [StructField(DAY_COLUMN, DateType())])

_NULLS_KEPT = {"ignoreNullFields": "false"}


def write_json_lines(df: DataFrame, uri: str, fields: Sequence[str] = SOURCE_FIELDS) -> None:
    """Store each day's rows as JSON Lines under ``uri/ingest_date=<day>/``,
    replacing only the days present in ``df``."""
    out = df.select(*fields, DAY_COLUMN)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(DAY_COLUMN)
        .json(uri)
    )


def read_json_lines(spark: SparkSession, uri: str, schema: StructType = RAW_SNAPSHOT_SCHEMA) -> DataFrame:
    """Read JSON Lines snapshots with an all-text schema. A malformed line
    (such as a pretty-printed array read in this layout) fails the read
    instead of turning into corrupt rows."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(uri).select(*schema.fieldNames())


def write_json_arrays(
    df: DataFrame, uri: str, fields: Sequence[str] = SOURCE_FIELDS, objects_per_file: int = 50_000
) -> None:
    """Store each day's rows as pretty-printed JSON arrays of objects under
    ``uri/ingest_date=<day>/``, one array per file. Objects are serialised on
    the JVM; each task then joins its objects of a day into arrays of at most
    ``objects_per_file`` objects, so a large day is spread over several files,
    never gathered into one task, and no single value grows with the input.
    Replaces only the days present in ``df``."""
    day_column = DAY_COLUMN
    limit = max(1, int(objects_per_file))

    def arrays_per_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Join one task's JSON objects into pretty-printed arrays per day
        (a closure, so executors need nothing but pandas to run it)."""
        parts: dict = {}

        def emit(day, objs):
            return pd.DataFrame({day_column: [day], "value": ["[\n  " + ",\n  ".join(objs) + "\n]"]})

        for b in batches:
            for day, objs in b.groupby(day_column, sort=False)["obj"]:
                pending = parts.setdefault(day, [])
                pending.extend(objs.tolist())
                while len(pending) >= limit:
                    yield emit(day, pending[:limit])
                    del pending[:limit]
        for day, pending in parts.items():
            if pending:
                yield emit(day, pending)

    obj = F.to_json(F.struct(*[F.col(f) for f in fields]), _NULLS_KEPT)
    objs = df.select(F.col(DAY_COLUMN), obj.alias("obj"))
    arrays = objs.mapInPandas(arrays_per_day, StructType([StructField(DAY_COLUMN, DateType()),
                                                            StructField("value", StringType())]))
    (
        arrays.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .partitionBy(DAY_COLUMN)
        .text(uri)
    )


def read_json_arrays(spark: SparkSession, uri: str, schema: StructType = RAW_SNAPSHOT_SCHEMA) -> DataFrame:
    """Read array-layout snapshots (whole-file JSON, one row per element)."""
    return (
        spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(uri)
        .select(*schema.fieldNames())
    )


def scan_snapshot(spark: SparkSession, uri: str, run_date, schema: StructType = RAW_SNAPSHOT_SCHEMA) -> DataFrame:
    """One day's raw snapshot from a JSON Lines raw layer; the day filter
    prunes to that day's folder."""
    import datetime as _dt

    day = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return read_json_lines(spark, uri, schema).where(F.col(DAY_COLUMN) == F.lit(day))

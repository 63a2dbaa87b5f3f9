"""Raw-layer round trips: the archive written in a raw layout and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kegline.schema import SOURCE_FIELDS
from kegline.sources import tables
from kegline.sources.lake import new_run_dir
from kegline.sources.raw_json import read_json_arrays, read_json_lines, write_json_arrays, write_json_lines

RAW_SNAPSHOT_SQL = f"SELECT {', '.join(SOURCE_FIELDS)}, ingest_date FROM brewery_records"


def read_snapshot_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store every day's raw rows as JSON Lines (NULL fields kept) and read
    them back as text fields plus the day from the folder name."""
    uri = f"{new_run_dir(spark, 'raw_json_lines')}/bronze"
    write_json_lines(tables.brewery_records(spark, root), uri)
    return read_json_lines(spark, uri)


def read_snapshot_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Store every day's raw rows as pretty-printed JSON arrays, the original
    raw layer's layout, and read them back with the whole-file reader."""
    uri = f"{new_run_dir(spark, 'raw_json_arrays')}/bronze"
    write_json_arrays(tables.brewery_records(spark, root), uri)
    return read_json_arrays(spark, uri)

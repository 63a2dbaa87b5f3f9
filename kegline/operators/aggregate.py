"""Grouped counts. Spark plans these as a partial (map-side) aggregate, one
shuffle on the keys and a final aggregate, so a hot key is pre-counted on
every task before the shuffle and skew costs little."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.text import empty_to_null
from kegline.schema import GOLD_KEYS, LOCATION_KEYS


def count_by_keys(
    df: DataFrame,
    keys: Sequence[str] = GOLD_KEYS,
    counted: str | None = None,
    name: str = "brewery_count",
) -> DataFrame:
    """One row per distinct key tuple with the count of rows (or of non-NULL
    ``counted``). Not distinct, unordered."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """Global row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def as_partition_keys(df: DataFrame, keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """'' becomes NULL in ``keys``, which is how an empty partition value of
    the curated table reads back. Lets a query skip the write/read round trip
    and still give the stored table's answer."""
    return df.withColumns({k: empty_to_null(k) for k in keys})


def gold_counts(curated: DataFrame) -> DataFrame:
    """Aggregate (gold) table from curated rows: rows per country, state and
    type, with '' country or state shown as NULL and '' type kept."""
    return count_by_keys(as_partition_keys(curated.select(*GOLD_KEYS)), GOLD_KEYS)

"""Data-quality checks. Each returns rows of (check, subject, observed,
passed), optionally with leading key columns, and never blocks a write on
its own; callers decide whether a failed check stops a publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One output row per (check, subject) pair and input row of ``df``."""
    items = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"), value.cast("long").alias("observed"))
            for check, subject, value in pairs
        ]
    )
    return df.select(*keys, F.inline(items))


def check_not_null(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows whose raw field is NULL ('' is not NULL), per field (and per ``by``).
    Run it before filling, which would hide NULLs."""
    counts = df.groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    out = _stack(counts, by, [("not_null", c, F.col(f"_n{i}")) for i, c in enumerate(columns)])
    return out.withColumn("passed", F.col("observed") == 0)


def check_min_rows(df: DataFrame, threshold: int = 200, by: Sequence[str] = (), subject: str = "rows") -> DataFrame:
    """Row count (per ``by``) with passed = count > threshold."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("observed"))
    return counts.select(
        *by, F.lit("min_rows").alias("check"), F.lit(subject).alias("subject"), "observed",
        (F.col("observed") > threshold).alias("passed"),
    )


def check_row_count_preserved(before: DataFrame, after: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """observed = rows after - rows before (per ``by``); passed when 0."""
    key = list(by) if by else ["_all"]
    if not by:
        before, after = before.withColumn("_all", F.lit(1)), after.withColumn("_all", F.lit(1))
    b = before.groupBy(*key).agg(F.count(F.lit(1)).alias("_b"))
    a = after.groupBy(*key).agg(F.count(F.lit(1)).alias("_a"))
    j = b.join(a, key, "full")
    observed = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_b"), F.lit(0))
    return j.select(
        *by, F.lit("row_count_preserved").alias("check"), F.lit("rows").alias("subject"),
        observed.cast("long").alias("observed"), (observed == 0).alias("passed"),
    )


def check_required_columns(df: DataFrame, required: Sequence[str]) -> list[tuple[str, bool]]:
    """For a typed DataFrame: whether each required column exists (exact name)."""
    present = set(df.columns)
    return [(c, c in present) for c in required]


def filter_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is NULL ('' and blanks are values), before any
    filling hides them."""
    return df.where(F.col(key).isNull())

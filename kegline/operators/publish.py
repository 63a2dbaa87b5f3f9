"""Publishing a computed DataFrame: mirrored writes and content fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_mirrored(df: DataFrame, uris: Sequence[str], writer: Callable[[DataFrame, str], None]) -> None:
    """Compute ``df`` once and write it to every uri. The result is persisted
    (memory and disk, recomputed from lineage if an executor is lost) for the
    duration of the writes. Copies are not atomic across uris."""
    kept = df.persist()
    try:
        for uri in uris:
            writer(kept, uri)
    finally:
        kept.unpersist()


def row_hashes(df: DataFrame) -> list[Column]:
    """Aggregates rows, h1 and h2: the row count and two order-independent sums of
    row hashes. Equal multisets of rows give equal ones; the sums are exact decimals,
    so they never overflow."""
    # Hashes skip NULLs, so each value comes with a flag that tells where one is.
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(F.lit(1), *cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(2), *cols).cast("decimal(38,0)")).alias("h2"),
    ]


def fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, h1, h2) that is equal for equal multisets of rows."""
    return df.agg(*row_hashes(df))

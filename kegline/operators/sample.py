"""Exact-size stratified sampling without replacement.

Each row gets a deterministic pseudo-random 64-bit key (a seeded hash of the
row and its number among equal rows, so a recomputed task draws the same keys). A stratum of ``n`` rows keeps
its ``k = ceil(fraction * n)`` smallest keys. The k-th key is found without
sorting a stratum in one task: rows are counted per (stratum, top 10 key
bits), the bucket holding the k-th key is found on that small table, the same
is repeated on the next 10 bits inside it, and only the rows of the final
cell (about n / 2**20 of a stratum) are ranked with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.operators.joins import join_small
from kegline.sources.lake import stored

_BITS = 10


def _boundary(counts: DataFrame, strata: Sequence[str], bucket: str, need: str) -> DataFrame:
    """Per stratum: the bucket where the running count reaches ``need`` and how
    many rows are still needed inside it."""
    w = Window.partitionBy(*strata).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = counts.withColumn("cum", F.sum("n").over(w))
    hit = run.where((F.col("cum") >= F.col(need)) & (F.col("cum") - F.col("n") < F.col(need)))
    return hit.select(
        *strata,
        F.col(bucket).alias(f"{bucket}_cut"),
        (F.col(need) - (F.col("cum") - F.col("n"))).alias(f"{bucket}_need"),
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int = 42,
    size_column: str = "stratum_rows",
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of every stratum of ``n`` rows, each
    row equally likely; NULL is a stratum value; repeated rows are distinct
    rows. Adds ``size_column`` (n). A fixed seed gives the same sample."""
    strata = list(strata)
    cols = list(df.columns)
    alias = {s: f"_s{i}" for i, s in enumerate(strata)}
    # Equal rows are counted and then numbered, which never gathers them in one task.
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    # Hashes skip NULLs, so each value comes with a flag that tells where one is.
    row = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
    keyed = stored(numbered.select(*cols, F.xxhash64(F.lit(seed), "_copy", *row).alias("_h")), "sample").withColumns(
        {
            "_b1": F.shiftright("_h", 64 - _BITS),
            "_b2": F.shiftright("_h", 64 - 2 * _BITS).bitwiseAND((1 << _BITS) - 1),
        }
    )
    renamed = [F.col(s).alias(alias[s]) for s in strata]
    keys = list(alias.values())

    def on(left: DataFrame, right: DataFrame):
        return [left[s].eqNullSafe(right[alias[s]]) for s in strata]

    sizes = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*renamed, "_n", F.ceil(F.col("_n") * F.lit(float(fraction))).cast("long").alias("_k"))

    # Level 1: buckets of the top key bits.
    c1 = keyed.groupBy(*strata, "_b1").agg(F.count(F.lit(1)).alias("n"))
    c1 = c1.join(sizes, on(c1, sizes)).select(*[c1[s].alias(alias[s]) for s in strata], "_b1", "n", "_k", "_n")
    cut1 = _boundary(c1.where(F.col("_k") > 0), keys, "_b1", "_k")
    cut1 = cut1.join(sizes.select(*[F.col(k).alias(k + "_") for k in keys], "_n"),
                     [cut1[k].eqNullSafe(F.col(k + "_")) for k in keys]).select(*keys, "_b1_cut", "_b1_need", "_n")

    # The cut tables hold one row per stratum: stored and broadcast after a
    # size check, so the snapshot is never shuffled by a (skewed) stratum.
    cut1 = stored(cut1, "sample")
    k1 = join_small(keyed, cut1, on(keyed, cut1)).select(
        *[keyed[c] for c in cols], "_h", "_b1", "_b2", "_b1_cut", "_b1_need", "_n"
    )
    # Level 2: inside the boundary bucket, buckets of the next key bits.
    inner = k1.where(F.col("_b1") == F.col("_b1_cut"))
    c2 = inner.groupBy(*renamed, "_b2", "_b1_need").agg(F.count(F.lit(1)).alias("n"))
    cut2 = _boundary(c2, keys, "_b2", "_b1_need")

    cut2 = stored(cut2, "sample")
    k2 = join_small(k1, cut2, on(k1, cut2), "left").select(
        *[k1[c] for c in cols], "_h", "_b1", "_b2", "_b1_cut", "_n", "_b2_cut", "_b2_need"
    )
    below = (F.col("_b1") < F.col("_b1_cut")) | (
        (F.col("_b1") == F.col("_b1_cut")) & (F.col("_b2") < F.col("_b2_cut"))
    )
    cell = (F.col("_b1") == F.col("_b1_cut")) & (F.col("_b2") == F.col("_b2_cut"))
    taken = k2.where(below)
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_h"))
    edge = k2.where(cell).withColumn("_r", rank).where(F.col("_r") <= F.col("_b2_need")).drop("_r")
    out = taken.unionByName(edge)
    return out.select(*[F.col(c) for c in cols], F.col("_n").alias(size_column))

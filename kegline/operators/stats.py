"""Exact order statistics per group without holding a group in one buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.operators.joins import join_small
from kegline.sources.lake import stored

# Rank accuracy of the bracketing sketch: it places values within n / ACCURACY
# ranks of the requested one.
ACCURACY = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (NULL keys are a
    group; NULL values are ignored); for an even count the mean of the two
    middle values.

    Pass one merges bounded quantile sketches per group to bracket the middle
    ranks with two values ``lo`` and ``hi`` and counts the rows below ``lo``.
    Pass two ranks only the rows between ``lo`` and ``hi`` (about 4 / ACCURACY
    of a large group) with a window. A group whose bracket misses the middle
    ranks, which the sketch's error bound rules out, is ranked in full, so
    the result is exact either way."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    delta = 2.0 / ACCURACY
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(F.lit(max(0.0, 0.5 - delta)), F.lit(min(1.0, 0.5 + delta))), ACCURACY)
        .alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    sketch = sketch.withColumns(
        {"_k1": F.floor((F.col("_n") + 1) / 2).cast("long"), "_k2": (F.floor(F.col("_n") / 2) + 1).cast("long")}
    )
    alias = {k: f"_g{i}" for i, k in enumerate(keys)}
    # Per-group tables (one row per group) are stored and broadcast after a
    # size check, so rows are never shuffled by a hot group to meet them.
    s = stored(sketch.select(*[F.col(k).alias(alias[k]) for k in keys], "_n", "_lo", "_hi", "_k1", "_k2"), "median")
    on = [vals[k].eqNullSafe(s[alias[k]]) for k in keys]
    joined = join_small(vals, s, on).select(*[vals[k] for k in keys], "_v", "_lo", "_hi", "_k1", "_k2")
    counts = joined.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    c = stored(counts.select(*[F.col(k).alias(alias[k]) for k in keys], "_below", "_upto"), "median")
    j2 = join_small(joined, c, [joined[k].eqNullSafe(c[alias[k]]) for k in keys]).select(
        *[joined[k] for k in keys], "_v", "_lo", "_hi", "_k1", "_k2", "_below", "_upto"
    )
    bracket_ok = (F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2"))
    cand = j2.where(~bracket_ok | F.col("_v").between(F.col("_lo"), F.col("_hi")))
    offset = F.when(bracket_ok, F.col("_below")).otherwise(F.lit(0))
    # Equal values are counted first, so a value that fills a group is one row.
    values = cand.groupBy(*keys, "_k1", "_k2", offset.alias("_offset"), "_v").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_v")) + F.col("_offset")
    ranked = values.withColumn("_last", upto)

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_rows") < F.col(rank)) & (F.col(rank) <= F.col("_last")), F.col("_v")))

    return ranked.groupBy(*keys).agg(((at("_k1") + at("_k2")) / 2).alias(name))

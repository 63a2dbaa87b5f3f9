"""Predicting a categorical field from other fields with backed-off group
majorities.

For each feature level (most specific first) the model is the most common
known label per feature value, learnt with one grouped count over labelled
rows; a row takes the prediction of the most specific level whose value was
seen with a label, else the overall most common label. On the labelled rows
themselves the most specific level is never less accurate than always
predicting the overall majority (within every group the group's majority
is at least as frequent as any other label)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.operators.joins import join_small
from kegline.sources.lake import stored


def _majority(labelled: DataFrame, keys: Sequence[str], label: str, name: str) -> DataFrame:
    counts = labelled.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_n"), F.asc(label)))
    return counts.withColumn("_r", best).where(F.col("_r") == 1).select(*keys, F.col(label).alias(name))


def predict_by_group_majority(df: DataFrame, label: str, levels: Sequence[Sequence[str]], out: str) -> DataFrame:
    """Adds ``out``: a prediction of ``label`` (NULL = unlabelled) from the
    feature column groups in ``levels``."""
    labelled = df.where(F.col(label).isNotNull())
    result = df
    picks: list[Column] = []
    for i, keys in enumerate(levels):
        name = f"_p{i}"
        model = stored(_majority(labelled, keys, label, name), "majority")
        result = join_small(result, model, [result[k].eqNullSafe(model[k]) for k in keys], "left").drop(
            *[model[k] for k in keys]
        )
        picks.append(F.col(name))
    overall = _majority(labelled.withColumn("_all", F.lit(1)), ["_all"], label, "_pg").first()
    picks.append(F.lit(overall["_pg"] if overall else None))
    return result.withColumn(out, F.coalesce(*picks)).drop(*[f"_p{i}" for i in range(len(levels))])

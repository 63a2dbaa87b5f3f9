"""Connected components of ids linked through shared attribute values.

Ids and attribute values form a bipartite graph (id - value). Labels start
as the id itself and repeatedly take the smallest label reachable through a
shared value: per value the minimum label of its ids (a partial aggregate,
so a value shared by a third of all ids is pre-reduced on every task), then
per id the minimum over its values, then the label of that label (pointer
jumping). The loop ends when no label changes;
each round's labels are checkpointed to the session's checkpoint folder,
which cuts the lineage and keeps recomputation after an executor loss short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.sources.lake import stored, work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (id, key): ids sharing a key are linked. Returns (id, label)
    where label is the smallest id of the id's component (binary order)."""
    work_root(edges.sparkSession)
    edges = edges.select("id", "key").distinct().checkpoint()
    labels = edges.select("id").distinct().withColumn("label", F.col("id"))
    while True:
        per_key = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("kl"))
        proposed = edges.join(per_key, "key").groupBy("id").agg(F.min("kl").alias("nl"))
        stepped = labels.join(proposed, "id", "left").select(
            "id", "label", F.least("label", F.coalesce("nl", "label")).alias("new")
        )
        # Shortcut: also take the label of the new label (pointer jumping),
        # so a long chain of links converges in far fewer rounds.
        hop = stepped.select(F.col("id").alias("_hid"), F.col("new").alias("_hl"))
        updated = (
            stepped.join(hop, stepped["new"] == hop["_hid"], "left")
            .select("id", F.least("new", F.coalesce("_hl", "new")).alias("new"), "label")
            .select("id", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_ch"))
            .checkpoint()
        )
        changed = updated.where(F.col("_ch")).limit(1).count()
        labels = updated.drop("_ch")
        if changed == 0:
            return labels


ONE_TASK_LINKS = 100_000  # of two ids each: a few MB


def _shuffled(column: str, seed: int) -> Column:
    """The id with a hash in front, so that comparing gives a pseudo-random order."""
    return F.struct(F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("id"))


def _roots(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pointers from each id of one task's links to its component's first id."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    yield pd.DataFrame({"id": list(parent), "to": [root(x) for x in parent]})


def linked_components(links: DataFrame, one_task: int = ONE_TASK_LINKS) -> DataFrame:
    """Connected components of direct links.

    ``links`` (a, b): each row links two ids; repeats, either direction and
    self-links are fine, rows with a NULL are ignored. Returns (id, component)
    for every id with a link to another id; component is the smallest id of
    its component.

    Each round points every id to the first id of its neighbourhood in a
    pseudo-random order, follows the pointers a few steps and contracts the
    links accordingly, which shrinks long chains and stars alike by a constant
    factor. A hub's neighbours are reduced by partial aggregation, and each round
    is stored, which cuts the lineage. Once at most ``one_task`` links are left,
    a single task ends the search."""
    links = stored(links.where("a != b").select("a", "b").distinct(), "components")
    parents: list[DataFrame] = []
    while links.limit(one_task + 1).count() > one_task:
        ways = links.union(links.select("b", "a"))
        near = ways.groupBy(F.col("a").alias("id")).agg(F.min(_shuffled("b", len(parents))).alias("near"))
        parent = stored(near.select("id", F.least("near", _shuffled("id", len(parents)))["id"].alias("to")), "components")
        parent = stored(_follow(_follow(parent, parent), parent), "components")
        parents.append(parent)
        ends = [parent.select(F.col("id").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = stored(links.where("a != b").distinct(), "components")
    ids = links.schema["a"].dataType.simpleString()
    parents.append(stored(links.repartition(1).mapInPandas(_roots, f"id {ids}, to {ids}"), "components"))
    roots = stored(reduce(_follow, parents), "components")
    smallest = roots.groupBy("to").agg(F.min("id").alias("component"))
    return stored(roots.join(smallest, "to").select("id", "component"), "components")


def _follow(pointers: DataFrame, parent: DataFrame) -> DataFrame:
    """Each pointer (id, to) moved on to where ``parent`` points from there."""
    step = parent.select(F.col("id").alias("to"), F.col("to").alias("next"))
    return pointers.join(step, "to", "left").select("id", F.coalesce("next", "to").alias("to"))

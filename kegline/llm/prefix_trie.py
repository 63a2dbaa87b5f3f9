"""The prefix trie of conversations: what many of them share from the first turn on.

Turns become fixed-size ids, and the first few of a conversation stand in columns of
their own. One ROLLUP over those columns aggregates the prefixes of every length at
once. Longer conversations go on in further blocks of columns, keyed by the node at
which the block before ended. A second ROLLUP, over the nodes, sums up subtrees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.sources.lake import stored

JOB = "prefix-trie"
WIDTH = 8  # turns of a block
TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
_ROLLED = ", ".join(TURNS)
# Of the turn columns, a prefix of ``level`` turns keeps the first ones; the others' bits are set.
_LEVEL = f"{WIDTH} - bit_count(grouping_id())"

PREFIXES_SQL = f"""
SELECT block, base, {_ROLLED}, {_LEVEL} AS level, min(conv_id) AS conv_id, count(*) AS n_convs,
       count_if(n_turns = {WIDTH} * block + {_LEVEL}) AS n_ends
FROM {{blocks}} GROUP BY block, base, ROLLUP ({_ROLLED})
"""
SUBTREES_SQL = f"""
SELECT block, base, {_ROLLED}, {_LEVEL} AS level, min(conv_id) AS conv_id, max(n_convs) AS n_convs,
       sum(leaves) AS n_leaves, sum(saved) AS saved_tokens,
       {", ".join(f"count_if(level = {k}) AS at{k}" for k in range(1, WIDTH + 1))}, max(below) AS below
FROM {{nodes}} GROUP BY block, base, ROLLUP ({_ROLLED})
"""


def _node(base: Column, turns: list[Column]) -> Column:
    """The name of the node that ``turns`` lead to from ``base``."""
    return F.unhex(F.md5(F.concat(base, *turns))) if turns else base


def _at_level(use) -> Column:
    """``use(k)`` where ``level`` is k."""
    out = F.when(F.col("level") == 0, use(0))
    for k in range(1, WIDTH + 1):
        out = out.when(F.col("level") == k, use(k))
    return out


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block: its number, the node before it and its turns' ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's length in front keeps ('ab', 'c') and ('a', 'bc') apart.
    name = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    ids = turns.select("conv_id", F.struct("turn", name.alias("id"), F.octet_length(text).cast("long").alias("bytes")).alias("t"))
    ids = ids.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"], t["bytes"])).alias("turns"))
    whole = conversations.select("conv_id").distinct().join(ids, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array()))
    size = F.size("turns")
    starts = F.when(size > WIDTH, F.sequence(F.lit(WIDTH), size - 1, F.lit(WIDTH))).otherwise(F.array().cast("array<int>"))
    step = lambda made, at: F.array_append(made, _node(F.element_at(made, -1), [F.array_join(F.transform(F.slice("turns", at - WIDTH + 1, WIDTH), lambda t: F.hex(t["id"])), "")]))
    bases = F.aggregate(starts, F.array(F.unhex(F.lit(""))), step)
    cut = whole.select("conv_id", size.cast("long").alias("n_turns"), "turns", F.posexplode(bases).alias("block", "base"))
    return cut.select("conv_id", "n_turns", "block", "base", *[F.get("turns", F.col("block") * WIDTH + k).alias(t) for k, t in enumerate(TURNS)])


def _full(base: Column) -> Column:
    """The node at the end of a full block, named as ``_blocks`` names the next block's base."""
    return _node(base, [F.hex(F.col(t)["id"]) for t in TURNS])


def _below(nodes: DataFrame, blocks: int) -> DataFrame:
    """What lies below the end of each full block in all later blocks (node, leaves, saved,
    below: children). Sums are passed up by 1, 2, 4, … blocks, so even very long
    conversations take few rounds."""
    later = nodes.where("block > 0")
    held = later.groupBy(F.col("base").alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(F.col("level") == 1).alias("below"))
    ends = later.where(F.col("level") == WIDTH).select(_full(F.col("base")).alias("node"), F.col("base").alias("up"))
    sums = stored(held.join(ends, "node", "left").select("node", "up", "leaves", "saved", "below"), JOB)
    reach = 1
    while reach < blocks:
        passed = sums.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.where("up is not null").select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = sums.join(passed, "node", "left").join(further, "up", "left").select(
            "node", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), "below")
        sums, reach = stored(sums, JOB), 2 * reach
    return sums.drop("up")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the ids that end at each node. They come sorted, so one is hashed at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, sha256(b"%d" % conv)
            else:
                digest.update(b",%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, as nodes of a trie.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns
    are ignored. A conversation's turns go by ``turn``, NULL first, repeated ones in a fixed
    order; a NULL role or text counts as empty, and rows without conv_id are left out.
    ``conversations`` (conv_id) adds those without turns. No conversations give no nodes.

    The node of depth d stands for one sequence of d turns; that of depth 0 for all
    conversations. Returns per node: conv_id (smallest of its members, the conversations
    that begin so), depth, parent_conv_id, n_convs (members), n_children, n_leaves (nodes
    without children in its subtree), saved_tokens (bytes of text in its subtree that
    needn't be processed again for further members) and ends_sha256 (SHA-256 of the
    sorted ids, joined by commas, of the members that end there). A node's (conv_id,
    depth) is unique."""
    spark = turns.sparkSession
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    blocks = stored(_blocks(turns, known), JOB)

    last = _at_level(lambda k: F.col(TURNS[k - 1])["bytes"] if k else F.lit(0).cast("long"))
    real = _at_level(lambda k: F.col(TURNS[k - 1]).isNotNull() if k else F.col("block") == 0)
    nodes = spark.sql(PREFIXES_SQL, blocks=blocks).where(real)
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * last, "leaves": (F.col("n_ends") == F.col("n_convs")).cast("long")})
    nodes = stored(nodes, JOB)
    count = (nodes.agg(F.max("block")).first()[0] or 0) + 1
    if count > 1:
        full = F.when(F.col("level") == WIDTH, _full(F.col("base")))
        more = _below(nodes, count).select("node", F.col("leaves").alias("l"), F.col("saved").alias("s"), "below")
        nodes = nodes.withColumn("node", full).join(more, "node", "left").withColumns(
            {"leaves": F.col("leaves") + F.coalesce("l", F.lit(0)), "saved": F.col("saved") + F.coalesce("s", F.lit(0))}).drop("node", "l", "s")
    else:
        nodes = nodes.withColumn("below", F.lit(None).cast("long"))

    path = lambda k: _full(F.col("base")) if k == WIDTH else _node(F.col("base"), [F.col(t)["id"] for t in TURNS[:k]])
    children = _at_level(lambda k: F.col(f"at{k + 1}") if k < WIDTH else F.coalesce("below", F.lit(0)))
    trie = spark.sql(SUBTREES_SQL, nodes=nodes).where(real).select(
        _at_level(path).alias("node"), _at_level(lambda k: path(k - 1) if k else F.lit(None)).alias("parent"),
        "conv_id", (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"), "n_convs", children.alias("n_children"), "n_leaves", "saved_tokens")
    trie = stored(trie, JOB)

    there = F.col("n_turns") - F.col("block") * WIDTH
    ends = blocks.where(there.between(0, WIDTH)).withColumn("level", there).select(_at_level(path).alias("node"), "conv_id", "n_turns", "block")
    ends = ends.where(F.col("n_turns") <= (F.col("block") + 1) * WIDTH).select("node", "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node binary, ends string")
    parents = trie.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

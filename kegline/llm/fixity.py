"""Fixity of web archives: hash trees over replicas, compared from the root down.

Records are hashed, and ordered by their offsets into trees: a leaf covers the
records that start in one range of an archive, an inner node a fixed number of
neighbouring nodes. Two replicas are equal if their roots are; where they
aren't, only the children of nodes that differ are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.sources.lake import stored

LEAF_BYTES = 1 << 16
CHILDREN = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, digest, node) of records (archive, offset, content). Records
    at one offset are hashed together; NULL content differs from empty content."""
    digest = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null"))
    hashed = records.select("archive", "offset", digest.alias("digest")).where("archive is not null and offset is not null")
    hashed = hashed.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest"))
    return hashed.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees of all archives, records first, roots last."""
    levels = [stored(record_hashes(records), "fixity")]
    while True:
        below = levels[-1]
        order = "offset" if len(levels) == 1 else "place"
        ordered = F.sort_array(F.collect_list(F.struct(order, "digest")))
        told = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c[order].cast("string"), c["digest"])), ",")
        level = below.groupBy("archive", F.col("node").alias("place")).agg(F.sha2(told, 256).alias("digest"))
        levels.append(stored(level.withColumn("node", F.floor(F.col("place") / CHILDREN)), "fixity"))
        if levels[-1].where("place > 0").isEmpty():
            return levels


def audit_fixity(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas of archives differ.

    Both need ``archive``, ``offset`` and ``content``; other columns are ignored.
    Returns archive, offset and status (changed, missing from the replica, or
    extra in it), without rows where the replicas are equal. Rows without an
    archive or offset are left out."""
    trees = [hash_tree(records), hash_tree(replica)]
    height = max(map(len, trees))
    for tree in trees:
        while len(tree) < height:  # a taller tree has its root at place 0 too
            top = tree[-1].groupBy("archive", F.col("node").alias("place")).agg(
                F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"])), ","), 256).alias("digest")
            )
            tree.append(stored(top.withColumn("node", F.lit(0).cast("long")), "fixity"))
    suspects = None
    for level in range(height - 1, -1, -1):
        place = "place" if level else "offset"
        sides = []
        for name, tree in zip(("ours", "theirs"), trees):
            nodes = tree[level].select("archive", place, "node", F.col("digest").alias(name))
            sides.append(nodes if suspects is None else nodes.join(suspects, ["archive", "node"], "left_semi"))
        differing = sides[0].drop("node").join(sides[1].drop("node"), ["archive", place], "full").where("not (ours <=> theirs)")
        if level:
            suspects = stored(differing.select("archive", F.col("place").alias("node")), "fixity")
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return differing.select("archive", "offset", status.alias("status"))

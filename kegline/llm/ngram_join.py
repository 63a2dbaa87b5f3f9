"""Near-duplicate documents: an exact Jaccard join on word shingles by vertical partitioning.

Shingles are ordered globally by hash, and that order is cut into fragments:

1. *Candidates.* Two sets above the threshold differ in at most ``h`` shingles
   (``h`` follows from the size), so if the order is cut into more than ``h``
   fragments, at least one fragment holds the same shingles in both. Each
   document is keyed by its fragments' contents; a phrase that many documents
   share only fills part of a fragment and so makes no key in common.
2. *Overlaps.* For each candidate pair, the overlap is counted within each
   coarse fragment separately and summed per pair, which gives the exact
   intersection.

Documents with equal sets are one node of the join. A group of near copies is
first linked to two of its members each; after that, only keys that still
occur in two components are joined, so a group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.llm.shingles import mix, shingle_sets
from kegline.operators.graph import linked_components
from kegline.operators.joins import join_small
from kegline.sources.lake import stored

JOB = "near-duplicates"
SKETCH_WORDS = 32  # 64-bit words of the parity sketch of each set; short ones fill up and tell long texts no longer apart
OVERLAP_FRAGMENTS = 4  # coarse fragments in which overlaps are counted
HUB_KEYS = 8  # keys of each size class by which near copies are first linked to two members
BROADCAST_ROWS = 4_000_000  # of at most two numbers each: 64 MB
BATCH = 512  # documents whose shingles or keys a Python worker holds at once
_U = np.uint64


class _Sizes:
    """Size classes. A set links only with sets of its own or a neighbouring class."""

    def __init__(self, percent: int) -> None:
        self.percent, self.last, self.fragments = percent, [0], [0]

    def of(self, n: int) -> int:
        """The class of sets of ``n`` shingles."""
        while self.last[-1] < n:
            low = self.last[-1] + 1
            high = low * 100 // self.percent
            self.last.append(high)
            self.fragments.append(self._cut(int(low * self.percent / 100), high))
        return int(np.searchsorted(self.last, n))

    def _cut(self, smallest: int, largest: int) -> int:
        """Fragments for pairs whose larger set is in the class, or 0 if they can't
        differ. One more than the differences, plus as many as are likely empty."""
        differences = 2 * largest * (100 - self.percent) // (100 + self.percent)
        if not differences:
            return 0
        cut = differences + 1
        for _ in range(3):
            empty = cut * np.exp(-max(smallest, 1) / cut)
            cut = differences + 1 + int(empty + 2 * np.sqrt(empty))
        return cut

    def spare(self, k: int) -> int:
        """So many fragments may be empty before empty ones need keys too."""
        return self.fragments[k] - 2 * self.last[k] * (100 - self.percent) // (100 + self.percent) - 1


class _Cuts(dict):
    """The inner bounds of each number of even ranges of the hash order."""

    def __missing__(self, count: int) -> np.ndarray:
        self[count] = np.array([k * (1 << 64) // count for k in range(1, count)], np.uint64)
        return self[count]


def fragment_keys(values: np.ndarray, total: np.ndarray, sizes: _Sizes, cuts: _Cuts) -> np.ndarray:
    """The join keys of one set: a hash of each fragment's content, for its own
    size class and for the next, the first few of both in front."""
    keys = []
    own = sizes.of(len(values))
    sizes.of(sizes.last[own] + 1)
    for k in (own, own + 1):
        count = sizes.fragments[k]
        if not count:
            continue
        edges = np.concatenate(([0], np.searchsorted(values, cuts[count]), [len(values)]))
        filled = edges[1:] > edges[:-1]
        label = np.arange(count, dtype=np.uint64) + _U(k << 40)
        made = mix((total[edges[1:]] - total[edges[:-1]]) ^ mix(label + _U(1)))
        few_empty = count - np.count_nonzero(filled) <= sizes.spare(k)
        keys.append(made[filled] if few_empty else made)
    return np.concatenate([k[:HUB_KEYS] for k in keys] + [k[HUB_KEYS:] for k in keys]) if keys else np.zeros(0, np.uint64)


_FEATURES = "doc_id long, n_shingles long, node long, " + ", ".join(f"s{i} long" for i in range(SKETCH_WORDS)) + ", keys array<long>"


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums of a set's mixed shingles; the last one is the set's name, its node."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ _U(0x5851F42D4C957F2D)))))


def _small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH``: what is made of a text takes more room than the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield batch.slice(at, BATCH)


def _features(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, cuts = _Sizes(percent), _Cuts()
        for batch in _small(batches):
            count, node, sketch, keys = [], [], [], []
            for values in shingle_sets(batch.column(1), words):
                total = _sums(values)
                odd = np.bincount((values & _U(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                count.append(len(values))
                node.append(total[-1:])
                sketch.append(np.packbits(odd.astype(bool)).view(np.int64))
                keys.append(fragment_keys(values, total, sizes, cuts) if len(values) else values)
            if not count:
                continue
            bits = np.stack(sketch)
            ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(np.concatenate(node).view(np.int64))]
                + [pa.array(np.ascontiguousarray(bits[:, i])) for i in range(SKETCH_WORDS)]
                + [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))],
                names=["doc_id", "n_shingles", "node", *(f"s{i}" for i in range(SKETCH_WORDS)), "keys"],
            )

    return run


def _fragments(words: int, chosen: Sequence[int]):
    """Each set's shingles, one row for each chosen coarse fragment of the global order."""
    cuts = _Cuts()[OVERLAP_FRAGMENTS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            node, part, held = [], [], []
            for values in shingle_sets(batch.column(0), words):
                name = int(_sums(values)[-1:].view(np.int64)[0])
                for k, piece in enumerate(np.split(values, np.searchsorted(values, cuts))):
                    if k in chosen:
                        node.append(name), part.append(k), held.append(piece.view(np.int64))
            if node:
                ends = np.concatenate(([0], np.cumsum([len(x) for x in held]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node, pa.int64()), pa.array(part, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(held)))],
                    names=["node", "fragment", "held"],
                )

    return run


def _apart(a: str, b: str) -> Column:
    """In how many places the parities of two sets' hashed shingles differ."""
    return reduce(Column.__add__, (F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH_WORDS)))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs that can't reach the threshold: by their sizes, or as
    the parities of their hashed shingles differ in more places than the sets may."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * n >= percent * m) & (100 * m >= percent * n) & (_apart(a, b) * (100 + percent) <= (n + m) * (100 - percent))


def _linked(pairs: DataFrame, features: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold: overlaps are
    counted in each fragment of the shingle order and summed per pair. Most pairs
    differ too much in the first fragment already, so the others are read for few."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), JOB)
    members = join_small(features.select("node", "doc_id", "n_shingles"), ends, "node", "left_semi", BROADCAST_ROWS)
    chosen = members.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    chosen = stored(chosen, JOB)
    # Ids only narrow the texts down: rows may share one or have none, so each text names its own set.
    wanted = join_small(texts, chosen.select("doc_id").distinct(), "doc_id", "left_semi", BROADCAST_ROWS)
    if not chosen.where("doc_id is null").isEmpty():
        wanted = wanted.union(texts.where("doc_id is null"))
    sizes = [chosen.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}")) for c in ("a", "b")]
    sized = pairs.select("a", "b").join(sizes[0], "a").join(sizes[1], "b").withColumn("both", F.lit(0).cast("long"))

    def counted(pairs: DataFrame, texts: DataFrame, fragments: Sequence[int]) -> DataFrame:
        """``pairs`` with the overlap in ``fragments`` added, and in how many shingles these differ."""
        pieces = texts.select("text").mapInArrow(_fragments(words, fragments), "node long, fragment int, held array<long>")
        pieces = pieces.dropDuplicates(["node", "fragment"])
        side = lambda c: pieces.select(F.col("node").alias(c), "fragment", F.col("held").alias(f"in_{c}"))
        # Both sides are joined as they were shuffled for the distinct pieces, by node and fragment.
        cut = pairs.withColumn("fragment", F.explode(F.array(*map(F.lit, fragments))))
        shared = F.size(F.array_intersect("in_a", "in_b"))
        return cut.join(side("b"), ["b", "fragment"]).join(side("a"), ["a", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(
            (F.first("both") + F.sum(shared)).alias("both"), F.sum(F.size("in_a") + F.size("in_b") - 2 * shared).alias("apart"))

    near = counted(sized, wanted, [0]).where(F.col("apart") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    near = stored(near.drop("apart"), JOB)
    left = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen, "node").select("doc_id").distinct()
    left = stored(left, JOB)
    ids = join_small(wanted, left, "doc_id", "left_semi", BROADCAST_ROWS).union(wanted.where("doc_id is null"))
    return counted(near, ids, range(1, OVERLAP_FRAGMENTS)).where(
        100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, followed transitively.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set)
    and component_id (the smallest doc_id that links lead to, itself included).
    A null, empty or blank text has no shingles and links with nothing. Rows
    with a NULL doc_id link like others but are never a component's id; a group
    of only such rows has a NULL component_id. Rows that repeat a doc_id are
    returned as often as they come."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Keys take more room than texts, so only the first are stored, and all are made again when needed.
    featured = texts.mapInArrow(_features(words, percent), _FEATURES)
    features = stored(featured.withColumn("keys", F.slice("keys", 1, 2 * HUB_KEYS)), JOB)
    sketched = ["node", "n_shingles", *(f"s{i}" for i in range(SKETCH_WORDS))]

    # First link each document to two hubs among its first keys' members: the one
    # with the most widely shared keys, which is the middle of a group of near
    # copies, and the most similar one.
    sketches = stored(features.where("n_shingles > 0").select(*sketched).distinct(), JOB)
    few = features.select("node", F.explode("keys").alias("key"))
    common = few.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
    common = stored(common.where("low != high").select("key", "n"), JOB)
    members = join_small(few, common, "key", max_rows=BROADCAST_ROWS).distinct().groupBy("node")
    members = members.agg(F.sum(F.log2("n")).alias("fame"), F.collect_list("key").alias("keys"))
    members = stored(members.join(sketches, "node"), JOB)
    few = members.select(*sketched, "fame", F.explode("keys").alias("key"))
    hubs = few.groupBy("key").agg(F.max(F.struct("fame", *sketched)).alias("hub")).select("key", "hub.*")
    stars = (
        few.alias("x").join(hubs.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
        .select(F.col("y.node").alias("a"), F.col("x.node").alias("b"), F.col("y.fame").alias("fame"), _apart("x", "y").alias("apart"))
        .groupBy("b").agg(F.max(F.struct("fame", "a"))["a"].alias("middle"), F.min(F.struct("apart", "a"))["a"].alias("nearest"))
        .select(F.explode(F.array_distinct(F.array("middle", "nearest"))).alias("a"), "b")
    )
    links = stored(_linked(stored(stars, JOB), features, texts, words, percent), JOB)
    grouped = linked_components(links).withColumnRenamed("id", "node")

    # Then join the keys that still occur in more than one component. All keys are
    # shuffled once, with two numbers each; sketches are only added to those that are left.
    placed = join_small(featured.select("node", "keys"), grouped, "node", "left", BROADCAST_ROWS)
    keyed = placed.select(F.explode("keys").alias("key"), "node", F.coalesce("component", "node").alias("component"))
    same = Window.partitionBy("key")
    spread = keyed.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)})
    rest = stored(spread.where("low != high").select("key", "node", "component").distinct(), JOB)
    rest = rest.join(sketches, "node").repartition("key")
    found = (
        rest.alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & _may_link("x", "y", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    links = links.union(_linked(stored(found, JOB), features, texts, words, percent))
    grouped = linked_components(links).withColumnRenamed("id", "node")

    sets = features.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = sets.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return features.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )

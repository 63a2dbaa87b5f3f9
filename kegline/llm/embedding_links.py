"""Near-duplicate vectors: an exact cosine join by the pigeonhole principle on subspaces.

Unit vectors are rotated, so that their differences spread evenly, and split
into a few blocks of dimensions. Two vectors closer than the threshold differ in
at least one block by no more than the block's share of the squared distance.
Each block is range-joined on its first coordinate: strips as wide as that
distance need comparing only with themselves and the next. Strips are dealt out
as pairs of tiles, as large as a task can hold, so that a vector is sent to few of
them. Tiles are compared piece by piece as matrices; a pair within range in several
blocks counts in the first only. Tasks return numbers of links
and one link per vector to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.operators.graph import linked_components
from kegline.sources.lake import stored

BLOCKS = 4
TILE = 32_768  # vectors
TILE_NUMBERS = 2**22  # components of all vectors of a tile: 32 MB
PIECE = 1024  # vectors of a tile that are compared at once
SLACK = 1e-9  # added to ranges for rounding


@lru_cache(8)
def _rotation(size: int) -> np.ndarray:
    """A fixed pseudo-random rotation."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _blocks(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unit vectors and their rotated blocks."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit, np.array_split(unit @ _rotation(unit.shape[1]), min(BLOCKS, unit.shape[1]), axis=1)


def _budget(block: np.ndarray, size: int, cosine: float) -> float:
    return 2 * (1 - cosine) * block.shape[1] / size + SLACK


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _strips(cosine: float):
    """Adds the strip of each block to vectors (id, copies, label, size, embedding)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                _, blocks = _blocks(_matrix(part.column("embedding")))
                strips = np.stack([np.floor(b[:, 0] / np.sqrt(_budget(b, size, cosine))) for b in blocks], axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(strips), pa.list_(pa.int32()))], names=[*part.schema.names, "strips"])

    return run


def _compare(cosine: float):
    """Links within one pair of tiles, or within one tile."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, second = (table.column(c).to_numpy() for c in ("id", "copies", "second"))
        unit, blocks = _blocks(_matrix(table.column("embedding")))
        block = table.column("block")[0].as_py()
        single = table.column("one_tile")[0].as_py()
        left = np.arange(len(ids)) if single else np.flatnonzero(~second)
        left = [left[k : k + PIECE] for k in range(0, len(left), PIECE)]
        right = np.flatnonzero(second)
        right = left if single else [right[k : k + PIECE] for k in range(0, len(right), PIECE)]
        found = [piece(ids, copies, unit, blocks, block, a, b, single and i == j)
                 for i, a in enumerate(left) for j, b in enumerate(right) if not single or i <= j]
        return pa.concat_tables([nothing, *(f for f in found if f is not None)])

    nothing = pa.table({c: pa.array([], pa.int64()) for c in ("id", "n", "to")})

    def piece(ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, blocks: list[np.ndarray], block: int,
              a: np.ndarray, b: np.ndarray, single: bool) -> pa.Table | None:
        """Links between the vectors ``a`` and ``b``, which are the same ones if ``single``."""
        linked = unit[a] @ unit[b].T >= cosine
        if not linked.any():
            return None
        for k, x in enumerate(blocks[: block + 1]):
            near = np.einsum("ij,ij->i", x[a], x[a])[:, None] + np.einsum("ij,ij->i", x[b], x[b]) - 2 * x[a] @ x[b].T <= _budget(x, unit.shape[1], cosine)
            linked &= near if k == block else ~near
        if single:
            np.fill_diagonal(linked, False)
        count = np.zeros(len(ids), np.int64)
        count[a] += linked @ copies[b]
        if not single:
            count[b] += linked.T @ copies[a]
        group = np.arange(len(ids))
        while True:  # the first id that links lead to
            before = group.copy()
            group[a] = np.minimum(group[a], np.where(linked, group[b], len(ids)).min(axis=1, initial=len(ids)))
            group[b] = np.minimum(group[b], np.where(linked, group[a][:, None], len(ids)).min(axis=0, initial=len(ids)))
            if (before == group).all():
                break
        found = count > 0
        return pa.table({"id": ids[found], "n": count[found], "to": ids[group[found]]})

    return run


def _dealt(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their strips, once for each pair of tiles in which they are compared."""
    placed = vectors.select("id", "copies", "label", "size", "embedding", F.posexplode("strips").alias("block", "strip"))
    strip = ["label", "size", "block", "strip"]
    tiles = stored(placed.groupBy(*strip).agg(F.ceil(F.greatest(F.count("*") / TILE, F.count("*") * F.col("size") / TILE_NUMBERS)).cast("int").alias("tiles")), "vectors")
    shifted = lambda by, name: tiles.select("label", "size", "block", (F.col("strip") + by).alias("strip"), F.col("tiles").alias(name))
    tiles = tiles.join(shifted(1, "before"), strip, "left").join(shifted(-1, "after"), strip, "left")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    dealt = placed.join(tiles, strip).withColumn("tile", tile)
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda first, next_, i, j, second: F.struct(
        first.alias("first"), F.lit(next_).alias("next"), i.alias("i"), j.alias("j"), second.alias("second")
    )
    own = F.col("tile")
    within = F.transform(numbers("tiles"), lambda k: pair(F.col("strip"), False, F.least(k, own), F.greatest(k, own), own > k))
    onwards = F.transform(numbers("after"), lambda k: pair(F.col("strip"), True, own, k, F.lit(False)))
    back = F.transform(numbers("before"), lambda k: pair(F.col("strip") - 1, True, k, own, F.lit(True)))
    dealt = dealt.select("id", "copies", "label", "size", "block", "embedding", F.explode(F.concat(within, onwards, back)).alias("p"))
    return dealt.select("*", "p.*").withColumn("one_tile", ~F.col("next") & (F.col("i") == F.col("j"))).drop("p")


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Vectors of one label whose cosine similarity is ``cosine`` or more, and their groups.

    ``vectors`` needs ``vec_id`` (integer, no value twice), ``embedding`` (array of
    numbers) and ``label``; other columns are ignored. Returns one row per vector:
    vec_id, n_links (other vectors linked directly) and component_id (the smallest
    vec_id that links lead to, itself included). A vector without a label, of
    another length, or that is NULL, empty, zero or holds a NULL, infinite or
    undefined number links with nothing."""
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), "label")
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("id", "copies", "label", F.size("embedding").alias("size"), "embedding"), "vectors")
    schema = f"id long, copies long, label {vectors.schema['label'].dataType.simpleString()}, size int, embedding {kind}, strips array<int>"
    dealt = _dealt(stored(distinct.mapInArrow(_strips(cosine), schema), "vectors"))
    found = dealt.groupBy("label", "size", "block", "first", "next", "i", "j").applyInArrow(_compare(cosine), "id long, n long, to long")
    found = stored(found, "vectors")

    groups = linked_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = distinct.select("id", "copies", "label", "embedding").join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )

"""Hard negatives for contrastive training, by exact integer inner products.

Anchors are compared with all rows in blocks. Each block of scores is one matrix
product, computed by Strassen's recursion: seven products of quarters instead of
eight. All values are 64-bit integers, so its additions lose nothing. A first pass
keeps the best rows of an anchor's own label, its positives. A second keeps the best
rows of other labels within a window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.llm.tiles import BAND, Heaps, best, column, compare_tiles, matrix, pairs_of
from kegline.sources.lake import stored

JOB = "hard-negatives"
LEAF = 16  # matrices with a side this short are multiplied directly
NONE = -(2**63) + 1
SCALE = 256
MAX_LENGTH = 1 << 16  # components of a vector
LARGEST = isqrt(2**62 // (100 * MAX_LENGTH))  # of a scaled component: 100 times any score fits 64 bits


def _even(x: np.ndarray) -> np.ndarray:
    return np.pad(x, [(0, n % 2) for n in x.shape]) if any(n % 2 for n in x.shape) else x


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product itself. Where every sum is below 2**53, doubles hold it exactly and are faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of 64-bit integers; odd sides are padded with zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _product(a, b)
    rows, columns = len(a), b.shape[1]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(_even(a), 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(_even(b), 2))
    diagonal = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    out = np.empty((2 * len(a11), 2 * b11.shape[1]), np.int64)
    top, bottom = np.vsplit(out, 2)
    top[:, : b11.shape[1]] = diagonal + left - upper + strassen(a12 - a22, b21 + b22)
    top[:, b11.shape[1] :] = right + upper
    bottom[:, : b11.shape[1]] = lower + left
    bottom[:, b11.shape[1] :] = diagonal + right - lower + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _highest(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row and their ids; ``ids`` ascend, so the
    first of equal scores has the smallest. Overwrites what it has taken."""
    every, found = np.arange(len(scores)), []
    for _ in range(count):
        at = scores.argmax(axis=1)
        found.append((scores[every, at], ids[at]))
        scores[every, at] = NONE
    return np.stack([s for s, _ in found], axis=1), np.stack([i for _, i in found], axis=1)


def _scored(queries: pa.StructArray, rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending ids of a tile's rows, all scores, and which pairs share a label."""
    order = np.argsort(column(rows, "vec_id"), kind="stable")
    scores = strassen(matrix(queries.field("vector"), np.int64), np.ascontiguousarray(matrix(rows.field("vector"), np.int64)[order].T))
    same = column(queries, "label")[:, None] == column(rows, "label")[order]
    return column(rows, "vec_id")[order], scores, same


def _positives(count: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(count, NONE)
        for tile, queries, rows in pairs_of(batches):
            ids, scores, same = _scored(queries, rows)
            scores[~same | (column(queries, "vec_id")[:, None] == ids)] = NONE
            heaps.add(tile, column(queries, "row"), *_highest(scores, ids, count))
            yield from heaps.drain(BAND)
        yield from heaps.drain()

    return run


def _negatives(positives: int, count: int, low: int, high: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(count, NONE)
        for tile, queries, rows in pairs_of(batches):
            ids, scores, same = _scored(queries, rows)
            scores[same] = NONE
            held = queries.field("positives")
            lengths = held.value_lengths().to_numpy()
            tops = np.full((len(queries), positives), NONE)
            tops[np.arange(positives) < lengths[:, None]] = held.flatten().to_numpy()
            for k in range(positives):
                top = tops[:, k, None]
                some = top != NONE
                window = np.where(some & (scores <= np.where(some, top, 0) * high // 100), scores, NONE)
                found, found_ids = _highest(window, ids, count)
                found[100 * np.maximum(found, NONE // 100) < low * np.where(some, top, 0)] = NONE
                heaps.add((*tile, k), column(queries, "row") * positives + k, found, found_ids)
            yield from heaps.drain(BAND * positives)
        yield from heaps.drain()

    return run


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. ``anchor`` says which rows are anchors. A
    component x counts as floor(256 * x), and a score is the inner product of those.
    An anchor's positives are the ``positives`` highest other rows of its label; for
    each, the ``negatives`` highest rows of other labels with ``low`` to ``high`` percent
    of its score are returned, equal scores by smaller vec_id: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or label take no part, nor do vectors that are NULL, empty, longer
    than 65,536, or hold a NULL, undefined, infinite or huge number (about 3,000 or more,
    for which scores don't fit 64 bits). Vectors of different lengths aren't compared.
    Rows that repeat a vec_id are rows of their own, but never each other's positives."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * SCALE)
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & F.size("vector").between(1, MAX_LENGTH)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("label"),
                          scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col("label").isNotNull().alias("labelled"))
    rows = rows.where(F.col("labelled") & F.col("vec_id").isNotNull() & fine).select(
        F.monotonically_increasing_id().alias("row"), F.size("vector").alias("part"), "vec_id", "label", "anchor",
        F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))
    rows = stored(rows, JOB)
    anchors = rows.where("anchor").drop("anchor")
    table = rows.select("row", "part", "vec_id", "label", "vector")

    schema = "row long, score long, id long"
    found = stored(best(compare_tiles(anchors, table, _positives(positives), schema), positives), JOB)
    tops = found.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("positives"))
    below = best(compare_tiles(anchors.join(tops, "row"), table, _negatives(positives, negatives, low, high), schema), negatives)

    chosen = found.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        (F.col("row") * positives + F.col("rank") - 1).alias("row"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(below, "row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

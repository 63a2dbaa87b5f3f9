"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each half of a vector is quantised by centroids of its own, so a few centroids make
many cells: one for each pair. A query visits the pairs from the highest summed
inner product downwards, which a heap yields one by one, until it has seen enough
entries. Those are then ranked by their exact inner product. How many are enough
is measured: for a sample of queries, the true neighbours are found by comparing
with all rows, and the search goes as deep as most of them lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.llm.tiles import BAND, Heaps, best, column, compare_tiles, matrix, pairs_of
from kegline.sources.lake import stored

JOB = "nearest-neighbours"
CENTROIDS = 64  # of each half
GROUPED = 4  # centroids of the first half whose entries share a part
FIT_ROWS, FIT_QUERIES = 20_000, 256  # samples for the centroids and for the depth of the search
STEPS = 12
SLACK = 1e-9  # allowance for rounding
NONE = -np.inf


class Codebooks:
    """Centroids of both halves of vectors, fitted by k-means on a sample."""

    def __init__(self, sample: np.ndarray) -> None:
        self.half = sample.shape[1] // 2
        self.first, self.second = (_centroids(part) for part in np.hsplit(sample, [self.half]))

    def near(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products with the centroids of both halves."""
        return vectors[:, : self.half] @ self.first.T, vectors[:, self.half :] @ self.second.T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The pair of closest centroids of each vector, as one number."""
        first, second = self.near(vectors)
        first, second = (np.argmin((c**2).sum(axis=1) - 2 * x, axis=1) for c, x in ((self.first, first), (self.second, second)))
        return first * len(self.second) + second


def _centroids(points: np.ndarray) -> np.ndarray:
    centres = np.unique(points, axis=0)
    centres = np.random.default_rng(0).permutation(centres)[:CENTROIDS]
    for _ in range(STEPS):
        closest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        held = np.bincount(closest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, closest, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def depth(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: int) -> float:
    """Visit pairs of centroids by descending sum until they hold ``wanted`` entries;
    returns the last pair's sum."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    held = entries[np.ix_(rows, columns)].tolist()
    first, second = first[rows].tolist(), second[columns].tolist()
    heap, seen = [(-first[0] - second[0], 0, 0)], 0
    while heap:
        total, i, j = heappop(heap)
        seen += held[i][j]
        if seen >= wanted:
            return -total
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
    return NONE


def _exact(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products row by row, always summed in one order, so that equal vectors tie."""
    return (vectors * other).sum(axis=1)


def _nearest(queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of each query by exact score, then smaller id."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    least = np.where(np.isfinite(least), least - SLACK * (1 + np.abs(least)), least)
    at, to = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    exact = np.concatenate([_exact(queries[at[k : k + 65536]], rows[to[k : k + 65536]]) for k in range(0, len(at), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[to], -exact, at))
    at, to, exact = at[order], to[order], exact[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    kept = place < count
    top, top_ids = np.full((len(scores), count), NONE), np.zeros((len(scores), count), np.int64)
    top[at[kept], place[kept]], top_ids[at[kept], place[kept]] = exact[kept], ids[to[kept]]
    return top, top_ids


def _indexed(books: Codebooks):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = books.cells(matrix(batch.column("embedding"), np.float64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    return run


def _true_cells(ids: np.ndarray, queries: np.ndarray, count: int):
    """The best rows of each sampled query within each batch, with the cell they lie in."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = queries @ matrix(batch.column("embedding"), np.float64).T
                scores[ids[:, None] == batch.column("vec_id").to_numpy()] = NONE
                top = np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count]
                found = np.take_along_axis(scores, top, 1).ravel()
                cells = batch.column("cell").to_numpy()[top].ravel()
                held = np.repeat(np.arange(len(ids)), top.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(x[found > NONE]) for x in (held, found, cells.astype(np.int64))], names=["row", "score", "id"])

    return run


def _enough(index: DataFrame, sample: tuple[np.ndarray, np.ndarray], books: Codebooks, entries: np.ndarray, count: int, recall: float) -> int:
    """How many entries a query must see to meet a share of ``recall`` of its true neighbours."""
    ids, queries = sample
    true = best(index.mapInArrow(_true_cells(ids, queries, count), "row long, score double, id long"), count).select("row", "id").toPandas()
    needed = []
    for row, found in true.groupby("row")["id"]:
        first, second = books.near(queries[row : row + 1])
        sums = (first[0][:, None] + second[0]).ravel()
        order = np.argsort(-sums, kind="stable")
        seen = np.empty(len(order), np.int64)
        seen[order] = np.cumsum(entries.ravel()[order])
        needed += seen[found.to_numpy()].tolist()
    return max(count + 1, int(np.quantile(needed, recall, method="higher")) if needed else 0)


def _routed(books: Codebooks, entries: np.ndarray, wanted: int):
    """Adds to each query how deep it searches and the parts that it reaches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = books.near(matrix(batch.column("embedding"), np.float64))
                least = np.array([depth(a, b, entries, wanted) for a, b in zip(first, second)])
                least = np.where(np.isfinite(least), least - SLACK * (1 + np.abs(least)), least)
                reached = first + second.max(axis=1, keepdims=True) >= least[:, None]
                parts = [np.unique(np.flatnonzero(r) // GROUPED).astype(np.int32) for r in reached]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least), pa.array(parts, pa.list_(pa.int32()))], names=[*batch.schema.names, "least", "parts"])

    return run


def _search(books: Codebooks, count: int):
    """Ranks the entries that each query of a tile has visited."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(count, NONE)
        for tile, queries, rows in pairs_of(batches):
            cells = column(rows, "cell")
            order = np.argsort(cells, kind="stable")
            held, ids, cells = matrix(rows.field("embedding"), np.float64)[order], column(rows, "vec_id")[order], cells[order]
            asked, least = matrix(queries.field("embedding"), np.float64), column(queries, "least")
            first, second = books.near(asked)
            scores = np.full((len(asked), len(held)), NONE)
            ones, starts = np.unique(cells // len(books.second), return_index=True)
            for one, start, end in zip(ones, starts, [*starts[1:], len(held)]):
                some = np.flatnonzero(first[:, one] + second.max(axis=1) >= least)
                visited = first[some, one, None] + second[some][:, cells[start:end] % len(books.second)] >= least[some, None]
                scores[some, start:end] = np.where(visited, asked[some] @ held[start:end].T, NONE)
            scores[column(queries, "vec_id")[:, None] == ids] = NONE
            heaps.add(tile, column(queries, "row"), *_nearest(asked, held, scores, ids, count))
            yield from heaps.drain(BAND)
        yield from heaps.drain()

    return run


def _sampled(rows: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of at most ``count`` rows, the same ones each time."""
    found = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(count).toArrow().combine_chunks()
    vectors = found.column("embedding").combine_chunks()
    return found.column("vec_id").to_numpy(), matrix(vectors, np.float64) if len(vectors) else np.zeros((0, 1))


def nearest_neighbours(vectors: DataFrame, query: Column, count: int = 20, recall: float = 0.94) -> DataFrame:
    """The rows whose inner product with each query is largest, most of them found.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other
    columns are ignored. ``query`` says which rows are queries; all others with another
    vec_id are candidates. Returns query_id, rank (from 1 to ``count``, fewer if there are
    fewer candidates), vec_id and score, the exact inner product in double precision;
    equal scores by smaller vec_id.

    The centroids are fitted on at most 20,000 rows, and ``recall`` is the share of true
    neighbours that the search reaches for a sample of 256 queries. The more evenly
    vectors are spread, the more entries that takes: a third of all in the worst case
    measured, a few percent where there are clusters. Rows without an id take no part, nor do
    vectors that are NULL, empty, zero or hold a NULL, undefined or infinite number, or
    whose length isn't that of most. Rows that repeat a vec_id are rows of their own."""
    kind = vectors.schema["embedding"].dataType
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("vec_id").isNotNull() & fine)
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("embedding") == size["size"])

    books = Codebooks(_sampled(rows, FIT_ROWS)[1])
    schema = f"row long, vec_id long, embedding {kind.simpleString()}, query boolean, cell int"
    index = stored(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", "query").mapInArrow(_indexed(books), schema), JOB)
    entries = np.zeros(len(books.first) * len(books.second), np.int64)
    for cell, n in index.groupBy("cell").count().collect():  # at most 4,096 cells
        entries[cell] = n
    entries = entries.reshape(len(books.first), -1)
    queries = index.where("query").select("row", "vec_id", "embedding")
    wanted = _enough(index, _sampled(queries, FIT_QUERIES), books, entries, count, recall)

    schema = f"row long, vec_id long, embedding {kind.simpleString()}, least double, parts array<int>"
    routed = stored(queries.mapInArrow(_routed(books, entries, wanted), schema), JOB)
    part = F.floor(F.col("cell") / (len(books.second) * GROUPED)).cast("int")
    found = compare_tiles(
        routed.select("row", "vec_id", "embedding", "least", F.explode("parts").alias("part")),
        index.select("row", "vec_id", "embedding", "cell", part.alias("part")), _search(books, count), "row long, score double, id long",
    )
    return best(found, count).join(queries.select("row", F.col("vec_id").alias("query_id")), "row").select("query_id", "rank", F.col("id").alias("vec_id"), "score")

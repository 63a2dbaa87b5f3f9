"""Comparing a set of query rows with all rows of a table, block by block.

Both sides are packed into tiles of bounded size, and each tile of queries meets
each tile of the table in one task. Tiles are dealt out in a grid: the queries of
a band are sent to every lane of the table, so the table itself is only sent once
for each band, and no task holds more than a band's queries. Tasks keep the best
few candidates of each query and return those, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE, TABLE_TILE = 1024, 4096  # rows
BAND, LANE = 64, 16  # tiles


def _packed(rows: DataFrame, size: int) -> tuple[DataFrame, dict[int, int]]:
    """Rows as (part, tile, items), and the number of tiles of each part."""
    tiles = {part: -(-n // size) for part, n in rows.groupBy("part").count().collect()}
    if not tiles:
        return rows.select("part", F.lit(0).alias("tile"), F.array(F.struct("*")).alias("items")), tiles
    tile = F.pmod(F.xxhash64("row"), _lookup(tiles))
    return rows.groupBy("part", tile.cast("int").alias("tile")).agg(F.collect_list(F.struct("*")).alias("items")), tiles


def _lookup(numbers: dict[int, int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("part")]


def compare_tiles(queries: DataFrame, table: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """``compare`` over all pairs of a tile of ``queries`` and one of ``table``.

    Both need ``row`` (an integer that tells rows apart) and ``part`` (integer, few
    values); only rows of one part meet. ``compare`` takes Arrow batches whose rows
    are such pairs (part, tile, queries, rows), as for ``mapInArrow``."""
    asked, asked_tiles = _packed(queries, QUERY_TILE)
    held, held_tiles = _packed(table, TABLE_TILE)
    both = asked_tiles.keys() & held_tiles.keys()
    if not both:
        return queries.sparkSession.createDataFrame([], schema)
    spread = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bands = {part: -(-asked_tiles[part] // BAND) for part in both}
    lanes = {part: max(-(-held_tiles[part] // LANE), min(held_tiles[part], spread)) for part in both}
    every = lambda numbers: F.explode(F.sequence(F.lit(0), _lookup(numbers) - 1))
    asked = asked.select("part", "tile", F.floor(F.col("tile") / BAND).cast("int").alias("band"), every(lanes).alias("lane"), F.col("items").alias("queries"))
    held = held.select("part", every(bands).alias("band"), F.pmod("tile", _lookup(lanes)).cast("int").alias("lane"), F.col("items").alias("rows"))
    # Queries are repeated for each lane, which their estimated size leaves out: always shuffled, never broadcast.
    return held.join(asked.hint("merge"), ["part", "band", "lane"]).select("part", "tile", "queries", "rows").mapInArrow(compare, schema)


def pairs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.StructArray, pa.StructArray]]:
    """Each pair of tiles: the name of the query tile, its rows and the table's rows."""
    for batch in batches:
        for at in range(batch.num_rows):
            part, tile, queries, rows = (column[at] for column in batch.columns)
            yield (part.as_py(), tile.as_py()), queries.values, rows.values


def column(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy(zero_copy_only=False)


def matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


class Heaps:
    """The best few candidates of each query: highest score first, then smallest id.

    Candidates are added tile by tile. What several tasks return for one query is
    merged by ``best``. A score of ``empty`` marks a free place."""

    def __init__(self, size: int, empty: float) -> None:
        self.size, self.empty, self.kept = size, empty, {}

    def add(self, tile: tuple[int, int], queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if tile in self.kept:
            _, old_scores, old_ids = self.kept[tile]
            scores, ids = np.hstack([old_scores, scores]), np.hstack([old_ids, ids])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.size]
        self.kept[tile] = queries, np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def drain(self, more_than: int = 0) -> Iterator[pa.RecordBatch]:
        """All candidates as (row, score, id), if more than so many tiles have some."""
        if len(self.kept) > more_than:
            for queries, scores, ids in self.kept.values():
                full = scores != self.empty
                held = np.repeat(queries, full.sum(axis=1)), scores[full], ids[full]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["row", "score", "id"])
            self.kept = {}


def best(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` of each query's candidates (row, score, id), with their ``rank``."""
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

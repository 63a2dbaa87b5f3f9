import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kegline.llm.hard_negatives import hard_negatives, strassen
from kegline.llm.nearest import depth, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, row string, part string"


def rows_made_up(count, size):
    """Vectors in a few clusters, some of them equal, with extra columns and unusable rows."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((4, size))
    vectors = (centres[random.integers(0, 4, count)] + 0.4 * random.standard_normal((count, size))).tolist()
    vectors[7] = vectors[21] = vectors[30] = vectors[12]
    rows = [(k, v, k % 3, "extra", "extra") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [1.0] * (size - 1) + [None], [math.nan] * size, [math.inf] + [1.0] * (size - 1), [1.0] * (size + 1)]
    return rows + [(count + k, v, 1, None, None) for k, v in enumerate(odd)] + [(None, vectors[0], 1, None, None)]


@pytest.mark.parametrize("shape", [(40, 33, 70), (1, 64, 5), (17, 1, 18), (64, 64, 64), (0, 5, 3)])
def test_strassen_equals_the_plain_product(shape):
    random = np.random.default_rng(sum(shape))
    for limit in (300, 2**40):  # sums of the second don't fit doubles, and wrap around like those of the plain product
        a, b = random.integers(-limit, limit, shape[:2]), random.integers(-limit, limit, shape[1:])
        assert (strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_all_pairs(spark):
    rows = rows_made_up(120, 6)
    rows += [(200, rows[3][1], None, None, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, low=40)
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows[:120]]
    expected = []
    for anchor, vector, label in usable[::5]:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, v, other in usable if i != anchor)
        for positive, i, _ in [s for s in scored if s[2]][:5]:
            hard = [s for s in scored if not s[2] and 40 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            expected += [(anchor, i, k + 1, s[1], -positive, -s[0]) for k, s in enumerate(hard)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_searches_of_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.lit(True)).count() == 0
    assert nearest_neighbours(none, F.lit(True)).count() == 0


def test_few_rows_are_all_found_in_order(spark):
    rows = rows_made_up(40, 5)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, count=50)
    expected = []
    for query, vector, *_ in rows[:40:4]:
        scored = sorted((-float(np.sum(np.array(vector) * v)), i) for i, v, *_ in rows[:40] if i != query)
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(scored)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_most_neighbours_are_found(spark):
    rows = rows_made_up(3000, 16)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, count=10).collect()}
    vectors = np.array([r[1] for r in rows[:3000]])
    scores = vectors[::10] @ vectors.T
    scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    true = {(10 * q, int(i)) for q, top in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in top}
    assert len(found) == 3000 and len(found & true) >= 2700


def test_pairs_of_centroids_come_by_descending_sum():
    random = np.random.default_rng(5)
    first, second, entries = random.random(7), random.random(9), random.integers(0, 4, (7, 9))
    order = np.argsort(-(first[:, None] + second).ravel())
    for wanted in (1, 20, int(entries.sum())):
        last = order[np.searchsorted(np.cumsum(entries.ravel()[order]), wanted)]
        assert depth(first, second, entries, wanted) == pytest.approx((first[:, None] + second).ravel()[last])
    assert depth(first, second, entries, int(entries.sum()) + 1) == -math.inf


def test_queries_repeated_for_each_lane_are_not_broadcast(spark):
    rows = spark.createDataFrame(rows_made_up(60, 4), SCHEMA)
    found = hard_negatives(rows, F.col("vec_id") % 5 == 0)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "lane" in line and "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)

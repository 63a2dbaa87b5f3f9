import random
import statistics

from kegline.operators import stats


def test_exact_median_matches_python(spark):
    # made-up groups: a large skewed group, tiny groups, ties, a NULL key and NULL values
    rng = random.Random(3)
    rows = [("big", float(rng.randint(0, 500))) for _ in range(30000)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("ties", 9.0)]
    rows += [(None, 3.0), (None, 7.0), (None, 8.0), ("nulls", None), ("nulls", 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in stats.exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_exact_median_narrow_bracket(spark, monkeypatch):
    # a coarse sketch makes some brackets miss; the full-rank fallback keeps it exact
    monkeypatch.setattr(stats, "ACCURACY", 10)
    rng = random.Random(5)
    rows = [("a", rng.random()) for _ in range(2001)] + [("b", float(i % 3)) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in stats.exact_median(df, ["g"], "v").collect()}
    for g in ("a", "b"):
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_median_of_mostly_equal_values(spark):
    rows = [("a", 5.0)] * 2000 + [("a", 1.0)] * 10 + [("b", 1.0), ("b", 2.0), ("b", 2.0), ("b", 4.0)] + [(None, 3.0), (None, 4.0)]
    got = {r["k"]: r["median"] for r in stats.exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert got == {"a": 5.0, "b": 2.0, None: 3.5}

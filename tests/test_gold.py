from kegline.operators.aggregate import gold_counts
from kegline.plans import gold

from tests.conftest import assert_same_rows


def test_golden_aggregate(spark):
    rows = [
        ("a", "Ireland", None, "nano"), ("a", "Ireland", None, "nano"), ("b", "Ireland", None, ""),
        ("c", "ireland", "Cork", "nano"), (None, None, "Cork", "Nano"), ("d", None, "Cork", "nano"),
    ]
    df = spark.createDataFrame(rows, "id string, country string, state string, brewery_type string")
    got = {tuple(r) for r in gold_counts(df).collect()}
    assert got == {
        ("Ireland", None, "nano", 2), ("Ireland", None, "", 1), ("ireland", "Cork", "nano", 1),
        (None, "Cork", "Nano", 1), (None, "Cork", "nano", 1),
    }
    assert dict(gold_counts(df).dtypes)["brewery_count"] == "bigint"


def test_flagship_matches_sql(spark, root01):
    assert_same_rows(
        gold.breweries_per_type_location(spark, root01), gold.BREWERIES_PER_TYPE_LOCATION_SQL, root01
    )


def test_flagship_odd(spark, odd_root):
    assert_same_rows(
        gold.breweries_per_type_location(spark, odd_root), gold.BREWERIES_PER_TYPE_LOCATION_SQL, odd_root
    )

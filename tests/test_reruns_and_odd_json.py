"""Odd JSON, refetched scans, moved values and accents, with literal expected rows."""

import datetime as dt

from pyspark.sql import functions as F

from kegline.operators.publish import fingerprint
from kegline.plans.matching import fold_accents

PAGES = "fetch_id long, feed string, feed_day date, page int, per_page int, http_status int, fetched_at timestamp, body string"


def _page(fetch, page, body, hour):
    return (fetch, "f", dt.date(2026, 6, 1), page, 50, 200, dt.datetime(2026, 6, 1, hour), body)


def test_fingerprint_tells_moved_values_apart(spark):
    one, other = (spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x")))
    assert fingerprint(one).collect() != fingerprint(other).collect()


def test_accents_fold_to_their_letters(spark):
    row = spark.range(1).select(fold_accents(F.lit("ùnique źubr ŕáž þ"))).first()
    assert row[0] == "unique zubr raz þ"

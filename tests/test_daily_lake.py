"""The daily refresh of a lasting lake and the combined directory, on made-up feed pages."""

import datetime as dt
import json

import pytest

from kegline.plans import daily
from kegline.plans.combined import COMBINED_FEED_DIRECTORY_SQL, combine_feeds, combined_feed_directory
from tests.conftest import assert_same_rows, data_root

PAGES = "fetch_id long, feed string, feed_day date, page int, per_page int, http_status int, fetched_at timestamp, body string"


def scan(feed, day, *bodies, fetch=0, status=200):
    """One scan's pages; a fetch number above 0 makes them later fetches."""
    return [(100 * day + 10 * fetch + k + (1000 if feed == "g" else 0), feed, dt.date(2026, 6, day), k + 1, 50, status if body is None else 200,
             dt.datetime(2026, 6, day, 1 + fetch), body if body is None or isinstance(body, str) else json.dumps(body)) for k, body in enumerate(bodies)]


A, B, C = ({"id": i, "country": c, "state": s, "n": n} for i, c, s, n in (("a", "Peru", "01", 1.5), ("b", " Peru ", "01", "1.5"), ("c", None, "Utah", None)))
HISTORY = [*scan("f", 1, [A, B, C], "[]"), *scan("f", 2, [A], None, status=500), *scan("f", 3, "[]"), *scan("f", 4, [A, A], [C], ""),
           *scan("g", 2, [B], "[]")]
REPORT = [("f", 1, True, 1, 1, 3, 2), ("f", 2, False, 1, 1, 3, 2), ("f", 3, True, 2, 3, 0, 0), ("f", 4, True, 3, 4, 3, 2), ("g", 2, True, 1, 2, 1, 1)]


def report(spark, lake):
    return sorted((r.feed, r.run_date.day, r.succeeded, r.raw_days, r.published_day.day, r.curated_rows, r.aggregate_rows)
                  for r in daily.refresh_report(spark, lake).collect())


def held(spark, lake):
    rows = lambda table, *cols: sorted(daily.read_lake(spark, lake, table).select(*cols).collect(), key=str)
    return [rows("raw", "feed", "feed_day", "record"), rows("curated", "feed", "id", "country", "state"), rows("aggregate", "feed", "country", "state", "brewery_count")]


def test_stopping_between_days_gives_the_same_lake(spark, tmp_path):
    pages = spark.createDataFrame(HISTORY, PAGES)
    at_once, by_day = str(tmp_path / "once"), str(tmp_path / "days")
    daily.refresh_lake(pages, at_once)
    for day in range(1, 5):
        daily.refresh_lake(pages, by_day, upto=dt.date(2026, 6, day))
    assert report(spark, at_once) == report(spark, by_day) == REPORT
    assert held(spark, at_once) == held(spark, by_day)
    raw, curated, counts = held(spark, at_once)
    assert sorted((json.loads(r.record) for r in raw if r.feed_day.day == 1), key=lambda r: r["id"]) == [A, B, C]
    assert [tuple(r) for r in curated] == [("f", "a", "Peru", "01")] * 2 + [("f", "c", None, "Utah"), ("g", "b", "Peru", "01")]
    assert [tuple(r) for r in counts] == [("f", "Peru", "01", 2), ("f", None, "Utah", 1), ("g", "Peru", "01", 1)]
    assert [(r.feed, r.feed_day.day, r.first_bad_page) for r in daily.failed_runs(spark, at_once).collect()] == [("f", 2, 2)]


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    lake = str(tmp_path / "lake")
    daily.refresh_lake(spark.createDataFrame(HISTORY[:2], PAGES), lake)
    before = held(spark, lake)
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(daily, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        daily.refresh_lake(spark.createDataFrame(HISTORY, PAGES), lake)
    assert held(spark, lake) == before
    daily.refresh_lake(spark.createDataFrame(HISTORY, PAGES), lake)
    assert report(spark, lake) == REPORT


def test_days_fetched_again(spark, tmp_path):
    lake = str(tmp_path / "lake")
    for more in ([], [], scan("f", 4, "[]", fetch=1)):  # the second run finds nothing new
        daily.refresh_lake(spark.createDataFrame([*HISTORY, *more], PAGES), lake)
    assert report(spark, lake)[3] == ("f", 4, True, 3, 4, 0, 0)
    assert [r.feed for r in daily.read_lake(spark, lake, "curated").collect()] == ["g"]
    daily.refresh_lake(spark.createDataFrame([*HISTORY, *scan("f", 1, None, fetch=2, status=503)], PAGES), lake)
    assert report(spark, lake)[0] == REPORT[0]  # a failed run leaves the earlier success


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refresh_and_combined_directory_match_sql(spark, sf):
    root = data_root(sf)
    assert_same_rows(daily.refresh_lake_daily(spark, root), daily.REFRESH_LAKE_DAILY_SQL, root)
    assert_same_rows(combined_feed_directory(spark, root), COMBINED_FEED_DIRECTORY_SQL, root)


def test_newest_record_of_each_brewery(spark):
    new = {"id": "a", "name": "new", "latitude": 2}
    pages = [*scan("f", 3, [{"id": "a", "name": "old", "city": "Lima"}, {"id": "", "name": "none"}, {"name": "none"}], "[]"),
             *scan("g", 3, [{"id": "a", "name": "same time"}, {"id": "b"}], "[]"), *scan("g", 2, [{"id": "gone"}], "[]"), *scan("g", 4, [new], None, status=500)]
    rows = {r.id: (r.name, r.city, r.source_feed, r.feeds) for r in combine_feeds(spark.createDataFrame(pages, PAGES)).collect()}
    assert rows == {"a": ("old", "Lima", "f", ["f", "g"]), "b": ("", "", "g", ["g"])}

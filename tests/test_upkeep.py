"""Live scans of many feeds, mirror repair and file merging, on small made-up rows."""

import json
from glob import glob

import pytest

from kegline.operators.upkeep import compact_locations, sync_mirror
from kegline.schema import DIRECTORY_SCHEMA
from kegline.sources import locations
from kegline.sources.live_feeds import ask_urls, scan_feeds


def directory(spark, *rows):
    """Breweries from (id, country, state)."""
    full = [{f.name: None if f.name in ("longitude", "latitude") else "" for f in DIRECTORY_SCHEMA.fields} | dict(zip(("id", "country", "state"), r)) for r in rows]
    return spark.createDataFrame(full, DIRECTORY_SCHEMA)


def ids(spark, root):
    return sorted((r.id, r.country, r.state) for r in locations.read_locations(spark, root).collect())


def test_mirror_takes_over_only_what_differs(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    locations.write_locations(directory(spark, ("a", "Peru", "01"), ("a", "Peru", "01"), ("b", "", ""), ("c", "Chile", "x=y/z")), one)
    assert {r.action for r in sync_mirror(spark, one, two).collect()} == {"added"}
    files = set(glob(f"{two}/**/country=Peru/**/*.parquet", recursive=True))
    locations.write_locations(directory(spark, ("d", "", ""), ("e", "Peru", "02")), one, removed=spark.createDataFrame([("Chile", "x=y/z")], "country string, state string"))
    found = sorted((str(r.country), r.action, r.row_count) for r in sync_mirror(spark, one, two).collect())
    assert found == [("Chile", "removed", 0), ("None", "replaced", 1), ("Peru", "added", 1), ("Peru", "same", 2)]
    assert len(ids(spark, two)) == 4 and {r.action for r in sync_mirror(spark, one, two).collect()} == {"same"}
    assert files < set(glob(f"{two}/**/country=Peru/**/*.parquet", recursive=True))


def test_small_files_are_merged_once(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path), [(f"b{k % 50}", "Peru" if k % 3 else "", "01" if k % 2 else "") for k in range(200)]
    run = locations.new_run()
    scattered = directory(spark, *rows).withColumns({k: locations.empty_to_null(k) for k in ("country", "state")}).repartition(5)
    scattered.write.partitionBy("country", "state").parquet(f"{root}/{locations.TABLE}/run={run}")
    locations.commit_locations(spark, root, run)
    before = sorted(map(str, locations.read_locations(spark, root).collect()))
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(locations, "commit_locations", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        compact_locations(spark, root)
    assert sorted(map(str, locations.read_locations(spark, root).collect())) == before
    merged = compact_locations(spark, root).collect()
    assert len(merged) == 4 and sum(r.row_count for r in merged) == 200 and all((r.files_before, r.files_after) == (5, 1) for r in merged)
    assert sorted(map(str, locations.read_locations(spark, root).collect())) == before
    files = glob(f"{root}/**/*.parquet", recursive=True)
    assert all(r.files_before == r.files_after == 1 for r in compact_locations(spark, root).collect())
    assert glob(f"{root}/**/*.parquet", recursive=True) == files


@pytest.mark.parametrize("wave", [1, 3, 8])
def test_each_live_feed_has_its_own_end(spark, tmp_path, wave):
    feeds = {"long": [[{"id": f"p{k}"}] * 2 for k in range(6)] + [[]], "short": [[{"id": "s"}], [], [{"id": "behind the end"}]],
             "broken": [[{"id": "x"}], {"message": "no"}, []], "endless": [[{"id": "y"}]], "empty": [[]]}
    for name, pages in feeds.items():
        for k, page in enumerate(pages, 1):
            (tmp_path / f"{name}{k}.json").write_text(json.dumps(page))
    asked = spark.createDataFrame([(n, f"file://{tmp_path}/{n}{{page}}.json") for n in feeds], "feed string, url string")
    records, failed = scan_feeds(asked, ["feed"], ask_urls(), wave)
    assert sorted((r.feed, r.page, r.pos, r.id) for r in records.collect()) == [("long", k + 1, p, f"p{k}") for k in range(6) for p in (0, 1)] + [("short", 1, 0, "s")]
    assert sorted(map(tuple, failed.collect())) == [("broken", 2), ("endless", 2)]

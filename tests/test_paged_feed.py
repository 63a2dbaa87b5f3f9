import json
import os

import pytest

from kegline.sources.lake import new_run_dir
from kegline.sources.paged_feed import FeedScanError, scan_paginated


def _write_feed(folder, pages):
    """Write made-up feed pages: an int is a page of that many records, a
    string is the literal body, None leaves the page missing (an error)."""
    os.makedirs(folder, exist_ok=True)
    rec = 0
    for i, p in enumerate(pages, start=1):
        if p is None:
            continue
        if isinstance(p, int):
            body = json.dumps([{"id": f"id-{rec + k}", "name": f"Brewery {rec + k}", "longitude": 1.5} for k in range(p)])
            rec += p
        else:
            body = p
        with open(os.path.join(folder, f"page_{i}.json"), "w") as fh:
            fh.write(body)
    return "file://" + folder + "/page_{page}.json"


CASES = [
    ("several_pages", [200, 200, 50, 0], 450),
    ("exact_multiple", [200, 0], 200),
    ("short_page_in_middle", [200, 3, 200, 0], 403),
    ("data_after_empty_page", [200, 0, 200], 200),
    ("empty_feed", [0], 0),
    ("error_after_end", [200, 0, None], 200),
    ("blank_end_page", [5, ""], 5),
]


@pytest.mark.parametrize("name,pages,expected", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("wave", [1, 3])
def test_feed_cases(spark, name, pages, expected, wave):
    folder = new_run_dir(spark, "feed_case")
    url = _write_feed(folder, pages)
    got = scan_paginated(spark, url, wave_pages=wave, parallelism=2, store=folder + "/store")
    rows = got.collect()
    assert len(rows) == expected
    assert len({(r["page"], r["pos"]) for r in rows}) == expected
    if expected:
        assert all(r["id"] is not None and json.loads(r["record"])["longitude"] == 1.5 for r in rows)


@pytest.mark.parametrize("pages,bad", [([200, None, 0], 2), ([200, '{"message": "x"}'], 2)])
def test_feed_failures(spark, pages, bad):
    folder = new_run_dir(spark, "feed_fail")
    url = _write_feed(folder, pages)
    with pytest.raises(FeedScanError) as err:
        scan_paginated(spark, url, wave_pages=2, parallelism=2, store=folder + "/store")
    assert err.value.page == bad


def test_refresh_from_feed_end_to_end(spark):
    from collections import Counter

    from kegline.plans.refresh import refresh_from_feed

    folder = new_run_dir(spark, "refresh_feed")
    os.makedirs(folder, exist_ok=True)
    # made-up directory records with dirty keys, a wrongly cased key and an extra field
    recs = []
    for i in range(450):
        r = {"id": f"b{i}", "name": f"B {i}", "brewery_type": ["micro", "brewpub", None][i % 3],
             "country": [" Peru ", "Peru", "United States"][i % 3], "state": ["São Paulo", "Utah", "東京"][i % 3],
             "longitude": "1.5" if i % 2 else 2.5, "latitude": None}
        if i % 50 == 0:
            r["Country"] = r.pop("country")
        if i % 7 == 0:
            r["tags"] = ["x"]
        recs.append(r)
    for p, chunk in enumerate([recs[0:200], recs[200:400], recs[400:450], []], start=1):
        with open(os.path.join(folder, f"page_{p}.json"), "w") as fh:
            fh.write(json.dumps(chunk))
    roots = [folder + "/primary", folder + "/mirror"]
    gold = refresh_from_feed(spark, "file://" + folder + "/page_{page}.json", roots, "2026-07-01")
    got = Counter({(r[0], r[1], r[2]): r[3] for r in gold.collect()})
    exp = Counter()
    for r in recs:
        c = (r.get("country") or "").strip(" ") or None
        s = "".join(ch for ch in (r.get("state") or "") if ch.isascii() and (ch.isalnum() or ch == " ")) or None
        exp[(c, s, r.get("brewery_type") or "")] += 1
    assert got == exp
    assert sum(got.values()) == 450
    for root in roots:
        raw = [json.loads(r["value"]) for r in spark.read.text(root + "/bronze").collect()]
        assert sorted(raw, key=lambda r: r["id"]) == sorted(recs, key=lambda r: r["id"])
    mirror = spark.read.parquet(roots[1] + "/gold/breweries_per_type_location")
    assert Counter(tuple(r) for r in mirror.select("country", "state", "brewery_type", "brewery_count").collect()) == \
        Counter(tuple(r) for r in gold.collect())

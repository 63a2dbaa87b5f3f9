import json
import os

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from kegline.sources.lake import new_run_dir
from kegline.sources.paged_feed import scan_paginated

# made-up key text: ASCII, accents, CJK, tabs, no-break and plain spaces
texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("aZ09 -/=\t ãüé東京 ")), max_size=8),
    st.text(max_size=6),
)
rows = st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _clean_state(s):
    return "".join(c for c in (s or "") if (c.isascii() and c.isalnum()) or c == " ")


def test_feed_scan_independent_of_parallelism(spark):
    folder = new_run_dir(spark, "feed_par")
    os.makedirs(folder, exist_ok=True)
    # made-up feed: four record pages, a short page, then the empty page
    sizes = [7, 7, 3, 7, 0]
    n = 0
    for p, k in enumerate(sizes, start=1):
        with open(os.path.join(folder, f"page_{p}.json"), "w") as fh:
            fh.write(json.dumps([{"id": f"r{n + i}"} for i in range(k)]))
        n += k
    url = "file://" + folder + "/page_{page}.json"
    results = []
    for par, wave in ((1, 1), (3, 2), (8, 16)):
        got = scan_paginated(spark, url, wave_pages=wave, parallelism=par, store=f"{folder}/s{par}")
        results.append(sorted(tuple(r) for r in got.collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == 24

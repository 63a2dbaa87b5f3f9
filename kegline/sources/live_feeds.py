"""Scanning many live paged feeds at once, each up to its own end.

All open feeds are asked for their next few pages in one wave, on executors. A wave
is stored as it comes, and each feed leaves once it has met its first empty page or
a broken one before that. So a slow or broken feed doesn't hold up or harm others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.sources.feed import explode_records, page_kind
from kegline.sources.lake import stored
from kegline.sources.paged_feed import fetch

JOB = "live_feeds"


def ask_urls(timeout: float = 30) -> Callable[[DataFrame], DataFrame]:
    """Answers requests whose column ``url`` is a template with ``{page}``, such as
    ``https://feed.example/breweries?page={page}``."""

    def ask(requests: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                answers = [fetch(url.replace("{page}", str(page)), timeout)[:2] for url, page in zip(batch["url"], batch["page"])]
                status = pd.array([a[0] for a in answers], dtype="Int32")
                yield batch.assign(http_status=status, body=pd.Series([a[1] for a in answers], dtype=object, index=batch.index))

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
        # One request may take seconds, so they are dealt out evenly.
        return requests.repartition(requests.sparkSession.sparkContext.defaultParallelism).mapInPandas(run, f"{schema}, http_status int, body string")

    return ask


def scan_feeds(feeds: DataFrame, keys: Sequence[str], ask: Callable[[DataFrame], DataFrame], wave_pages: int = 8) -> tuple[DataFrame, DataFrame]:
    """Read every feed of ``feeds`` (a row each, told apart by ``keys``, which are never
    NULL) page by page up to its first empty page.

    ``ask`` gets requests (the columns of ``feeds`` and page) and returns them with
    http_status and body; a request that it leaves out counts as broken. ``wave_pages``
    are asked for at once; how many never changes the result, as pages behind a feed's
    end or first broken page are ignored. Returns the records of the feeds that came to
    their end (keys, page, pos, id, record), and the others (keys, first_broken_page)."""
    keys = list(keys)
    waiting, first, answers, marks = stored(feeds.dropDuplicates(keys), JOB), 1, [], []
    while not waiting.isEmpty():
        requests = waiting.withColumn("page", F.explode(F.sequence(F.lit(first), F.lit(first + wave_pages - 1))))
        wave = stored(ask(requests).select(*keys, "page", "http_status", "body").withColumn("kind", page_kind()), JOB)
        missing = requests.select(*keys, "page").join(wave.select(*keys, "page"), [*keys, "page"], "left_anti").withColumn("kind", F.lit("bad"))
        kinds = wave.select(*keys, "page", "kind").union(missing)
        met = kinds.where("kind != 'good'").groupBy(*keys).agg(F.min(F.struct("page", "kind")).alias("stop"))
        met = stored(met.select(*keys, F.col("stop.page").alias("stop"), (F.col("stop.kind") == "end").alias("ended")), JOB)
        answers.append(wave)
        marks.append(met)
        waiting = stored(waiting.join(met, keys, "left_anti"), JOB)
        first += wave_pages
    if not answers:
        none = feeds.select(*keys, F.lit(0).alias("page"), F.lit("").alias("body")).where("false")
        return explode_records(none).drop("element"), none.select(*keys, F.col("page").alias("first_broken_page"))
    stops = reduce(DataFrame.union, marks)
    pages = reduce(DataFrame.union, answers).select(*keys, "page", "body").join(stops.where("ended"), keys).where("page < stop")
    return explode_records(pages.drop("stop", "ended")).drop("element"), stops.where("not ended").select(*keys, F.col("stop").alias("first_broken_page"))

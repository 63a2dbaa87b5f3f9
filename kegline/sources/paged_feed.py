"""Reading a live paged JSON feed on executors.

``PagedFeedDataSource`` is a Spark Python data source (format
``"paged_feed"``): it fetches pages ``first_page`` .. ``first_page + pages - 1``
of a URL template, split into ``parallelism`` input partitions, and returns
one row per page (page, http_status, body, error). Any URL scheme urllib
supports works, including ``file://`` for stored pages.

``scan_paginated`` applies the feed's stop rule to waves of pages: each wave
is read once and stored, Spark finds the lowest empty page and the lowest
failed page of the wave (two numbers reach the driver), and the scan ends at
the first empty page. A failed page before it fails the scan; pages after it
are ignored. The records are the elements of the stored pages before the end.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from kegline.functions.json import is_empty_body, json_array
from kegline.sources.lake import new_run_dir

PAGE_SCHEMA = StructType(
    [
        StructField("page", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """Status, body and error of one request."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(getattr(resp, "status", None) or 200), resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return int(exc.code), None, str(exc)
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.per_page = int(options.get("per_page", 200))
        self.first_page = int(options.get("first_page", 1))
        self.pages = int(options.get("pages", 1))
        self.parallelism = max(1, int(options.get("parallelism", 4)))
        self.timeout = float(options.get("timeout", 30))

    def partitions(self):
        step = -(-self.pages // self.parallelism)
        end = self.first_page + self.pages
        return [PageRange(p, min(p + step, end)) for p in range(self.first_page, end, step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last):
            yield (page, *fetch(self.template.format(page=page, per_page=self.per_page), self.timeout))


class PagedFeedDataSource(DataSource):
    """Pages of a paged JSON feed, fetched on executors."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedFeedReader(self.options)


# Executors unpickle the data source; shipping this module by value means
# they need nothing installed beyond pyspark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FeedScanError(RuntimeError):
    """A page before the end of the scan failed."""

    def __init__(self, page: int):
        super().__init__(f"page {page} failed before the end of the feed")
        self.page = page


def _classify(pages: DataFrame) -> DataFrame:
    ok = F.col("http_status") == 200
    kind = F.when(ok & is_empty_body("body"), "end").when(ok & json_array("body").isNotNull(), "good").otherwise("bad")
    return pages.withColumn("kind", kind)


def scan_paginated(
    spark: SparkSession,
    url_template: str,
    per_page: int = 200,
    wave_pages: int = 16,
    parallelism: int = 4,
    store: str | None = None,
) -> DataFrame:
    """Read a paged feed up to its first empty page and return its records
    (page, pos, id, record). Raises ``FeedScanError`` when a page before the
    end fails. ``store`` is where the fetched waves are kept (default: a new
    folder under the session's checkpoint folder)."""
    spark.dataSource.register(PagedFeedDataSource)
    store = store or new_run_dir(spark, "paged_feed")
    first = 1
    end = None
    waves = []
    while end is None:
        wave = (
            spark.read.format("paged_feed")
            .option("url_template", url_template)
            .option("per_page", per_page)
            .option("first_page", first)
            .option("pages", wave_pages)
            .option("parallelism", parallelism)
            .load()
        )
        uri = f"{store}/wave={first}"
        wave.write.mode("overwrite").parquet(uri)
        stored = _classify(spark.read.schema(PAGE_SCHEMA).parquet(uri))
        marks = stored.agg(
            F.min(F.when(F.col("kind") == "end", F.col("page"))).alias("end"),
            F.min(F.when(F.col("kind") == "bad", F.col("page"))).alias("bad"),
        ).first()
        if marks["bad"] is not None and (marks["end"] is None or marks["bad"] < marks["end"]):
            raise FeedScanError(marks["bad"])
        end = marks["end"]
        first += wave_pages
        waves.append(uri)
    pages = spark.read.schema(PAGE_SCHEMA).parquet(*waves).where(F.col("page") < end)
    exploded = pages.select("page", F.posexplode(json_array("body")).alias("pos", "element"))
    return exploded.select(
        "page",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("element", "$", "map<string,string>")[F.lit("id")].alias("id"),
        F.to_json("element").alias("record"),
    )

"""The full daily refresh from a live paged feed: raw snapshot, curated
table and aggregate, in one Spark application."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.operators.conform import stamp_run_date
from kegline.operators.publish import write_mirrored
from kegline.plans.silver import aggregate_curated, publish_curated
from kegline.schema import GOLD_SCHEMA, LOCATION_KEYS
from kegline.sources.lake import read_parquet, write_parquet
from kegline.sources.paged_feed import scan_paginated
from kegline.sources.raw_json import read_json_lines


def refresh_from_feed(
    spark: SparkSession,
    url_template: str,
    lake_roots: list[str],
    run_date: _dt.date | str,
    min_records: int = 200,
    per_page: int = 200,
) -> DataFrame:
    """Ingest the feed for ``run_date`` and publish every layer under each
    root in ``lake_roots`` (the first is read back for the next layer):

    - raw: the day's records as JSON Lines, each with the keys and types it came with,
      under ``bronze/ingest_date=<day>/``, replacing that day only;
    - curated: conformed and cleaned rows, partitioned by country and state;
    - aggregate: counts per country, state and type.

    Fails before writing anything if the scan fails or delivers no more than
    ``min_records`` records. Returns the aggregate as read back."""
    day = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    records = scan_paginated(spark, url_template, per_page=per_page).persist()
    try:
        n = records.count()
        if n <= min_records:
            raise ValueError(f"feed delivered {n} records, not more than {min_records}")
        unchanged = stamp_run_date(records.select("record"), day)
        for root in lake_roots:
            (
                unchanged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingest_date").text(f"{root}/bronze")
            )
    finally:
        records.unpersist()
    primary = lake_roots[0]
    snapshot = read_json_lines(spark, f"{primary}/bronze").where(F.col("ingest_date") == F.lit(day))
    silver = publish_curated(snapshot, f"{primary}/silver/breweries_per_location")
    for root in lake_roots[1:]:
        write_parquet(silver, f"{root}/silver/breweries_per_location", partition_by=LOCATION_KEYS)
    write_mirrored(aggregate_curated(silver), [f"{r}/gold/breweries_per_type_location" for r in lake_roots],
                   lambda df, uri: write_parquet(df, uri))
    return read_parquet(spark, f"{primary}/gold/breweries_per_type_location", GOLD_SCHEMA)

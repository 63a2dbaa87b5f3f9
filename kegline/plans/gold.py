"""Aggregate (gold) answers: breweries per country, state and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kegline.operators.aggregate import gold_counts
from kegline.operators.conform import curate
from kegline.sources import tables
from kegline.sources.snapshot_sql import CLEAN_COUNTRY_SQL, CLEAN_STATE_SQL, SNAPSHOT_CTES
from kegline.sources.snapshots import latest_snapshot


def breweries_per_type_location(spark: SparkSession, root: str) -> DataFrame:
    """How many breweries per country, state and type in the latest snapshot.

    Conform and clean the latest day's kept snapshot, then count rows per
    (country, state, brewery_type). Country or state '' is shown as NULL, as
    the partitioned curated table reads it back; type '' stays ''. Repeated
    rows and NULL ids count, as in the stored table.
    """
    return gold_counts(curate(latest_snapshot(tables.brewery_records(spark, root))))


BREWERIES_PER_TYPE_LOCATION_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT {CLEAN_COUNTRY_SQL} AS country, {CLEAN_STATE_SQL} AS state,
       coalesce(brewery_type, '') AS brewery_type, count(*) AS brewery_count
FROM latest GROUP BY ALL
"""

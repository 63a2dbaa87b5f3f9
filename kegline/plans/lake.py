"""Jobs over the storage listing of the lake buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.sources import tables

LAYERS = ("bronze", "silver", "gold")
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"
SMALL_FILE_BYTES = 131072


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return tables.lake_objects(spark, root)


def _segments(path: Column) -> Column:
    """Path segments after 'gs://': [bucket, layer, ...]."""
    return F.split(F.regexp_replace(path, "^gs://", ""), "/")


def _hidden(segments: Column) -> Column:
    """Any segment starting with '_' or '.'."""
    return F.exists(segments, lambda s: s.startswith("_") | s.startswith("."))


def decode_partition_value(v: Column) -> Column:
    """Hive partition folder value to text: percent escapes decoded as UTF-8
    ('+' stays '+'), and the default-partition marker to NULL."""
    decoded = F.try_url_decode(F.replace(v, F.lit("+"), F.lit("%2B")))
    return F.when(v != HIVE_NULL, F.coalesce(decoded, v))


def list_layer(objects: DataFrame, layer: str) -> DataFrame:
    """Objects stored under ``gs://<bucket>/<layer>/`` exactly (so
    'bronze_old/' is not 'bronze'), excluding empty objects and anything with
    a path segment after the layer starting with '_' or '.'."""
    parts = F.regexp_extract("object_path", r"^gs://([^/]+)/([^/]+)/(.+)$", 0)
    m = objects.select(
        F.regexp_extract("object_path", r"^gs://([^/]+)/([^/]+)/(.+)$", 1).alias("bucket"),
        F.regexp_extract("object_path", r"^gs://([^/]+)/([^/]+)/(.+)$", 2).alias("layer"),
        F.regexp_extract("object_path", r"^gs://([^/]+)/([^/]+)/(.+)$", 3).alias("relative_path"),
        "size_bytes", "modified_at", parts.alias("_m"),
    )
    kept = m.where(
        (F.col("_m") != "")
        & (F.col("layer") == layer)
        & (F.col("size_bytes") > 0)
        & ~_hidden(F.split("relative_path", "/"))
    )
    return kept.select("bucket", "layer", "relative_path", "size_bytes", "modified_at")


def layer_object_listing(spark: SparkSession, root: str, layer: str = "bronze") -> DataFrame:
    """Stored objects under one layer directory, as the job finds its inputs."""
    return list_layer(_objects(spark, root), layer)


LAYER_OBJECT_LISTING_SQL = """
WITH m AS (SELECT regexp_extract(object_path, '^gs://([^/]+)/([^/]+)/(.+)$', 1) AS bucket,
                  regexp_extract(object_path, '^gs://([^/]+)/([^/]+)/(.+)$', 2) AS layer,
                  regexp_extract(object_path, '^gs://([^/]+)/([^/]+)/(.+)$', 3) AS relative_path,
                  size_bytes, modified_at FROM lake_objects
           WHERE regexp_matches(object_path, '^gs://([^/]+)/([^/]+)/(.+)$'))
SELECT * FROM m WHERE layer = 'bronze' AND size_bytes > 0
  AND NOT list_bool_or(list_transform(string_split(relative_path, '/'),
                                      lambda s: starts_with(s, '_') OR starts_with(s, '.')))
"""


def layer_storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Objects, data objects, bytes and newest change per bucket and layer."""
    objs = _objects(spark, root)
    seg = _segments(F.col("object_path"))
    keyed = objs.select(
        seg[0].alias("bucket"),
        F.get(seg, 1).alias("layer"),
        "size_bytes",
        "modified_at",
        ((F.col("size_bytes") > 0) & ~_hidden(F.slice(seg, 2, F.size(seg)))).alias("_data"),
    )
    return keyed.groupBy("bucket", "layer").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if("_data").alias("data_objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.max("modified_at").alias("newest"),
    )


LAYER_STORAGE_USAGE_SQL = """
WITH s AS (SELECT string_split(regexp_replace(object_path, '^gs://', ''), '/') AS seg, size_bytes, modified_at
           FROM lake_objects)
SELECT seg[1] AS bucket, seg[2] AS layer, count(*) AS objects,
       count(*) FILTER (WHERE size_bytes > 0 AND NOT list_bool_or(list_transform(seg[2:],
                        lambda x: starts_with(x, '_') OR starts_with(x, '.')))) AS data_objects,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS newest
FROM s GROUP BY ALL
"""

_SILVER_PATTERN = r"^gs://([^/]+)/silver/breweries_per_location/country=([^/]*)/state=([^/]*)/(.+)$"


def silver_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and small files per partition folder of the curated table,
    with the folder values decoded back to country and state."""
    return partition_inventory(_objects(spark, root))


def partition_inventory(objs: DataFrame) -> DataFrame:
    """Per (bucket, country, state) folder of the curated table in a listing:
    data files, bytes, mean file size and files under the small-file size."""
    m = objs.select(
        F.regexp_extract("object_path", _SILVER_PATTERN, 0).alias("_all"),
        F.regexp_extract("object_path", _SILVER_PATTERN, 1).alias("bucket"),
        F.regexp_extract("object_path", _SILVER_PATTERN, 2).alias("_c"),
        F.regexp_extract("object_path", _SILVER_PATTERN, 3).alias("_s"),
        F.element_at(F.split("object_path", "/"), -1).alias("_file"),
        F.split("object_path", "/").alias("_seg"),
        "size_bytes",
    )
    files = m.where(
        (F.col("_all") != "")
        & ~(F.col("_file").startswith("_") | F.col("_file").startswith("."))
        & ~F.array_contains("_seg", "_temporary")
    ).select("bucket", decode_partition_value(F.col("_c")).alias("country"),
             decode_partition_value(F.col("_s")).alias("state"), "size_bytes")
    agg = files.groupBy("bucket", "country", "state").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
    )
    return agg.select("bucket", "country", "state", "files", "bytes",
                      (F.col("bytes") / F.col("files")).alias("avg_file_bytes"), "small_files")


def write_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Objects left by aborted or stray writes, with the first matching kind:
    temporary attempt files, objects outside the three layers, hidden files
    and empty data files ('_SUCCESS' markers are not leftovers)."""
    objs = _objects(spark, root)
    seg = _segments(F.col("object_path"))
    name = F.element_at(seg, -1)
    kind = (
        F.when(F.array_contains(seg, "_temporary"), "temporary")
        .when(~F.coalesce(F.get(seg, 1).isin(*LAYERS), F.lit(False)), "outside_layers")
        .when(name.startswith("."), "hidden")
        .when((F.col("size_bytes") == 0) & (name != "_SUCCESS"), "empty_data")
    )
    out = objs.select("object_path", kind.alias("kind"), "size_bytes", "modified_at")
    return out.where(F.col("kind").isNotNull())


WRITE_LEFTOVERS_SQL = """
WITH s AS (SELECT *, string_split(regexp_replace(object_path, '^gs://', ''), '/') AS seg FROM lake_objects),
k AS (SELECT object_path, size_bytes, modified_at,
        CASE WHEN list_contains(seg, '_temporary') THEN 'temporary'
             WHEN NOT coalesce(seg[2] IN ('bronze', 'silver', 'gold'), false) THEN 'outside_layers'
             WHEN starts_with(seg[-1], '.') THEN 'hidden'
             WHEN size_bytes = 0 AND seg[-1] <> '_SUCCESS' THEN 'empty_data' END AS kind FROM s)
SELECT object_path, kind, size_bytes, modified_at FROM k WHERE kind IS NOT NULL
"""


def bronze_listing_vs_archive(spark: SparkSession, root: str) -> DataFrame:
    """Raw-layer days seen in the storage listing against days present in the
    raw record archive."""
    pattern = r"^gs://([^/]+)/bronze/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"
    objs = _objects(spark, root).where(F.col("size_bytes") > 0)
    listed = objs.select(
        F.regexp_extract("object_path", pattern, 1).alias("bucket"),
        F.regexp_extract("object_path", pattern, 2).try_cast("date").alias("day"),
    ).where((F.col("bucket") != "") & F.col("day").isNotNull())
    listed = listed.groupBy("day").agg(F.countDistinct("bucket").alias("buckets"))
    archive = tables.brewery_records(spark, root).groupBy(F.col("ingest_date").alias("day")).agg(
        F.count(F.lit(1)).alias("archive_rows")
    )
    both = listed.join(archive, "day", "full")
    return both.select(
        "day",
        F.col("buckets").isNotNull().alias("in_listing"),
        F.col("archive_rows").isNotNull().alias("in_archive"),
        F.coalesce("buckets", F.lit(0)).cast("long").alias("buckets"),
        F.coalesce("archive_rows", F.lit(0)).cast("long").alias("archive_rows"),
    )


BRONZE_LISTING_VS_ARCHIVE_SQL = """
WITH l AS (SELECT TRY_CAST(regexp_extract(object_path, '^gs://([^/]+)/bronze/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2)
                           AS DATE) AS day,
                  regexp_extract(object_path, '^gs://([^/]+)/bronze/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) AS bucket
           FROM lake_objects WHERE size_bytes > 0),
lb AS (SELECT day, count(DISTINCT bucket) AS buckets FROM l WHERE bucket <> '' AND day IS NOT NULL GROUP BY day),
a AS (SELECT ingest_date AS day, count(*) AS archive_rows FROM brewery_records GROUP BY ALL)
SELECT coalesce(lb.day, a.day) AS day, lb.day IS NOT NULL AS in_listing, a.day IS NOT NULL AS in_archive,
       coalesce(lb.buckets, 0) AS buckets, coalesce(a.archive_rows, 0) AS archive_rows
FROM lb FULL JOIN a ON lb.day = a.day
"""

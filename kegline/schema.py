"""Declared schemas of the directory data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 16 fields of a directory record, in the curated table's column order.
DIRECTORY_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

COORDINATE_FIELDS = ("longitude", "latitude")

# Curated (silver) schema: every field is text except the two coordinates.
DIRECTORY_SCHEMA = StructType(
    [
        StructField(
            name,
            DoubleType() if name in COORDINATE_FIELDS else StringType(),
            nullable=name not in ("id", "country", "state"),
        )
        for name in DIRECTORY_FIELDS
    ]
)

# Fields a raw record carries: the directory fields plus the feed's extra
# ``updated_at`` stamp. All arrive as text.
SOURCE_FIELDS = DIRECTORY_FIELDS + ("updated_at",)

RAW_TEXT_SCHEMA = StructType([StructField(n, StringType()) for n in SOURCE_FIELDS])

# The raw record archive: one row per record of a day's stored snapshot.
RECORDS_SCHEMA = StructType(
    RAW_TEXT_SCHEMA.fields
    + [StructField("ingest_date", DateType()), StructField("fetched_at", TimestampType())]
)

# Partition keys of the curated table.
LOCATION_KEYS = ("country", "state")

# Grouping keys of the aggregate (gold) table.
GOLD_KEYS = ("country", "state", "brewery_type")

GOLD_SCHEMA = StructType(
    [StructField(k, StringType()) for k in GOLD_KEYS]
    + [StructField("brewery_count", LongType(), nullable=False)]
)

CHECK_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("subject", StringType()),
        StructField("observed", LongType()),
        StructField("passed", BooleanType()),
    ]
)

"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# All columns of the landed listings table, in table order.
LISTING_COLUMNS = (
    "ingest_seq", "id", "vin", "year", "make", "model", "trim", "price", "miles",
    "last_seen_at", "first_seen_at", "dom_active", "dos_active", "body_type", "fuel_type",
    "drivetrain", "transmission", "exterior_color", "seller_type", "inventory_type", "is_sold",
    "city", "state", "zip", "latitude", "longitude", "dealer_id", "fetched_at",
)

# The 21 feed columns the ingest keeps from each listing object, in order.
FEED_COLUMNS = (
    "id", "vin", "year", "make", "model", "trim", "price", "miles", "last_seen_at",
    "first_seen_at", "dom_active", "dos_active", "body_type", "fuel_type", "drivetrain",
    "transmission", "exterior_color", "seller_type", "city", "state", "zip",
)

FEED_TYPES = {
    "id": T.StringType(), "vin": T.StringType(), "year": T.IntegerType(), "make": T.StringType(),
    "model": T.StringType(), "trim": T.StringType(), "price": T.DoubleType(),
    "miles": T.DoubleType(), "last_seen_at": T.LongType(), "first_seen_at": T.LongType(),
    "dom_active": T.DoubleType(), "dos_active": T.DoubleType(), "body_type": T.StringType(),
    "fuel_type": T.StringType(), "drivetrain": T.StringType(), "transmission": T.StringType(),
    "exterior_color": T.StringType(), "seller_type": T.StringType(), "city": T.StringType(),
    "state": T.StringType(), "zip": T.StringType(),
}

# Derived sighting columns stored beside the feed columns.
SIGHTING_COLUMNS = ("last_seen_date", "first_seen_date", "days_on_market",
                    "sold_month", "sold_week", "sold_dow", "sold_quarter")

# Text columns of the stored listings file, after line_no, in file order.
EXPORT_COLUMNS = FEED_COLUMNS + (
    "last_seen_date", "first_seen_date", "days_on_market",
    "sold_month", "sold_week", "sold_quarter", "sold_dow", "affordability_tier",
)

# JSON body of one listing search reply. Leaf values are read as text and
# narrowed afterwards, so one odd value never voids an otherwise valid page.
_LISTING_OBJECT = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_TYPES]
    + [T.StructField("dealer", T.StructType([
        T.StructField(c, T.StringType()) for c in ("id", "name", "latitude", "longitude")]))]
)
PAGE_BODY = T.StructType([
    T.StructField("num_found", T.StringType()),
    T.StructField("listings", T.ArrayType(_LISTING_OBJECT)),
    T.StructField("_corrupt", T.StringType()),
])

# JSON body of one decoder reply; every value is text.
DECODER_BODY = T.StructType([
    T.StructField("Count", T.StringType()),
    T.StructField("Message", T.StringType()),
    T.StructField("Results", T.ArrayType(T.StructType([
        T.StructField(c, T.StringType())
        for c in ("VIN", "Make", "Model", "ModelYear", "BodyClass", "ErrorCode", "ErrorText")
    ]))),
    T.StructField("_corrupt", T.StringType()),
])
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

# Raw listing search replies, as a stream source reads them.
PAGE_TABLE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("from_str", T.StringType()),
    T.StructField("to_str", T.StringType()), T.StructField("start_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("request", T.StringType()),
])

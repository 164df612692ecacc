"""Explicit schemas for every table and layer.

Every file read passes one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


TRIP_COLUMNS = [
    "id",
    "region",
    "origin_x",
    "origin_y",
    "destination_x",
    "destination_y",
    "datetime",
    "datasource",
]

POINT_COLUMNS = ["origin_x", "origin_y", "destination_x", "destination_y"]

TRIPS = StructType(
    _fields(
        ("id", LongType()),
        ("region", StringType()),
        ("origin_x", DoubleType()),
        ("origin_y", DoubleType()),
        ("destination_x", DoubleType()),
        ("destination_y", DoubleType()),
        ("datetime", TimestampNTZType()),
        ("datasource", StringType()),
    )
)

# Raw layer: one copy of every trip per ingestion run.
RAW = StructType(
    TRIPS.fields
    + _fields(("ingestion_timestamp", TimestampType()), ("ingestion_date", DateType()))
)

# Transformed layer: newest version of each trip plus calendar columns.
TRANSFORMED = StructType(
    TRIPS.fields
    + _fields(
        ("ingestion_timestamp", TimestampType()),
        ("trip_date", DateType()),
        ("trip_week", IntegerType()),
    )
)

ROUTED = StructType(
    TRIPS.fields
    + _fields(("trip_date", DateType()), ("trip_week", IntegerType()), ("route", StringType()))
)

BOXES = StructType(
    _fields(
        ("id", LongType()),
        ("x_min", DoubleType()),
        ("y_min", DoubleType()),
        ("x_max", DoubleType()),
        ("y_max", DoubleType()),
    )
)

TRIP_FEED = StructType(
    _fields(
        ("region", StringType()),
        ("origin_coord", StringType()),
        ("destination_coord", StringType()),
        ("datetime", StringType()),
        ("datasource", StringType()),
    )
)

# The trip feed as lines of CSV text.
TRIP_FEED_LINES = StructType(_fields(("line_number", LongType()), ("line", StringType())))

BOX_FEED = StructType(
    _fields(
        ("region", StringType()),
        ("cluster", StringType()),
        ("x_min", StringType()),
        ("y_min", StringType()),
        ("x_max", StringType()),
        ("y_max", StringType()),
    )
)

CENTROIDS = StructType(
    _fields(
        ("region", StringType()),
        ("cluster", IntegerType()),
        ("center", ArrayType(DoubleType(), True)),
    )
)

# Centers that move with the traffic: ``weight`` is that of all trips behind a center.
MOVING_CENTERS = StructType(CENTROIDS.fields + _fields(("weight", DoubleType()), ("new_trips", LongType())))

# Trips per group of the weekly report and week; rows with a box have no region.
WEEKLY_COUNTS = StructType(
    _fields(
        ("region", StringType()),
        ("route", StringType()),
        ("bounding_box_id", LongType()),
        ("trip_week", IntegerType()),
        ("trips", LongType()),
    )
)

# First and last trip time and number of trips of a region's clock hour.
BURST_HOURS = StructType(
    _fields(
        ("region", StringType()),
        ("hour", TimestampNTZType()),
        ("first", TimestampNTZType()),
        ("last", TimestampNTZType()),
        ("trip_count", LongType()),
    )
)

API_REQUESTS = StructType(
    _fields(
        ("request_id", LongType()),
        ("requested_at", TimestampType()),
        ("endpoint", StringType()),
        ("report", StringType()),
        ("region", StringType()),
        ("route", StringType()),
        ("bbox_id", StringType()),
        ("page", StringType()),
        ("per_page", StringType()),
    )
)

REPORT = StructType(
    _fields(
        ("id", LongType()),
        ("report", StringType()),
        ("region", StringType()),
        ("route", StringType()),
        ("bounding_box_id", LongType()),
        ("weekly_average", DoubleType()),
    )
)

TABLES = {
    "trips": TRIPS,
    "trip_snapshots": RAW,
    "trip_feed": TRIP_FEED,
    "trip_feed_lines": TRIP_FEED_LINES,
    "bounding_boxes": BOXES,
    "box_feed": BOX_FEED,
    "route_centroids": CENTROIDS,
    "api_requests": API_REQUESTS,
}

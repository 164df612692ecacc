"""Feed jobs: check, quarantine and load the trip and box text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import feeds as ops
from wayfare.operators.ids import with_consecutive_ids
from wayfare.operators.joins import same_values
from wayfare.plans.tables import Tables
from wayfare.schemas import BOXES, TRIP_COLUMNS, TRIPS
from wayfare.session import scratch_path
from wayfare.sources.versions import VersionedTable


def trip_feed_quarantine_job(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the lines that cannot become a complete trip apart, with their reasons."""
    bad = ops.trip_feed_quarantine(feed)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return feed.sparkSession.read.schema(bad.schema).parquet(quarantine_path)


def box_feed_quarantine_job(feed: DataFrame, quarantine_path: str) -> DataFrame:
    bad = ops.box_feed_quarantine(feed)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return feed.sparkSession.read.schema(bad.schema).parquet(quarantine_path)


def trip_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Tables(spark, tables_dir).trip_feed
    return trip_feed_quarantine_job(feed, scratch_path(spark, "trip-quarantine"))


def box_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Tables(spark, tables_dir).box_feed
    return box_feed_quarantine_job(feed, scratch_path(spark, "box-quarantine"))


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_lines(Tables(spark, tables_dir).trip_feed)


def trip_feed_parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trip_feed_parse_stats(Tables(spark, tables_dir).trip_feed)


def trip_feed_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the trip feed's CSV text as a typed trip with its line number."""
    fields = ops.feed_fields(Tables(spark, tables_dir).trip_feed_lines)
    return ops.typed_trips(fields, "line_number")


def _next_id(table: DataFrame) -> int:
    top = table.agg(F.max("id")).first()[0]
    return (top or 0) + 1


def load_trips_job(feed: DataFrame, trips_path: str) -> DataFrame:
    """Type every feed line as a trip, number it after the stored trips and append it."""
    table = VersionedTable(feed.sparkSession, trips_path, TRIPS)
    stored = table.read()
    new = with_consecutive_ids(ops.typed_trips(feed), _next_id(stored)).select(*TRIP_COLUMNS)
    table.append(new)
    return new


def new_distinct_trips(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed feed trips not yet stored, each distinct trip once (NULL equal to NULL)."""
    typed = ops.typed_trips(feed).dropDuplicates()
    values = [c for c in TRIP_COLUMNS if c != "id"]
    known = stored.select(*values)
    return typed.join(known, same_values(typed, known, values), "left_anti")


def load_trips_once_job(feed: DataFrame, trips_path: str) -> DataFrame:
    """Append the feed's trips that are not stored yet; rerunning adds nothing."""
    table = VersionedTable(feed.sparkSession, trips_path, TRIPS)
    stored = table.read()
    start = _next_id(stored)
    fresh = with_consecutive_ids(new_distinct_trips(feed, stored), start).select(*TRIP_COLUMNS)
    table.append(fresh)
    return fresh


def load_boxes_job(feed: DataFrame, boxes_path: str) -> DataFrame:
    """Type every box line, number it after the stored boxes and append it."""
    table = VersionedTable(feed.sparkSession, boxes_path, BOXES)
    stored = table.read()
    new = with_consecutive_ids(ops.typed_boxes(feed), _next_id(stored)).select(*BOXES.fieldNames())
    table.append(new)
    return new


def load_boxes_once_job(feed: DataFrame, boxes_path: str) -> None:
    """Append the feed's boxes whose bounds are not stored yet, each once.

    They are numbered after the stored boxes in ascending order of their
    bounds. One task writes them into one file, so that a stop leaves all or
    none of them; there is a row for each area of interest, not for each trip.
    """
    table = VersionedTable(feed.sparkSession, boxes_path, BOXES)
    stored, typed = table.read(), ops.typed_boxes(feed).select(*ops.BOUNDS).dropDuplicates()
    known = stored.select(*ops.BOUNDS)
    new = typed.join(known, same_values(typed, known, ops.BOUNDS), "left_anti")
    ordered = new.repartitionByRange(*ops.BOUNDS).sortWithinPartitions(*ops.BOUNDS)
    table.append(with_consecutive_ids(ordered, _next_id(stored)).coalesce(1))

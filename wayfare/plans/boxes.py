"""Bounding-box jobs: which trips start in which boxes, and box quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import spatial
from wayfare.operators.nearest import nearest_boxes
from wayfare.plans.tables import Tables


def box_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spatial.box_trip_pairs(t.trips, t.bounding_boxes)


def trips_outside_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose origin is in no box (a NULL origin is in none)."""
    t = Tables(spark, tables_dir)
    return spatial.points_outside_boxes(t.trips, t.bounding_boxes, "origin_x", "origin_y").select("id", "region")


def overlapping_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.overlapping_boxes(Tables(spark, tables_dir).bounding_boxes)


def box_to_box_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (origin box, destination box), each trip once per combination."""
    t = Tables(spark, tables_dir)
    boxes = t.bounding_boxes
    trips = t.trips.select("id", "origin_x", "origin_y", "destination_x", "destination_y")
    starts = spatial.points_in_boxes(trips, boxes, "origin_x", "origin_y").select(
        "id", "destination_x", "destination_y", F.col("bounding_box_id").alias("origin_box_id")
    )
    ends = spatial.points_in_boxes(starts, boxes, "destination_x", "destination_y")
    return ends.groupBy("origin_box_id", F.col("bounding_box_id").alias("destination_box_id")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def box_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every box with its number of trip origins and of distinct regions among them."""
    t = Tables(spark, tables_dir)
    pairs = spatial.points_in_boxes(
        t.trips.select("region", "origin_x", "origin_y"), t.bounding_boxes, "origin_x", "origin_y"
    )
    per_region = pairs.groupBy("bounding_box_id", "region").agg(F.count(F.lit(1)).alias("n"))
    per_box = per_region.groupBy("bounding_box_id").agg(
        F.sum("n").alias("trip_count"), F.count("region").alias("region_count")
    )
    return t.bounding_boxes.select(F.col("id").alias("bounding_box_id")).join(
        per_box, "bounding_box_id", "left"
    ).select(
        "bounding_box_id",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
        F.coalesce(F.col("region_count"), F.lit(0)).cast("long").alias("region_count"),
    )


def box_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.box_problems(Tables(spark, tables_dir).bounding_boxes)


def nearest_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest box for each trip that starts outside all boxes, and how far away it is."""
    t = Tables(spark, tables_dir)
    return nearest_boxes(t.trips.select("id", "region", "origin_x", "origin_y"), t.bounding_boxes, "origin_x", "origin_y").select(
        "id", "region", "bounding_box_id", "distance"
    )

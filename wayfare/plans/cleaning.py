"""Jobs that clean the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.cleaning import misplaced_points, repair_points_and_regions, with_standard_spelling
from wayfare.operators.joins import same_values
from wayfare.plans.layers import dedup_latest
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIP_COLUMNS, TRIPS
from wayfare.session import materialize, scratch_path
from wayfare.sources.versions import VersionedTable


def misplaced_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that start or end far outside their region and so pull route centers away."""
    return misplaced_points(Tables(spark, tables_dir).trips)


def standardize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with one spelling for every region and datasource."""
    return with_standard_spelling(with_standard_spelling(Tables(spark, tables_dir).trips, "region"), "datasource")


def repair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips fit to be reported: one spelling per name, points where they belong, missing regions filled in."""
    return repair_points_and_regions(materialize(standardize_trips(spark, tables_dir), scratch_path(spark, "standard-trips")))


def purge_source_trips_job(trips_path: str, raw: DataFrame) -> DataFrame:
    """Remove trips from the source table whose newest version in the raw layer is the same.

    The table changes as a whole, so a purge that is stopped changes nothing.
    """
    table = VersionedTable(raw.sparkSession, trips_path, TRIPS)
    trips, newest = table.read(), dedup_latest(raw).select(*TRIP_COLUMNS)
    return table.replace(trips.join(newest, same_values(trips, newest, TRIP_COLUMNS), "left_anti"))

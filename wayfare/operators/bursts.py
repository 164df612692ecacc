"""Bursts: trips of a region that follow each other without a quiet hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.calendar import MICROS_PER_HOUR, ntz_micros


def hours_of_trips(trips: DataFrame) -> DataFrame:
    """First and last trip time and number of trips per region and clock hour.

    Trips of one clock hour always belong together, so this is all that bursts
    need, and it can be added up as trips arrive.
    """
    timed = trips.where("datetime is not null")
    return timed.groupBy("region", F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour")).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("trip_count")
    )


def add_hours(hours: DataFrame, more: DataFrame) -> DataFrame:
    return hours.unionByName(more).groupBy("region", "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trip_count").alias("trip_count")
    )


def bursts(hours: DataFrame) -> DataFrame:
    """Join hours whose trips are at most one hour apart: ``region, burst_start, burst_end, trip_count``."""
    in_time = Window.partitionBy("region").orderBy("hour")
    quiet = ntz_micros(F.col("first")) - ntz_micros(F.lag("last").over(in_time)) > MICROS_PER_HOUR
    return (
        hours.withColumn("starts", F.when(quiet, 1).otherwise(0))
        .withColumn("burst", F.sum("starts").over(in_time))
        .groupBy("region", "burst")
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("trip_count").alias("trip_count"))
        .drop("burst")
    )

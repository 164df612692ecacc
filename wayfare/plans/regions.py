"""Region questions: counts, rankings, latest trips and data quality of the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.calendar import hour_of_day
from wayfare.operators import regions as ops
from wayfare.operators.rolling import daily_summaries, over_days
from wayfare.operators.sketches import approx_distinct_points as approx_points
from wayfare.operators.sketches import approx_top_values
from wayfare.plans.tables import Tables
from wayfare.schemas import POINT_COLUMNS, TRIP_COLUMNS
from wayfare.session import materialize, scratch_path


def distinct_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).trips.select("region").distinct()


def region_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.region_counts(Tables(spark, tables_dir).trips)


def top_regions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return ops.top_regions(Tables(spark, tables_dir).trips, k)


def region_max_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.region_max_datetime(Tables(spark, tables_dir).trips)


def region_latest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = Tables(spark, tables_dir).trips.select("id", "region", "datetime", "datasource")
    return ops.trips_at_latest_time(trips)


def latest_datasource(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Datasource of the latest trip of each of the k busiest regions, with their trip counts."""
    return ops.latest_datasources(Tables(spark, tables_dir).trips, k)


def latest_datasource_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_datasources(Tables(spark, tables_dir).trips, None)


def cheap_mobile_regions(spark: SparkSession, tables_dir: str, datasource: str = "cheap_mobile") -> DataFrame:
    return ops.datasource_regions(Tables(spark, tables_dir).trips, datasource)


def cheap_mobile_regions_ignore_case(
    spark: SparkSession, tables_dir: str, datasource: str = "cheap_mobile"
) -> DataFrame:
    return ops.datasource_regions(Tables(spark, tables_dir).trips, datasource, ignore_case=True)


def region_datasource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Tables(spark, tables_dir).trips.groupBy("region", "datasource").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return ops.with_group_share(counts, "region")


def region_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.region_time_range(Tables(spark, tables_dir).trips)


def region_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Tables(spark, tables_dir).trips.groupBy(
        "region", hour_of_day(F.col("datetime")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    return ops.with_group_share(counts, "region")


def preview_trips(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n trips by id: a top-n sort, never a full ordering of the table."""
    return Tables(spark, tables_dir).trips.orderBy("id").limit(n)


def trip_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and distinct counts of every trips column, in one pass over the table.

    Distinct counts are exact; each runs as its own aggregation branch that
    Spark plans with an Expand, so the table is still read once.
    """
    trips = Tables(spark, tables_dir).trips
    aggs = []
    for c in TRIP_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
    wide = trips.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"), F.col(f"d_{c}").alias("distinct_count"))
            for c in TRIP_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def region_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trips and exact distinct points per region, and the route count they allow."""
    trips = Tables(spark, tables_dir).trips
    usable = trips.where(F.col("region").isNotNull())
    for c in POINT_COLUMNS:
        usable = usable.where(F.col(c).isNotNull())
    per_point = usable.groupBy("region", *POINT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_point.groupBy("region").agg(
        F.sum("n").cast("long").alias("usable"), F.count(F.lit(1)).alias("distinct_points")
    ).withColumn("k", F.least(F.lit(5), F.col("distinct_points")).cast("int"))


def approx_top_regions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return approx_top_values(Tables(spark, tables_dir).trips, "region", k)


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_points(Tables(spark, tables_dir).trips)


def rolling_region_profile(spark: SparkSession, tables_dir: str, days: int = 28, summaries_path: str | None = None) -> DataFrame:
    """Trips, places and typical trip length of each region over rolling periods, from stored daily summaries."""
    daily = daily_summaries(Tables(spark, tables_dir).trips)
    return over_days(materialize(daily, summaries_path or scratch_path(spark, "daily-summaries")), days)

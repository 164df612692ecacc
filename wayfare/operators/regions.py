"""Per-region counts, rankings and latest trips.

Regions are compared exactly as stored and a NULL region is a group of its own.
Every aggregate here is a hash aggregation with map-side partial results, so a
region holding a large share of the trips does not concentrate raw rows in one
task. Latest times are stored, one row per region, and sent to every task while
they are few; beyond that the trips are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import broadcast_if_small
from wayfare.session import materialize, scratch_path

# Regions sent to every task at most, as one short row each.
MAX_BROADCAST_REGIONS = 100_000


def region_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("occurrences"))


def order_by_occurrences(counts: DataFrame) -> DataFrame:
    """Largest count first; ties by region ascending with NULL first."""
    return counts.orderBy(F.desc("occurrences"), F.asc_nulls_first("region"))


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The k regions with most trips (a top-k sort, planned as TakeOrderedAndProject)."""
    return order_by_occurrences(region_counts(trips)).limit(k)


def datasource_regions(trips: DataFrame, datasource: str, ignore_case: bool = False) -> DataFrame:
    """Regions where a datasource appears, with its number of trips, largest first."""
    if ignore_case:
        match = F.lower(F.col("datasource")) == F.lower(F.lit(datasource))
    else:
        match = F.col("datasource") == F.lit(datasource)
    return order_by_occurrences(region_counts(trips.where(match)))


def region_max_datetime(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(F.max("datetime").alias("datetime"))


def trips_at_latest_time(trips: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Every trip at its region's latest non-NULL time, all time ties included.

    The latest time per region is a small aggregate; joining it back on
    (region, datetime) keeps ties, which a ``max_by`` would not.
    """
    latest = region_max_datetime(trips).where(F.col("datetime").isNotNull())
    if regions is not None:
        latest = latest.join(regions.select("region").where(F.col("region").isNotNull()), "region")
    latest = latest.select(F.col("region").alias("_region"), F.col("datetime").alias("_latest"))
    # One row per region: stored and counted, so that trips need no shuffle while regions are few.
    latest = broadcast_if_small(materialize(latest, scratch_path(trips.sparkSession, "latest")), MAX_BROADCAST_REGIONS)
    cond = trips["region"].eqNullSafe(latest["_region"]) & (trips["datetime"] == latest["_latest"])
    return trips.join(latest, cond, "left_semi")


def latest_datasources(trips: DataFrame, top_k: int | None = 2) -> DataFrame:
    """Datasource of each trip at the latest time of the top-k regions (all regions if None)."""
    # Counts and latest times in one pass over the trips; a second one only picks the tied rows.
    stats = trips.groupBy("region").agg(F.count(F.lit(1)).alias("occurrences"), F.max("datetime").alias("_latest"))
    stats = materialize(stats, scratch_path(trips.sparkSession, "region-stats"))
    chosen = order_by_occurrences(stats).limit(top_k) if top_k is not None else stats
    chosen = broadcast_if_small(chosen.withColumnRenamed("region", "_region"), MAX_BROADCAST_REGIONS)
    return trips.join(chosen, (trips["region"] == chosen["_region"]) & (trips["datetime"] == chosen["_latest"])).select(
        "region", "datasource", F.col("occurrences").cast("long").alias("occurrences")
    )


def with_group_share(counts: DataFrame, group: str, count_col: str = "trip_count") -> DataFrame:
    """Share of each row's count in its group's total, by a window over the small count table."""
    total = F.sum(count_col).over(Window.partitionBy(group))
    return counts.withColumn("share", F.col(count_col) / total)


def region_time_range(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(
        F.min("datetime").alias("first_trip"),
        F.max("datetime").alias("last_trip"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime_count"),
    )

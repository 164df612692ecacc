"""Weekly trip reports by region, route, bounding box and datasource.

The flagship report puts three averages in one numbered table:
``region_weekly_average``, ``region_route_weekly_average`` and
``bounding_box_weekly_average``. Trips are labelled with routes from the saved
route model; region and route averages come from one grouping-sets
aggregation chain, so the trips are scanned and scored once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.calendar import iso_week, iso_year, trip_date
from wayfare.operators.ids import with_consecutive_ids
from wayfare.operators.routes import score_routes
from wayfare.operators.spatial import points_in_boxes
from wayfare.operators.weekly import (
    average_of_counts,
    tag_report,
    weekly_average,
    weekly_counts,
    with_trip_week,
)
from wayfare.plans.tables import Tables
from wayfare.schemas import REPORT
from wayfare.session import scratch_path
from wayfare.sources.files import write_jdbc_table
from wayfare.sources.versions import VersionedTable

REGION_REPORT = "region_weekly_average"
ROUTE_REPORT = "region_route_weekly_average"
BOX_REPORT = "bounding_box_weekly_average"


def routed_trips(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Trips with ``trip_week`` and ``route`` from the saved route model."""
    return score_routes(with_trip_week(trips), centroids).drop("cluster", "distance")


def box_weeks(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """(trip, box) pairs by trip origin, with the trip's week."""
    points = with_trip_week(trips.select("id", "origin_x", "origin_y", "datetime"))
    return points_in_boxes(points, boxes, "origin_x", "origin_y")


def region_and_route_averages(routed: DataFrame) -> DataFrame:
    """Region and (region, route) weekly averages from one scan and one aggregation chain.

    Grouping sets count per (region, week) and per (region, route, week) in a
    single shuffle of partial counts; the averages of both levels are then
    taken by one more aggregation keyed by the level (``grouping_id``), so the
    trips are read and scored once for both reports.
    """
    counts = routed.groupingSets(
        [["region", "trip_week"], ["region", "route", "trip_week"]], "region", "route", "trip_week"
    ).agg(F.count(F.col("trip_week")).alias("trip_count"), F.grouping_id().alias("level"))
    averages = counts.groupBy("level", "region", "route").agg(
        F.avg("trip_count").cast("double").alias("weekly_average")
    )
    # grouping_id sets a bit for each column left out: 2 means route is not a key.
    by_region = F.col("level") == 2
    return averages.select(
        F.when(by_region, F.lit(REGION_REPORT)).otherwise(F.lit(ROUTE_REPORT)).alias("report"),
        "region",
        F.when(~by_region, F.col("route")).alias("route"),
        "weekly_average",
    )


def number_report(rows: DataFrame) -> DataFrame:
    """Add ids from 1 by report, region, route and box, NULLs first.

    Tasks sort ranges of the report, and each numbers its own from where the one before ends.
    """
    order = [F.asc_nulls_first(c) for c in ("report", "region", "route", "bounding_box_id")]
    typed = rows.withColumn("bounding_box_id", F.col("bounding_box_id").cast("long"))
    return with_consecutive_ids(typed.repartitionByRange(*order).sortWithinPartitions(*order), 1).select(*REPORT.fieldNames())


def build_weekly_report(routed: DataFrame, boxes: DataFrame) -> DataFrame:
    """The numbered report from routed trips (with ``trip_week`` and ``route``)."""
    box_counts = weekly_counts(box_weeks(routed, boxes), ["bounding_box_id"])
    by_box = tag_report(average_of_counts(box_counts, ["bounding_box_id"]), BOX_REPORT, ["bounding_box_id"])
    rows = region_and_route_averages(routed).unionByName(by_box, allowMissingColumns=True)
    return number_report(rows)


def report_of_counts(counts: DataFrame) -> DataFrame:
    """The numbered report from trips per (region, route, week) and per (box, week).

    Rows with a ``bounding_box_id`` are the latter.
    """
    routes, boxes = counts.where("bounding_box_id is null"), counts.where("bounding_box_id is not null")
    regions = routes.groupBy("region", "trip_week").agg(F.sum("trip_count").alias("trip_count"))
    parts = [(regions, REGION_REPORT, ["region"]), (routes, ROUTE_REPORT, ["region", "route"]), (boxes, BOX_REPORT, ["bounding_box_id"])]
    a, b, c = (tag_report(average_of_counts(table, keys), name, keys) for table, name, keys in parts)
    return number_report(a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True))


def report_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, REPORT)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Replace the report table as a whole and return it as stored."""
    return report_table(report.sparkSession, path).replace(report)


def publish_report_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the report table of a SQL database, as the serving side reads it."""
    write_jdbc_table(report, url, table, mode="overwrite", properties=properties)


def weekly_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Flagship: weekly averages by region, by region and route, and by box, numbered."""
    t = Tables(spark, tables_dir)
    report = build_weekly_report(routed_trips(t.trips, t.route_centroids), t.bounding_boxes)
    return write_report(report, report_path or scratch_path(spark, "report"))


def region_weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tag_report(weekly_average(with_trip_week(t.trips), ["region"]), REGION_REPORT, ["region"])


def region_weekly_average_iso_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly average where week 1 of 2023 and week 1 of 2024 are different weeks."""
    trips = Tables(spark, tables_dir).trips.select(
        "region", iso_week(F.col("datetime")).alias("trip_week"), iso_year(F.col("datetime")).alias("trip_year")
    )
    return weekly_average(trips, ["region"], ("trip_week", "trip_year"))


def region_route_weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    routed = routed_trips(t.trips.select("region", "datetime", "origin_x", "origin_y", "destination_x", "destination_y"), t.route_centroids)
    return tag_report(weekly_average(routed, ["region", "route"]), ROUTE_REPORT, ["region", "route"])


def bounding_box_weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pairs = box_weeks(t.trips, t.bounding_boxes)
    return tag_report(weekly_average(pairs, ["bounding_box_id"]), BOX_REPORT, ["bounding_box_id"])


def region_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = with_trip_week(Tables(spark, tables_dir).trips)
    return weekly_counts(trips, ["region"])


def region_route_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a known week per region, saved route and ISO week (the route report's counts)."""
    t = Tables(spark, tables_dir)
    routed = routed_trips(
        t.trips.select("region", "datetime", "origin_x", "origin_y", "destination_x", "destination_y"),
        t.route_centroids,
    )
    return weekly_counts(routed, ["region", "route"])


def bounding_box_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per box and week by origin; here a NULL-week group counts its trips."""
    t = Tables(spark, tables_dir)
    return box_weeks(t.trips, t.bounding_boxes).groupBy("bounding_box_id", "trip_week").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def region_datasource_weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = with_trip_week(Tables(spark, tables_dir).trips)
    return weekly_average(trips, ["region", "datasource"])


def daily_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = Tables(spark, tables_dir).trips
    return trips.groupBy("region", trip_date(F.col("datetime")).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per region and ISO year-week, with the change from the previous calendar week."""
    trips = Tables(spark, tables_dir).trips.where(F.col("datetime").isNotNull())
    weekly = trips.groupBy(
        "region", F.to_date(F.date_trunc("week", F.col("datetime"))).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    before = weekly.select(
        F.col("region").alias("p_region"),
        F.date_add(F.col("week_start"), 7).alias("p_next"),
        F.col("trip_count").alias("p_count"),
    )
    joined = weekly.join(
        before,
        weekly["region"].eqNullSafe(before["p_region"]) & (weekly["week_start"] == before["p_next"]),
        "left",
    )
    first_week = F.min("week_start").over(Window.partitionBy("region"))
    previous = F.when(F.col("week_start") == first_week, F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("p_count"), F.lit(0)).cast("long")
    )
    return joined.select(
        "region",
        iso_year(F.col("week_start")).alias("iso_year"),
        iso_week(F.col("week_start")).alias("iso_week"),
        F.col("trip_count").cast("long").alias("trip_count"),
        previous.alias("previous_count"),
    ).withColumn("change", F.col("trip_count") - F.col("previous_count"))

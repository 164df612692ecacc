"""Route jobs: fit, save and apply the per-region route model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.calendar import hour_of_day, iso_week, trip_date
from wayfare.operators.density import dense_routes
from wayfare.operators.regions import with_group_share
from wayfare.operators.routes import (
    KMeansParams,
    compare_route_counts,
    fit_route_centers,
    route_costs,
    score_routes,
)
from wayfare.plans.tables import Tables
from wayfare.schemas import CENTROIDS, POINT_COLUMNS, ROUTED, TRIP_COLUMNS
from wayfare.session import materialize, remove_path, scratch_path
from wayfare.sources.versions import VersionedTable


def save_route_model(centers: DataFrame, model_path: str) -> DataFrame:
    """Store centers partitioned by region, replacing only the regions just fitted."""
    return VersionedTable(centers.sparkSession, model_path, CENTROIDS, ["region"]).merge(centers, ["region"])


def routed_layer(spark: SparkSession, path: str) -> VersionedTable:
    """The routed trips, laid out by region, route and week."""
    return VersionedTable(spark, path, ROUTED, ["region", "route", "trip_week"])


def label_routes(transformed: DataFrame, centers: DataFrame) -> DataFrame:
    """Trips with trip_date, trip_week and their nearest route of the given model."""
    scored = score_routes(transformed, centers)
    return scored.select(
        *TRIP_COLUMNS,
        trip_date(F.col("datetime")).alias("trip_date"),
        iso_week(F.col("datetime")).alias("trip_week"),
        "route",
    )


def group_routes_job(
    transformed: DataFrame,
    model_path: str,
    routed_path: str,
    params: KMeansParams | None = None,
) -> DataFrame:
    """Fit the route model per region, save it and write every trip with its route."""
    centers = save_route_model(fit_route_centers(transformed, params), model_path)
    return routed_layer(transformed.sparkSession, routed_path).replace(label_routes(transformed, centers))


def group_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every trip of the table with a fresh per-region fit."""
    work = scratch_path(spark, "routes")
    trips = Tables(spark, tables_dir).trips
    return group_routes_job(trips, f"{work}/model", f"{work}/routed")


def route_centroids_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    centers = fit_route_centers(Tables(spark, tables_dir).trips)
    return save_route_model(centers, f"{scratch_path(spark, 'routes')}/model")


def route_model_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = Tables(spark, tables_dir).trips
    return route_costs(trips, fit_route_centers(trips))


def route_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each saved center to the nearest center of a fresh fit."""
    t = Tables(spark, tables_dir)
    fresh = fit_route_centers(t.trips)
    # Each saved center is scored as a point against the fresh model.
    as_points = t.route_centroids.dropDuplicates(["region", "cluster"]).select(
        "region",
        F.col("cluster").alias("saved_cluster"),
        *[F.col("center")[i].alias(name) for i, name in enumerate(POINT_COLUMNS)],
    )
    scored = score_routes(as_points, fresh)
    return scored.where(F.col("distance").isNotNull()).select(
        "region", F.col("saved_cluster").alias("cluster"), F.col("distance").alias("drift")
    )


def route_count_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models with two to eight routes a region, to choose how many each region needs."""
    return compare_route_counts(Tables(spark, tables_dir).trips, list(range(2, 9)))


def route_assignment_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's trips whose route number a fresh fit would change."""
    t = Tables(spark, tables_dir)
    fresh = fit_route_centers(t.trips)
    # Labels of the saved model are stored first: both comparisons in one step are too much code for the JVM to compile.
    folder = scratch_path(spark, "labelled")
    saved = score_routes(t.trips.select("region", *POINT_COLUMNS), t.route_centroids).withColumnRenamed("cluster", "saved_cluster")
    labelled = materialize(saved.drop("route", "distance"), folder)
    changed = F.count_if(F.col("cluster") != F.col("saved_cluster")).alias("changed")
    counts = score_routes(labelled.where("saved_cluster is not null"), fresh).groupBy("region").agg(F.count("cluster").alias("trips"), changed).where("trips > 0")
    counts = materialize(counts, scratch_path(spark, "changed-routes"))
    remove_path(spark, folder)
    centers = fresh.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("cluster", "center")))["center"].alias("centers"))
    return counts.join(centers, "region").select(
        "region", "trips", "changed", (F.col("changed") / F.col("trips")).alias("share"), "centers"
    )


def append_routed_trips_job(trips: DataFrame, centers: DataFrame, routed_path: str) -> DataFrame:
    """Label the trips that the routed layer lacks and append them; stored rows stay as they are.

    What is new is decided by the ids in the layer, so a rerun adds only what a
    stopped run has not.
    """
    layer = routed_layer(trips.sparkSession, routed_path)
    layer.append(label_routes(trips.join(layer.read().select("id"), "id", "left_anti"), centers))
    return layer.read()


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return score_routes(t.trips, t.route_centroids).select("id", "region", "route", "distance")


def route_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = score_routes(t.trips, t.route_centroids).groupBy("region", "route").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return with_group_share(counts, "region")


def routes_by_time_of_day(spark: SparkSession, tables_dir: str, bucket_hours: int = 6) -> DataFrame:
    """Trips per region, saved route and block of ``bucket_hours`` hours of the day."""
    t = Tables(spark, tables_dir)
    routed = score_routes(t.trips, t.route_centroids)
    bucket = F.floor(hour_of_day(F.col("datetime")) / bucket_hours).cast("int")
    return routed.groupBy("region", "route", bucket.alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def group_routes_by_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of any shape and number, wherever a region's trips lie densely."""
    return dense_routes(Tables(spark, tables_dir).trips).select("id", "region", "route")

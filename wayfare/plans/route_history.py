"""A route model that follows the traffic from run to run, with every earlier state kept."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.calendar import ntz_micros
from wayfare.operators.asof import with_latest_before
from wayfare.operators.routes import score_routes
from wayfare.plans.layers import rows_of_run, run_instants
from wayfare.plans.tables import Tables
from wayfare.schemas import CENTROIDS, MOVING_CENTERS, POINT_COLUMNS
from wayfare.session import scratch_path
from wayfare.sources.versions import VersionedTable

#: What a trip still weighs one run later, and degrees beyond which a trip moves no center.
DECAY = 0.5
REACH = 1.0


def moved_centers(centers: DataFrame, trips: DataFrame) -> DataFrame:
    """Centers after one more run: weighted means of all trips assigned to them, older ones weighing less.

    A center's earlier trips are all in its position and ``weight``. One that
    never had a trip stays where it is.
    """
    near = score_routes(trips, centers.select(*CENTROIDS.fieldNames())).where(F.col("distance") <= REACH)
    sums = near.groupBy("region", "cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in POINT_COLUMNS])
    n, past = F.coalesce("n", F.lit(0)), F.col("weight") * DECAY
    means = [(F.col("center")[i] * past + F.col(f"sum_{c}")) / (past + n) for i, c in enumerate(POINT_COLUMNS)]
    return centers.drop("new_trips").join(sums, ["region", "cluster"], "left").select(
        "region",
        "cluster",
        F.when(n > 0, F.array(*means)).otherwise(F.col("center")).alias("center"),
        (past + n).alias("weight"),
        n.cast("long").alias("new_trips"),
    )


def update_model_job(raw: DataFrame, centroids: DataFrame, model_path: str) -> dict[datetime, DataFrame]:
    """Move the saved centers with the new trips of every run not yet used; returns the model after each run.

    New are trips that no earlier run holds. Each state is a version labelled
    by its run, so that a rerun after a stop uses no run twice.
    """
    model = VersionedTable(raw.sparkSession, model_path, MOVING_CENTERS)
    used, runs = model.labels(), run_instants(raw)
    centers = centroids.dropDuplicates(["region", "cluster"]).withColumn("weight", F.lit(0.0))
    known = raw.select("id").where("false")
    for run in runs:
        if run.isoformat() in used:
            centers = model.read(used[run.isoformat()])
        else:
            trips = rows_of_run(raw, run).dropDuplicates(["id"]).join(known, "id", "left_anti")
            centers = model.replace(moved_centers(centers, trips), run.isoformat())
        known = raw.where(F.col("ingestion_timestamp") <= F.lit(run)).select("id")
    used = model.labels()
    return {run: model.read(used[run.isoformat()]) for run in runs}


def route_at_trip_time(trips: DataFrame, centroids: DataFrame, models: dict[datetime, DataFrame]) -> DataFrame:
    """Label each trip with the newest model from before it took place; ``model_run`` is NULL for the first one.

    Trip times are read as UTC. Model and region together are the key of the
    centers, so a trip only meets those of its own model.
    """
    micros = {round(run.timestamp() * 1_000_000): model for run, model in models.items()}
    states = [centroids.select(F.lit("").alias("_model"), *CENTROIDS.fieldNames())]
    states += [model.select(F.lit(str(m)).alias("_model"), *CENTROIDS.fieldNames()) for m, model in micros.items()]
    key = F.concat("_model", F.lit(":"), "region")
    centers = reduce(DataFrame.unionByName, states).withColumn("region", key).drop("_model")
    timed = with_latest_before(trips.where("datetime is not null"), ntz_micros(F.col("datetime")), list(micros), "_run")
    timed = timed.withColumn("_region", F.col("region")).withColumn("_model", F.coalesce(F.col("_run").cast("string"), F.lit("")))
    labelled = score_routes(timed.withColumn("region", key), centers).select(
        "id", F.col("_region").alias("region"), F.when(F.col("route").isNotNull(), F.timestamp_micros("_run")).alias("model_run"), "route"
    )
    untimed = trips.where("datetime is null").select("id", "region", F.lit(None).cast("timestamp").alias("model_run"), F.lit(None).cast("string").alias("route"))
    return labelled.unionByName(untimed)


def update_route_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route model after each ingestion run."""
    t = Tables(spark, tables_dir)
    models = update_model_job(t.trip_snapshots, t.route_centroids, scratch_path(spark, "moving-model"))
    states = [m.select(F.lit(run).cast("timestamp").alias("run"), "region", "cluster", "center", "new_trips") for run, m in models.items()]
    return reduce(DataFrame.unionByName, states)


def routes_at_trip_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the route that the model in force at its time gives it."""
    t = Tables(spark, tables_dir)
    models = update_model_job(t.trip_snapshots, t.route_centroids, scratch_path(spark, "moving-model"))
    return route_at_trip_time(t.trips, t.route_centroids, models)

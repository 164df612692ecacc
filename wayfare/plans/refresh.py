"""The whole batch flow, from the source tables to the report table.

ingest (append the snapshot) -> transform (newest version per trip, rebuilt)
-> group routes (fit, save, write routed trips) -> weekly report (replaced).

Every step either replaces its output or appends under the run's instant,
which a rerun replaces, so a run stopped midway can simply be started again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wayfare.operators.feeds import feed_fields
from wayfare.operators.routes import KMeansParams, fit_route_centers
from wayfare.plans.feeds import load_boxes_once_job, load_trips_once_job
from wayfare.plans.layers import ingest_snapshot_job, read_raw, transform, transformed_layer
from wayfare.plans.reports import build_weekly_report, routed_trips, write_report
from wayfare.plans.routing import label_routes, routed_layer, save_route_model
from wayfare.schemas import BOXES, TRIPS
from wayfare.session import materialize, remove_path, scratch_path
from wayfare.sources.versions import VersionedTable


def refresh(
    trips: DataFrame,
    boxes: DataFrame,
    raw_path: str,
    lake_path: str,
    run_at: datetime,
    params: KMeansParams | None = None,
) -> DataFrame:
    """Run every step for ``run_at`` and return the report as stored.

    The transformed and the routed layer have a small file for each of very many
    folders. Each is written from a compact copy, which the next steps read instead.
    """
    spark = trips.sparkSession
    ingest_snapshot_job(trips, raw_path, run_at)
    work = scratch_path(spark, "refresh-steps")
    transformed = materialize(transform(read_raw(spark, raw_path)), f"{work}/transformed")
    transformed_layer(spark, f"{lake_path}/transformed").overwrite(transformed)
    centers = save_route_model(fit_route_centers(transformed, params), f"{lake_path}/route_model")
    routed = materialize(label_routes(transformed, centers), f"{work}/routed")
    routed_layer(spark, f"{lake_path}/trips_with_routes").overwrite(routed)
    report = write_report(build_weekly_report(routed, boxes), f"{lake_path}/report_weekly_average")
    remove_path(spark, work)
    return report


def refresh_from_feed(
    trip_lines: DataFrame, box_feed: DataFrame, trips_path: str, boxes_path: str, centroids: DataFrame, report_path: str
) -> DataFrame:
    """Load new trips and boxes from their feeds and replace the report, in one run.

    What the tables already hold is skipped, so a rerun adds nothing twice.
    Routes come from the saved model.
    """
    spark = trip_lines.sparkSession
    load_trips_once_job(feed_fields(trip_lines), trips_path)
    load_boxes_once_job(box_feed, boxes_path)
    routed = routed_trips(VersionedTable(spark, trips_path, TRIPS).read(), centroids)
    return write_report(build_weekly_report(routed, VersionedTable(spark, boxes_path, BOXES).read()), report_path)

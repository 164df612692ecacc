"""The weekly report of every ingestion run, kept up to date by what changed between runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.spatial import points_in_boxes
from wayfare.plans.layers import rows_of_run, run_instants
from wayfare.plans.reports import report_of_counts, report_table, routed_trips
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIP_COLUMNS, WEEKLY_COUNTS
from wayfare.session import scratch_path
from wayfare.sources.versions import VersionedTable

GROUP = [f for f in WEEKLY_COUNTS.fieldNames() if f != "trips"]


def changed_trips(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Trips that only one of two snapshots holds, with ``change``: 1 for new versions and -1 for those they replace.

    Rows repeated within a snapshot count once.
    """
    rows = after.select(*TRIP_COLUMNS, F.lit(1).alias("new"), F.lit(0).alias("old"))
    if before is not None:
        rows = rows.unionByName(before.select(*TRIP_COLUMNS, F.lit(0).alias("new"), F.lit(1).alias("old")))
    return rows.groupBy(*TRIP_COLUMNS).agg((F.max("new") - F.max("old")).alias("change")).where("change <> 0")


def counts_of_changes(changes: DataFrame, centroids: DataFrame, boxes: DataFrame) -> DataFrame:
    """How many trips each group and week gains or loses."""
    routed = routed_trips(changes, centroids)
    held = points_in_boxes(routed.select("origin_x", "origin_y", "trip_week", "change"), boxes, "origin_x", "origin_y")
    both = routed.select("region", "route", "trip_week", "change").unionByName(
        held.select("bounding_box_id", "trip_week", "change"), allowMissingColumns=True
    )
    return both.groupBy(*GROUP).agg(F.sum("change").alias("trips"))


def report_by_run_job(raw: DataFrame, centroids: DataFrame, boxes: DataFrame, counts_path: str, report_path: str) -> DataFrame:
    """Publish the report of every run that has none yet; returns all of them with their ``run``.

    Each run's counts are those of the run before plus what its new, corrected
    and deleted trips change, so only such trips are labelled and placed.
    Counts and reports are versions labelled by their run: a stop leaves the
    last published report readable, and a rerun goes on from there.
    """
    spark = raw.sparkSession
    counts, reports = VersionedTable(spark, counts_path, WEEKLY_COUNTS), report_table(spark, report_path)
    runs, counted, published = run_instants(raw), counts.labels(), reports.labels()
    before = None
    for run in runs:
        label = run.isoformat()
        if label not in published:
            if label not in counted:
                earlier = before and rows_of_run(raw, before)
                changes = counts_of_changes(changed_trips(earlier, rows_of_run(raw, run)), centroids, boxes)
                if before:
                    changes = changes.unionByName(counts.read(counted[before.isoformat()]))
                counts.replace(changes.groupBy(*GROUP).agg(F.sum("trips").alias("trips")).where("trips <> 0"), label)
                counted = counts.labels()
            known_week = F.when(F.col("trip_week").isNull(), 0).otherwise(F.col("trips"))
            reports.replace(report_of_counts(counts.read(counted[label]).withColumn("trip_count", known_week)), label)
        before = run
    published = reports.labels()
    stamped = [reports.read(published[r.isoformat()]).select(F.lit(r).cast("timestamp").alias("run"), "*") for r in runs]
    return reduce(DataFrame.unionByName, stamped) if stamped else reports.read().select(F.lit(None).cast("timestamp").alias("run"), "*")


def weekly_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report as it stood after each ingestion run."""
    t, work = Tables(spark, tables_dir), scratch_path(spark, "report-by-run")
    return report_by_run_job(t.trip_snapshots, t.route_centroids, t.bounding_boxes, f"{work}/counts", f"{work}/report")

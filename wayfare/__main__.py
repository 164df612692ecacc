"""Command line: run the batch jobs on a tables folder and a lake folder.

    python -m wayfare refresh --tables /data/tables --lake /data/lake [--run-at 2024-04-29T02:00:00Z]
    python -m wayfare report  --tables /data/tables --out /data/lake/report_weekly_average
    python -m wayfare load-trips --feed /drops/trips --trips /data/tables/trips.parquet

``refresh`` ingests the trips table as a snapshot into ``<lake>/raw`` and
rebuilds the transformed layer, the route model, the routed trips and the
report under ``<lake>``. With ``--source-jdbc URL`` the trips come from the
``trips`` table of a SQL database, and ``--report-jdbc URL`` also replaces the
table ``report_weekly_average`` of one; ``--jdbc-options FILE`` names a JSON file
with user, password, driver and the like. The session comes from
``spark-submit`` settings; ``spark.checkpoint.dir`` must name a folder every
executor can reach.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from wayfare.plans import feeds, reports
from wayfare.plans.refresh import refresh
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIPS
from wayfare.sources.files import conform, read_box_feed, read_jdbc_table, read_trip_feed


def _instant(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wayfare")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="ingest, transform, fit routes and rebuild the report")
    p.add_argument("--tables", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--run-at", help="run instant (ISO 8601); a rerun with the same instant is safe")
    p.add_argument("--source-jdbc", metavar="URL", help="read trips from this SQL database instead of the tables folder")
    p.add_argument("--report-jdbc", metavar="URL", help="also replace the report table of this SQL database")
    p.add_argument("--jdbc-options", metavar="FILE", help="JSON file with connection options for both")
    p = sub.add_parser("report", help="write the weekly report from the saved route model")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("load-trips", help="append a folder of CSV trip drops to a trips table")
    p.add_argument("--feed", required=True)
    p.add_argument("--trips", required=True)
    p.add_argument("--once", action="store_true", help="skip repeated lines and trips already stored")
    p = sub.add_parser("load-boxes", help="append a folder of CSV box drops to a bounding-box table")
    p.add_argument("--feed", required=True)
    p.add_argument("--boxes", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wayfare-{args.command}").getOrCreate()
    if args.command == "refresh":
        t = Tables(spark, args.tables)
        options = {}
        if args.jdbc_options:
            with open(args.jdbc_options, encoding="utf-8") as file:
                options = json.load(file)
        trips = t.trips
        if args.source_jdbc:
            trips = conform(read_jdbc_table(spark, args.source_jdbc, "trips", options, partition_column="id"), TRIPS)
        out = refresh(trips, t.bounding_boxes, f"{args.lake}/raw", args.lake, _instant(args.run_at))
        if args.report_jdbc:
            reports.publish_report_jdbc(out, args.report_jdbc, "report_weekly_average", options)
        print(f"report rows: {out.count()}")
    elif args.command == "report":
        out = reports.weekly_report(spark, args.tables, args.out)
        print(f"report rows: {out.count()}")
    elif args.command == "load-boxes":
        print(f"boxes added: {feeds.load_boxes_job(read_box_feed(spark, args.feed), args.boxes).count()}")
    else:
        feed = read_trip_feed(spark, args.feed)
        job = feeds.load_trips_once_job if args.once else feeds.load_trips_job
        print(f"trips added: {job(feed, args.trips).count()}")


if __name__ == "__main__":
    main()

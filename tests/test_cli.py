"""The command line runs the whole refresh, and a rerun with the same instant changes nothing."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfare import __main__ as cli
from wayfare.__main__ import main
from wayfare.plans.layers import read_raw
from wayfare.plans.reports import report_table
from wayfare.plans.routing import routed_layer
from wayfare.plans.tables import Tables


def weekly_averages(weeks_of_trips):
    """Trips with a known week by the number of different weeks, an unknown one included, for each key."""
    weeks = defaultdict(list)
    for key, week in weeks_of_trips:
        weeks[key].append(week)
    return {key: sum(w is not None for w in found) / len(set(found)) for key, found in weeks.items()}


def check_report(spark, lake, boxes, report):
    """Compare the report and the routed trips with plain loops over the raw layer."""
    newest = {}
    for r in sorted(read_raw(spark, f"{lake}/raw").collect(), key=lambda r: r.ingestion_timestamp):
        newest[r.id] = r
    trips = [(r, r.datetime and r.datetime.isocalendar().week) for r in newest.values()]
    regions = {r.region: r.weekly_average for r in report if r.report == "region_weekly_average"}
    assert regions == pytest.approx(weekly_averages((r.region, week) for r, week in trips))
    held = [
        (b.id, week)
        for r, week in trips
        for b in boxes
        if None not in (*b, r.origin_x, r.origin_y) and b.x_min <= r.origin_x <= b.x_max and b.y_min <= r.origin_y <= b.y_max
    ]
    found = {r.bounding_box_id: r.weekly_average for r in report if r.report == "bounding_box_weekly_average"}
    assert held and found == pytest.approx(weekly_averages(held))
    routed = routed_layer(spark, f"{lake}/trips_with_routes").read().collect()
    assert Counter((r.region, r.trip_week) for r in routed) == Counter((r.region, week) for r, week in trips)
    routes = {(r.region, r.route): r.weekly_average for r in report if r.report == "region_route_weekly_average"}
    assert routes == pytest.approx(weekly_averages(((r.region, r.route), r.trip_week) for r in routed))


def test_refresh_twice_same_instant(spark, tables_tiny, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    Tables(spark, tables_tiny).trip_snapshots.write.partitionBy("ingestion_date").parquet(f"{lake}/raw")
    args = ["refresh", "--tables", tables_tiny, "--lake", lake, "--run-at", "2024-04-29T02:00:00Z"]
    main(args)
    first = report_table(spark, f"{lake}/report_weekly_average").read().collect()
    check_report(spark, lake, Tables(spark, tables_tiny).bounding_boxes.collect(), first)
    main(args)
    second = report_table(spark, f"{lake}/report_weekly_average").read().collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    raw = read_raw(spark, f"{lake}/raw")
    run_rows = raw.where(F.col("ingestion_date") == "2024-04-29").count()
    assert run_rows == Tables(spark, tables_tiny).trips.count()
    assert "report rows" in capsys.readouterr().out


def test_load_boxes_from_csv(spark, tables_tiny, tmp_path, capsys):
    t = Tables(spark, tables_tiny)
    t.bounding_boxes.write.parquet(f"{tmp_path}/boxes")
    t.box_feed.write.option("header", True).csv(f"{tmp_path}/feed")
    main(["load-boxes", "--feed", f"{tmp_path}/feed", "--boxes", f"{tmp_path}/boxes"])
    assert f"boxes added: {t.box_feed.count()}" in capsys.readouterr().out
    stored = spark.read.parquet(f"{tmp_path}/boxes")
    assert stored.count() == stored.select("id").distinct().count() == t.bounding_boxes.count() + t.box_feed.count()


def test_refresh_reads_and_writes_sql_tables(spark, tables_tiny, tmp_path, monkeypatch):
    """The database calls and the refresh itself are replaced, so that this needs no database."""
    trips, calls = Tables(spark, tables_tiny).trips, {}

    def read(spark, url, table, options, partition_column):
        calls["read"] = (url, table, options, partition_column)
        return trips.withColumn("id", F.col("id").cast("decimal(20,0)"))

    def refresh(source, boxes, raw, lake, run_at):
        calls["types"] = source.dtypes
        return boxes

    monkeypatch.setattr(cli, "read_jdbc_table", read)
    monkeypatch.setattr(cli, "refresh", refresh)
    monkeypatch.setattr(cli.reports, "publish_report_jdbc", lambda report, *to: calls.update(publish=to))
    options = {"user": "made-up"}
    (tmp_path / "db.json").write_text(json.dumps(options))
    main(
        ["refresh", "--tables", tables_tiny, "--lake", str(tmp_path), "--source-jdbc", "jdbc:a", "--report-jdbc", "jdbc:b"]
        + ["--jdbc-options", str(tmp_path / "db.json")]
    )
    assert calls["read"] == ("jdbc:a", "trips", options, "id")
    assert calls["types"] == trips.dtypes
    assert calls["publish"] == ("jdbc:b", "report_weekly_average", options)

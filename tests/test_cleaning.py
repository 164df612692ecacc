"""Medians, purging the source table, appending routed trips, typing feed lines and the two report refreshes."""

import csv
import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F
from wayfare.operators.feeds import feed_fields, typed_trips
from wayfare.operators.medians import exact_medians
from wayfare.plans import cleaning, feeds, refresh, reports, routing
from wayfare.plans.layers import dedup_latest, stamp
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIP_COLUMNS, TRIPS
from wayfare.sources import versions


def rows(table, *columns):
    return sorted(map(tuple, table.select(*columns or table.columns).collect()), key=str)


def test_medians_equal_the_plain_ones(spark):
    rng = random.Random(3)
    groups = {name: [rng.choice([0.0, rng.uniform(-9, 9)]) for _ in range(size)] for name, size in [("a", 1), ("b", 2), ("c", 501), ("d", 1000)]}
    table = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)], "g string, v double")
    assert dict(exact_medians(table.repartition(5), ["g"], "v").collect()) == {g: statistics.median(v) for g, v in groups.items()}


def test_purge_keeps_new_and_changed_trips(spark, tables_odd, tmp_path):
    t, path = Tables(spark, tables_odd), f"{tmp_path}/trips"
    t.trips.write.parquet(path)
    newest = {r[0]: r for r in rows(dedup_latest(t.trip_snapshots), *TRIP_COLUMNS)}
    expected = [r for r in rows(t.trips) if newest.get(r[0]) != r]
    assert 0 < len(expected) < t.trips.count()
    for _ in range(2):
        assert rows(cleaning.purge_source_trips_job(path, t.trip_snapshots)) == expected


def test_a_stopped_purge_loses_no_trip(spark, tmp_path, monkeypatch):
    """Trips that are loaded between a purge that stops and the next one stay."""
    path = f"{tmp_path}/trips"
    trips = spark.createDataFrame([(i, "A", 1.0, 2.0, 3.0, 4.0, None, "app") for i in (1, 2, 3)], TRIPS)
    raw = stamp(trips.where("id = 1"), dt.datetime(2024, 1, 1))
    trips.where("id < 3").write.parquet(path)

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "write_text", stopped)
    with pytest.raises(KeyboardInterrupt):
        cleaning.purge_source_trips_job(path, raw)
    monkeypatch.undo()
    table = versions.VersionedTable(spark, path, TRIPS)
    assert [r.id for r in table.read().orderBy("id").collect()] == [1, 2]
    table.append(trips.where("id = 3"))
    for _ in range(2):
        assert [r.id for r in cleaning.purge_source_trips_job(path, raw).orderBy("id").collect()] == [2, 3]


def test_appending_routed_trips_leaves_stored_ones_alone(spark, tables_odd, tmp_path):
    t, path = Tables(spark, tables_odd), f"{tmp_path}/routed"
    some = t.trips.orderBy("id").limit(40).withColumn("datasource", F.lit("stored"))
    stored = rows(routing.routed_layer(spark, path).replace(routing.label_routes(some, t.route_centroids)))
    rest = t.trips.join(some.select("id"), "id", "left_anti").select(*TRIP_COLUMNS)
    trips = some.withColumn("datasource", F.lit("changed")).unionByName(rest.limit(60))
    expected = sorted(stored + rows(routing.label_routes(trips.where("datasource is null or datasource <> 'changed'"), t.route_centroids)), key=str)
    for _ in range(2):
        assert rows(routing.append_routed_trips_job(trips, t.route_centroids, path)) == expected


def test_feed_lines_are_read_like_csv(spark, tables_odd):
    # Made-up lines with quotes, commas, missing fields and blanks, besides those of the table.
    made_up = ['"a ""b"", c",POINT (1 2),,"",x', "a,b", ",,,,", "", "  ", " a , b ,,,", "region,origin_coord,destination_coord,datetime,datasource"]
    lines = [tuple(r) for r in Tables(spark, tables_odd).trip_feed_lines.collect()]
    lines += [(-k, line) for k, line in enumerate(made_up, 1)]
    header = made_up[-1].split(",")
    expected = []
    for number, line in lines:
        fields = next(csv.reader([line]), [])
        if line.strip() and fields != header:
            expected.append((number, *[f or None for f in (fields + [""] * 5)[:5]]))
    found = feed_fields(spark.createDataFrame(lines, "line_number long, line string"))
    assert rows(found) == sorted(expected, key=str)
    assert rows(feeds.trip_feed_typed(spark, tables_odd)) == rows(typed_trips(found.where("line_number >= 0"), "line_number"))


def test_refresh_from_feed_adds_everything_once(spark, tables_odd, tmp_path):
    t = Tables(spark, tables_odd)
    trips, boxes = f"{tmp_path}/trips.parquet", f"{tmp_path}/bounding_boxes.parquet"
    t.trips.write.parquet(trips)
    t.bounding_boxes.write.parquet(boxes)
    t.route_centroids.write.parquet(f"{tmp_path}/route_centroids.parquet")
    first = rows(refresh.refresh_from_feed(t.trip_feed_lines, t.box_feed, trips, boxes, t.route_centroids, f"{tmp_path}/report"))
    values, bounds = TRIP_COLUMNS[1:], ["x_min", "y_min", "x_max", "y_max"]
    known = set(rows(t.trips, *values))
    new = set(rows(feeds.trip_feed_typed(spark, tables_odd), *values)) - known
    stored = spark.read.parquet(trips)
    assert set(rows(stored, *values)) == known | new and stored.count() == t.trips.count() + len(new)
    assert stored.select("id").distinct().count() == stored.count()
    top = t.bounding_boxes.agg(F.max("id")).first()[0]
    added = spark.read.parquet(boxes).where(F.col("id") > top).orderBy("id").collect()
    assert [b.id for b in added] == list(range(top + 1, top + 1 + len(added))) and added
    order = [tuple((b[c] is not None, b[c]) for c in bounds) for b in added]
    assert [[x[0] for x in o] for o in order] == [[x[0] for x in o] for o in sorted(order, key=lambda o: [(p, v or 0) for p, v in o])]
    assert first == rows(reports.weekly_report(spark, str(tmp_path)))
    again = refresh.refresh_from_feed(t.trip_feed_lines, t.box_feed, trips, boxes, t.route_centroids, f"{tmp_path}/report")
    assert rows(again) == first

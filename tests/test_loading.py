"""Loading the text feeds: typing, ids, reruns and the CSV reader."""

import uuid

import pytest
from pyspark.sql import functions as F

from wayfare.operators.feeds import typed_boxes, typed_trips
from wayfare.plans import feeds
from wayfare.plans.tables import Tables
from wayfare.sources.files import read_trip_feed


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _copy(df, path):
    df.write.parquet(path)
    return path


def test_load_trips_ids_and_rows(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    path = _copy(t.trips, f"{work}/trips")
    top = t.trips.agg(F.max("id")).first()[0]
    new = feeds.load_trips_job(t.trip_feed, path)
    ids = sorted(r.id for r in new.select("id").collect())
    assert ids == list(range(top + 1, top + 1 + t.trip_feed.count()))
    assert new.drop("id").exceptAll(typed_trips(t.trip_feed)).count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == t.trips.count() + len(ids)


def test_load_trips_once_rerun_adds_nothing(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    path = _copy(t.trips, f"{work}/trips")
    first = feeds.load_trips_once_job(t.trip_feed, path)
    assert first.count() == typed_trips(t.trip_feed).distinct().count()
    assert first.select("id").distinct().count() == first.count()
    assert feeds.load_trips_once_job(t.trip_feed, path).count() == 0


def test_load_boxes(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    path = _copy(t.bounding_boxes, f"{work}/boxes")
    top = t.bounding_boxes.agg(F.max("id")).first()[0]
    new = feeds.load_boxes_job(t.box_feed, path)
    assert sorted(r.id for r in new.collect()) == list(range(top + 1, top + 1 + t.box_feed.count()))
    assert new.drop("id").exceptAll(typed_boxes(t.box_feed)).count() == 0


def test_csv_feed_reads_text_as_written(spark, work):
    # Made-up feed lines: an empty region, a missing region, a quoted comma, padding.
    rows = [("", "POINT (1 2)", "POINT (3 4)", "2024-01-01 00:00:00", "app"),
            (None, "POINT (1 2)", None, " 2024-01-01", "app, fleet ")]
    df = spark.createDataFrame(rows, "region string, origin_coord string, destination_coord string, datetime string, datasource string")
    df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{work}/feed")
    back = read_trip_feed(spark, f"{work}/feed").collect()
    # CSV has no NULL: an empty field, quoted or not, reads back as NULL.
    expected = [(None, "POINT (1 2)", "POINT (3 4)", "2024-01-01 00:00:00", "app"),
                (None, "POINT (1 2)", None, " 2024-01-01", "app, fleet ")]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)

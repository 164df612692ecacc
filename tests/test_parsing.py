"""Typing of feed text: points, times and box bounds."""

import datetime as dt

from pyspark.sql import functions as F

from wayfare.functions.parsing import box_bound, feed_time, point_xy


def _points(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    x, y = point_xy(F.col("s"))
    return [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]


def test_points_that_parse(spark):
    got = _points(spark, ["POINT (1.5 -2)", "x POINT (1e1 2) y", "POINT ( 3.25  4)", "POINT (7 8))"])
    assert got == [(1.5, -2.0), (10.0, 2.0), (3.25, 4.0), (None, None)]


def test_points_that_do_not_parse(spark):
    texts = [
        "POINT(1 2)",
        "point (1 2)",
        "POINT (a 2)",
        "POINT (1 2 3)",
        "POINT (NaN 2)",
        "POINT (Infinity 2)",
        "POINT (1,5 2)",
        "POINT (1e999 2)",
        "POINT (1.5d 2)",
        "",
        None,
        "LINESTRING (1 2, 3 4)",
    ]
    assert _points(spark, texts) == [(None, None)] * len(texts)


def test_feed_times(spark):
    texts = [
        "2024-04-23 03:32:48",
        " 2024-04-23T03:32:48 ",
        "2024-04-23 11:10:39.000000",
        "2024-04-23",
        "2024-02-30 10:00:00",
        "23/04/2024 10:00:00",
        "2024-04-23 25:00:00",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(feed_time(F.col("s")).alias("t")).collect()]
    assert got == [
        dt.datetime(2024, 4, 23, 3, 32, 48),
        dt.datetime(2024, 4, 23, 3, 32, 48),
        dt.datetime(2024, 4, 23, 11, 10, 39),
        dt.datetime(2024, 4, 23),
        None,
        None,
        None,
        None,
        None,
    ]


def test_box_bounds(spark):
    texts = [" 8.5 ", "-1", "1e2", "n/a", "NaN", "1e999", "49,1", "", None, "2.0"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(box_bound(F.col("s")).alias("v")).collect()]
    assert got == [8.5, -1.0, 100.0, None, None, None, None, None, None, 2.0]

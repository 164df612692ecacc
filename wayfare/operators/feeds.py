"""Typing and checking of the trip and box text feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.parsing import (
    box_bound,
    feed_time,
    feed_time_is_valid,
    point_is_valid,
    point_xy,
    region_is_valid,
)
from wayfare.schemas import BOX_FEED, TRIP_FEED

BOUNDS = ["x_min", "y_min", "x_max", "y_max"]


def typed_trips(feed: DataFrame, *keep: str) -> DataFrame:
    """One typed trip per feed line: points split into doubles, time parsed, text and ``keep`` kept."""
    ox, oy = point_xy(F.col("origin_coord"))
    dx, dy = point_xy(F.col("destination_coord"))
    return feed.select(
        *keep,
        "region",
        ox.alias("origin_x"),
        oy.alias("origin_y"),
        dx.alias("destination_x"),
        dy.alias("destination_y"),
        feed_time(F.col("datetime")).alias("datetime"),
        "datasource",
    )


def feed_fields(lines: DataFrame) -> DataFrame:
    """Split lines of CSV text into the trip feed's columns; ``line_number`` is kept.

    Empty fields, quoted or not, are NULL. Blank lines and header lines give no row.
    """
    names = TRIP_FEED.fieldNames()
    fields = F.from_csv("line", TRIP_FEED.simpleString()[len("struct<") : -1].replace(":", " "), {"escape": '"'})
    split = lines.where(F.col("line").rlike(r"(?U)\S")).select("line_number", fields.alias("f"))
    is_header = F.array(*[F.col("f")[c] for c in names]).eqNullSafe(F.array(*map(F.lit, names)))
    return split.where(~is_header).select("line_number", *[F.nullif(F.col("f")[c], F.lit("")).alias(c) for c in names])


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failed checks, in order; NULL when none failed."""
    names = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks])
    listed = F.array_join(F.filter(names, lambda n: n.isNotNull()), ",")
    return F.when(F.length(listed) > 0, listed)


def trip_line_checks() -> list[tuple[str, Column]]:
    return [
        ("region", region_is_valid(F.col("region"))),
        ("origin_coord", point_is_valid(F.col("origin_coord"))),
        ("destination_coord", point_is_valid(F.col("destination_coord"))),
        ("datetime", feed_time_is_valid(F.col("datetime"))),
    ]


def trip_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot become a complete trip, with the failed fields."""
    reasons = _reasons(trip_line_checks())
    return feed.select(*TRIP_FEED.fieldNames(), reasons.alias("reasons")).where(
        F.col("reasons").isNotNull()
    )


def trip_feed_parse_stats(feed: DataFrame) -> DataFrame:
    checks = dict(trip_line_checks())
    valid = checks["region"] & checks["origin_coord"] & checks["destination_coord"] & checks["datetime"]
    return feed.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(~checks["origin_coord"]).alias("bad_origin"),
        F.count_if(~checks["destination_coord"]).alias("bad_destination"),
        F.count_if(~checks["datetime"]).alias("bad_datetime"),
    )


def typed_boxes(feed: DataFrame) -> DataFrame:
    """Box bounds as finite doubles (NULL otherwise); region and cluster dropped."""
    return feed.select(*[box_bound(F.col(c)).alias(c) for c in BOUNDS])


def box_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Box lines with an invalid bound, or inverted when all four are valid."""
    parsed = {c: box_bound(F.col(c)) for c in BOUNDS}
    all_valid = parsed["x_min"].isNotNull() & parsed["y_min"].isNotNull() & parsed["x_max"].isNotNull() & parsed["y_max"].isNotNull()
    inverted = all_valid & ((parsed["x_min"] > parsed["x_max"]) | (parsed["y_min"] > parsed["y_max"]))
    checks = [(c, parsed[c].isNotNull()) for c in BOUNDS] + [("inverted", ~F.coalesce(inverted, F.lit(False)))]
    return feed.select(*BOX_FEED.fieldNames(), _reasons(checks).alias("reasons")).where(
        F.col("reasons").isNotNull()
    )


def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Lines occurring more than once (all fields equal as text, NULL equal to NULL)."""
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2
    )

"""Trips stored by the place where they start, so that a query for an area reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.tables import Tables
from wayfare.schemas import TRIPS
from wayfare.session import scratch_path

FILES = 64
AXES = ("origin_x", "origin_y")
#: Trips at the edges of an area that do not count when it is decided which way to cut it.
STRAYS = 0.05


def _of_area(values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("area") + 1)


def areas_of_equal_size(points: DataFrame, parts: int) -> DataFrame:
    """Add ``area``, a number below ``parts``: about equally many points each, and no overlap but for shared edges.

    All points are cut in two along the axis on which they spread most, then
    both halves, and so on. Every step finds the cuts of all areas in one pass.
    Points with the same coordinate as the cut are dealt to both sides by ``id``.
    """
    points = points.withColumn("area", F.lit(0))
    sizes = [parts]
    while max(sizes) > 1:
        chance = F.pmod(F.xxhash64("id", F.lit(len(sizes))), F.lit(1 << 20)) / float(1 << 20)
        shares = sorted({(n // 2) / n for n in sizes if n > 1})
        asked = F.array(*map(F.lit, [STRAYS, 1 - STRAYS, *shares]))
        rows = points.groupBy("area").agg(*[F.percentile_approx(a, asked).alias(a) for a in AXES]).collect()
        cuts = [(0, 0.0)] * len(sizes)
        for r in rows:
            axis = max((0, 1), key=lambda k: r[AXES[k]][1] - r[AXES[k]][0])
            n = sizes[r.area]
            cuts[r.area] = (axis, r[AXES[axis]][2 + shares.index((n // 2) / n)] if n > 1 else float("inf"))
        value = F.when(_of_area([c[0] for c in cuts]) == 0, F.col(AXES[0])).otherwise(F.col(AXES[1]))
        cut = _of_area([float(c[1]) for c in cuts])
        counts = {
            r.area: r
            for r in points.groupBy("area").agg(F.count(F.lit(1)).alias("n"), F.count_if(value < cut).alias("below"), F.count_if(value == cut).alias("on")).collect()
        }
        taken = []
        for area, n in enumerate(sizes):
            c = counts.get(area)
            taken.append(min(1.0, max(0.0, (c.n * (n // 2) / n - c.below) / c.on)) if c and c.on else 1.0)
        left = (value < cut) | ((value == cut) & (chance < _of_area(taken)))
        starts, halves = [], []
        for n in sizes:
            starts.append(len(halves))
            halves += [n] if n == 1 else [n // 2, n - n // 2]
        points = points.withColumn("area", (_of_area(starts) + F.when(left, 0).otherwise(1)).cast("int"))
        sizes = halves
    return points


def store_by_place(trips: DataFrame, path: str, files: int = FILES) -> DataFrame:
    """Write all trips to ``files`` files by place; returns ``id`` and the ``file`` of each.

    A file is written by one task, so choose as many as keep one in proportion.
    Trips without a complete origin are dealt evenly. The extent of each file
    is stored beside them for ``trips_in_area``.
    """
    spark = trips.sparkSession
    files = max(1, min(files, trips.count()))
    known = F.col(AXES[0]).isNotNull() & F.col(AXES[1]).isNotNull()
    placed = areas_of_equal_size(trips.where(known), files)
    others = trips.where(~known).withColumn("area", F.pmod(F.xxhash64("id"), F.lit(files)).cast("int"))
    placed.unionByName(others).repartition(files, "area").write.partitionBy("area").parquet(f"{path}/trips")
    stored = spark.read.schema(TRIPS.simpleString()[7:-1].replace(":", " ") + ", area int").parquet(f"{path}/trips")
    extent = [f(F.when(known, F.col(a))).alias(f"{a}_{name}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    stored.groupBy("area").agg(*extent).coalesce(1).write.parquet(f"{path}/extents")
    return stored.select("id", F.concat(F.lit("area="), "area", F.lit("/"), "_metadata.file_name").alias("file"))


def trips_in_area(spark: SparkSession, path: str, x_min: float, y_min: float, x_max: float, y_max: float) -> DataFrame:
    """Stored trips that start in a rectangle, edges included; files elsewhere are not opened."""
    touched = (F.col("origin_x_min") <= x_max) & (F.col("origin_x_max") >= x_min) & (F.col("origin_y_min") <= y_max) & (F.col("origin_y_max") >= y_min)
    areas = [r.area for r in spark.read.parquet(f"{path}/extents").where(touched).collect()]  # at most one per file
    if not areas:
        return spark.createDataFrame([], TRIPS)
    found = spark.read.schema(TRIPS).parquet(*[f"{path}/trips/area={area}" for area in areas])
    return found.where(F.col("origin_x").between(x_min, x_max) & F.col("origin_y").between(y_min, y_max))


def store_trips_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trips by place and tell which file holds each."""
    return store_by_place(Tables(spark, tables_dir).trips, scratch_path(spark, "trips-by-place"))

"""Finding misplaced points and giving names one spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.joins import broadcast_if_small
from wayfare.operators.medians import exact_medians
from wayfare.operators.spatial import points_in_boxes
from wayfare.session import materialize, scratch_path

MAX_BROADCAST_NAMES = 500_000


def region_middles(trips: DataFrame) -> DataFrame:
    """``region, mid_x, mid_y``: the medians of all origins and destinations of each region."""
    ends = [F.struct(F.col(f"{p}_x").alias("x"), F.col(f"{p}_y").alias("y")) for p in ("origin", "destination")]
    points = trips.where("region is not null").select("region", F.inline(F.array(*ends)))
    axes = F.inline(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in ("x", "y")]))
    medians = exact_medians(points.select("region", axes), ["region", "axis"], "v")
    middle = medians.groupBy("region").agg(*[F.max(F.when(F.col("axis") == a, F.col("median"))).alias(f"mid_{a}") for a in ("x", "y")])
    return materialize(middle, scratch_path(trips.sparkSession, "region-middles"))


def _near(x: str, y: str, limit: float) -> Column:
    return (F.abs(F.col(x) - F.col("mid_x")) <= limit) & (F.abs(F.col(y) - F.col("mid_y")) <= limit)


def misplaced_points(trips: DataFrame, limit: float = 1.0) -> DataFrame:
    """Trip origins and destinations more than ``limit`` degrees from their region's median point.

    ``swapped`` tells whether exchanging x and y would bring the point back.
    """
    ends = [F.struct(F.lit(p).alias("point"), F.col(f"{p}_x").alias("x"), F.col(f"{p}_y").alias("y")) for p in ("origin", "destination")]
    return (
        trips.where("region is not null")
        .select("id", "region", F.inline(F.array(*ends)))
        .where("x is not null and y is not null")
        .join(broadcast_if_small(region_middles(trips), MAX_BROADCAST_NAMES), "region")
        .where(~_near("x", "y", limit))
        .select("id", "region", "point", "x", "y", _near("y", "x", limit).alias("swapped"))
    )


def repair_points_and_regions(trips: DataFrame, limit: float = 1.0) -> DataFrame:
    """Put swapped points right, remove impossible ones and give trips without a region the one they start in.

    A point more than ``limit`` degrees from its region's median point is
    swapped back if that helps and NULL otherwise. A missing region becomes the
    nearest whose median point is within ``limit`` of the origin on both axes,
    the smallest name on ties. ``repairs`` lists what was done.
    """
    spark = trips.sparkSession
    middles = region_middles(trips)
    regions = materialize(middles.withColumn("id", F.monotonically_increasing_id()), scratch_path(spark, "regions"))
    reach = limit * 1.001  # the exact test follows
    areas = regions.select("id", *[(F.col(f"mid_{a}") + s * reach).alias(f"{a}_{end}") for a in ("x", "y") for end, s in (("min", -1), ("max", 1))])
    lost = trips.where("region is null").select(F.col("id").alias("_id"), "origin_x", "origin_y")
    found = points_in_boxes(lost, areas, "origin_x", "origin_y").join(regions.withColumnRenamed("id", "bounding_box_id"), "bounding_box_id")
    distance = F.hypot(F.col("origin_x") - F.col("mid_x"), F.col("origin_y") - F.col("mid_y"))
    filled = found.where(_near("origin_x", "origin_y", limit)).groupBy("_id").agg(F.min(F.struct(distance, "region"))["region"].alias("_filled"))

    rows = trips.join(broadcast_if_small(middles, MAX_BROADCAST_NAMES), "region", "left")
    repairs, columns = [], {}
    for p in ("origin", "destination"):
        x, y = f"{p}_x", f"{p}_y"
        complete = F.col(x).isNotNull() & F.col(y).isNotNull() & F.col("mid_x").isNotNull()
        wrong, swapped = complete & ~_near(x, y, limit), _near(y, x, limit)
        repairs.append(F.when(wrong, F.when(swapped, f"{p}_swapped").otherwise(f"{p}_removed")))
        columns |= {a: F.when(wrong, F.when(swapped, F.col(b))).otherwise(F.col(a)) for a, b in ((x, y), (y, x))}
    repairs.append(F.when(F.col("_filled").isNotNull(), "region_filled"))
    columns |= {"region": F.coalesce("region", "_filled"), "repairs": F.concat_ws(",", *repairs)}
    return rows.join(filled, F.col("id") == F.col("_id"), "left").withColumns(columns).select(*trips.columns, "repairs")


def without_outer_space(text: Column) -> Column:
    """The text without white space of any kind, no-break space included, at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def with_standard_spelling(table: DataFrame, column: str) -> DataFrame:
    """Replace texts that differ only in case and outer white space by the most frequent of them.

    White space at the ends never counts; on ties the smallest text wins. NULL stays NULL.
    """
    texts = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_text")).agg(F.count(F.lit(1)).alias("n"))
    texts = materialize(texts.withColumn("spelling", without_outer_space("_text")), scratch_path(table.sparkSession, "spellings"))
    name = F.lower("spelling").alias("name")
    standard = (
        texts.groupBy("spelling").agg(F.sum("n").alias("n"))
        .groupBy(name).agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("_standard"))
    )
    names = texts.select("_text", name).join(standard, "name").select("_text", "_standard")
    names = materialize(names, scratch_path(table.sparkSession, "spellings"))
    joined = table.join(broadcast_if_small(names, MAX_BROADCAST_NAMES), F.col(column) == F.col("_text"), "left")
    return joined.withColumn(column, F.col("_standard")).select(*table.columns)

"""The nearest box for points outside all boxes.

Points and boxes are sorted into square cells, from a few large ones to many
small ones. At each size, a cell of points keeps only those cells of boxes that
may hold the nearest box of one of its points. In the end each small cell of
points has a short list of boxes to compare, however far away they are.
"""

from __future__ import annotations

from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.joins import broadcast_if_small
from wayfare.operators.spatial import points_outside_boxes, regular_boxes
from wayfare.session import materialize, scratch_path

BOUNDS = ["x_min", "y_min", "x_max", "y_max"]

#: Each size of cells has 4 x 4 cells in one of the size before.
STEP = 4
MAX_STEPS = 20

#: Cells with their lists of boxes that are sent to every task, at some 500 bytes each.
MAX_BROADCAST_LISTS = 50_000


def _gap(low: Column, high: Column, box_low: Column, box_high: Column) -> Column:
    return F.greatest(box_low - low, high - box_high, F.lit(0.0))


def _close(pairs: DataFrame, farthest: list[Column]) -> DataFrame:
    """The pairs whose boxes may be nearest to a point of the cell (px, py).

    ``farthest`` are the distances by axis within which every point of the cell finds a box.
    """
    least = [_gap(F.col(f"p{a}_max"), F.col(f"p{a}_min"), F.col(f"{a}_min"), F.col(f"{a}_max")) for a in ("x", "y")]
    bound = F.min(farthest[0] * farthest[0] + farthest[1] * farthest[1]).over(Window.partitionBy("px", "py"))
    # Rounding must not rule out a box that ties.
    return pairs.withColumn("_bound", bound * (1 + 1e-9)).where(least[0] * least[0] + least[1] * least[1] <= F.col("_bound")).drop("_bound")


def _merged(cells: DataFrame, keys: tuple[str, str], prefix: str, steps: int) -> DataFrame:
    """Cells that are larger by so many steps, with the bounds of all that lies in them."""
    found = [F.shiftright(k, 2 * steps).alias(k) for k in keys]
    ends = [(F.min if c.endswith("min") else F.max)(f"{prefix}{c}").alias(f"{prefix}{c}") for c in BOUNDS]
    return cells.groupBy(*found).agg(*ends)


def boxes_to_compare(points: DataFrame, boxes: DataFrame, x: str, y: str) -> tuple[DataFrame, float]:
    """For each cell of points ``(px, py)`` the ``boxes`` that may be nearest to one of them, and the side of the cells.

    Both tables are stored ones with finite values, and neither is empty.
    """
    spark = points.sparkSession
    size = boxes.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.greatest(*[F.abs(c) for c in BOUNDS])).alias("top"),
        *[F.percentile_approx(f"{a}_min", [0.05, 0.95]).alias(a) for a in ("x", "y")],
    ).first()
    top = max(size["top"], points.agg(F.max(F.greatest(F.abs(x), F.abs(y)))).first()[0]) or 1.0
    spread = max(size["x"][1] - size["x"][0], size["y"][1] - size["y"][0])
    steps = min(MAX_STEPS, max(0, ceil(log(top / spread * 4 * sqrt(size["n"]), STEP)))) if spread > 0 else 0
    side = top / STEP**steps

    folder = scratch_path(spark, "nearest")
    ends = [f(c).alias(name) for f, c, name in ((F.min, x, "px_min"), (F.min, y, "py_min"), (F.max, x, "px_max"), (F.max, y, "py_max"))]
    places = points.groupBy(F.floor(F.col(x) / side).alias("px"), F.floor(F.col(y) / side).alias("py")).agg(*ends)
    places = materialize(places, f"{folder}/places")
    placed = boxes.select("*", F.floor(F.col("x_min") / side).alias("bx"), F.floor(F.col("y_min") / side).alias("by"))
    groups = materialize(_merged(placed, ("bx", "by"), "", 0), f"{folder}/groups")

    far = [F.greatest(F.col(f"p{a}_max") - F.col(f"{a}_min"), F.col(f"{a}_max") - F.col(f"p{a}_min")) for a in ("x", "y")]
    pairs = None
    for left in range(steps, -1, -1):
        mine, theirs = _merged(places, ("px", "py"), "p", left), _merged(groups, ("bx", "by"), "", left)
        if pairs is None:
            met = mine.crossJoin(theirs)  # a few cells each
        else:
            above = pairs.select(*[F.col(c).alias(f"_{c}") for c in ("px", "py", "bx", "by")])
            met = above.join(mine, (F.shiftright("px", 2) == F.col("_px")) & (F.shiftright("py", 2) == F.col("_py")))
            met = met.join(theirs, (F.shiftright("bx", 2) == F.col("_bx")) & (F.shiftright("by", 2) == F.col("_by")))
        pairs = materialize(_close(met, far).select("px", "py", "bx", "by"), f"{folder}/pairs-{left}")
    met = pairs.join(places, ["px", "py"]).join(placed, ["bx", "by"])
    farthest = [_gap(F.col(f"p{a}_min"), F.col(f"p{a}_max"), F.col(f"{a}_min"), F.col(f"{a}_max")) for a in ("x", "y")]
    lists = _close(met, farthest).groupBy("px", "py").agg(F.collect_list(F.struct("id", *BOUNDS)).alias("boxes"))
    return materialize(lists, f"{folder}/lists"), side


def nearest_boxes(points: DataFrame, boxes: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``bounding_box_id`` and ``distance`` of the nearest box to every point that lies in none.

    The distance is that to the closest point of the box; the lowest id wins
    ties. Points in a box or without a finite coordinate are left out, and
    without a usable box there are no rows.
    """
    spark = points.sparkSession
    usable = materialize(regular_boxes(boxes).groupBy(*BOUNDS).agg(F.min("id").alias("id")), scratch_path(spark, "boxes"))
    finite = F.abs(F.col(x)) + F.abs(F.col(y)) < float("inf")
    outside = materialize(points_outside_boxes(points.where(finite), usable, x, y), scratch_path(spark, "outside"))
    if usable.isEmpty() or outside.isEmpty():
        return outside.where("false").withColumn("bounding_box_id", F.lit(None).cast("long")).withColumn("distance", F.lit(None).cast("double"))

    lists, side = boxes_to_compare(outside, usable, x, y)

    def distance(box: Column) -> Column:
        gap = [_gap(F.col(c), F.col(c), box[f"{a}_min"], box[f"{a}_max"]) for a, c in (("x", x), ("y", y))]
        return F.sqrt(gap[0] * gap[0] + gap[1] * gap[1])

    near = F.array_min(F.transform("boxes", lambda box: F.struct(distance(box).alias("distance"), box["id"].alias("bounding_box_id"))))
    met = (F.floor(F.col(x) / side) == F.col("px")) & (F.floor(F.col(y) / side) == F.col("py"))
    found = outside.join(broadcast_if_small(lists, MAX_BROADCAST_LISTS), met).withColumn("_near", near)
    return found.select(*outside.columns, "_near.bounding_box_id", "_near.distance")

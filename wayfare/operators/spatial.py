"""Point-in-box joins and box geometry.

A point (x, y) is in a box when ``x_min <= x <= x_max`` and ``y_min <= y <= y_max``,
edges included; a NULL bound or coordinate never matches, so an inverted box
holds nothing. Boxes carry no region, so a trip can fall in any box.

A range join over trips x boxes would make Spark compare every pair (a nested
loop). Instead every box is indexed in a **multi-level grid**: level ``L`` has
square cells of side ``base * 2**L``, and a box sits at the smallest level
whose cell side is at least its width and height, where it overlaps at most
2 x 2 cells. A point looks itself up at every level that holds boxes (there are
few), so the join is an equi-join on ``(level, cell_x, cell_y)`` followed by
the exact predicate. A point lies in exactly one cell per level and a box is
indexed at one level, so no pair is produced twice.

The cell table has at most four rows per box (nine with rounding). It is
broadcast when the counted boxes bound it under ``MAX_BROADCAST_CELLS`` and
hash-joined otherwise; with a shuffle, adaptive execution splits a hot cell
holding many trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_BROADCAST_CELLS = 1_000_000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def regular_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes that can hold a point: four finite bounds, min <= max on both axes."""
    ok = F.lit(True)
    for c in ("x_min", "y_min", "x_max", "y_max"):
        ok = ok & _finite(F.col(c))
    return boxes.where(ok & (F.col("x_min") <= F.col("x_max")) & (F.col("y_min") <= F.col("y_max")))


def _odd_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with a NaN or infinite bound: rare, matched by the plain predicate."""
    odd = F.lit(False)
    for c in ("x_min", "y_min", "x_max", "y_max"):
        odd = odd | (F.col(c).isNotNull() & ~_finite(F.col(c)))
    return boxes.where(odd)


def _grid(boxes: DataFrame) -> tuple[float, list[int], int, int]:
    """Base cell side (median box extent), grid levels that hold boxes, number of
    regular boxes and number of boxes with a non-finite bound.

    The levels are those that ``_level`` gives the boxes, so that points look
    up every level a box can be on. There are few: each doubles the cell side.
    """
    extent = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    ok = F.lit(True)
    odd = F.lit(False)
    for c in ("x_min", "y_min", "x_max", "y_max"):
        ok = ok & _finite(F.col(c))
        odd = odd | (F.col(c).isNotNull() & ~_finite(F.col(c)))
    regular = ok & (F.col("x_min") <= F.col("x_max")) & (F.col("y_min") <= F.col("y_max"))
    row = boxes.agg(
        F.percentile_approx(F.when(regular, extent), 0.5).alias("base"),
        F.max(F.when(regular, extent)).alias("top"),
        F.count_if(regular).alias("regular"),
        F.count_if(odd).alias("odd"),
    ).first()
    if row is None or row["base"] is None:
        return 1.0, [], 0, int(row["odd"] or 0) if row else 0
    base = row["base"] if row["base"] > 0 else (row["top"] or 1.0)
    base = base if base > 0 else 1.0
    levels = sorted(r[0] for r in regular_boxes(boxes).select(_level(base)).distinct().collect())
    return float(base), levels, int(row["regular"]), int(row["odd"])


def _level(base: float) -> Column:
    """Smallest grid level whose cell side is at least the box's width and height."""
    extent = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(extent / base, F.lit(1.0))))).cast("int")


def _box_cells(boxes: DataFrame, base: float) -> DataFrame:
    level = _level(base)
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    with_level = regular_boxes(boxes).withColumn("level", level)
    return with_level.select(
        F.col("id").alias("bounding_box_id"),
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "level",
        F.explode(F.sequence(F.floor(F.col("x_min") / size), F.floor(F.col("x_max") / size))).alias("cx"),
        F.floor(F.col("y_min") / size).alias("cy0"),
        F.floor(F.col("y_max") / size).alias("cy1"),
    ).select("*", F.explode(F.sequence("cy0", "cy1")).alias("cy")).drop("cy0", "cy1")


def points_in_boxes(points: DataFrame, boxes: DataFrame, x: str, y: str) -> DataFrame:
    """Every (point row, box) with the point in the box; adds ``bounding_box_id``.

    ``points`` keeps all its columns; ``boxes`` has ``id, x_min, y_min, x_max, y_max``.
    """
    base, levels, n_regular, n_odd = _grid(boxes)
    located = points.where(_finite(F.col(x)) & _finite(F.col(y)))
    parts = []
    if levels:
        cells = _box_cells(boxes, base)
        # A box overlaps at most 2 x 2 cells at its level (3 x 3 with rounding),
        # so the counted boxes bound the cell table without counting it.
        if 9 * n_regular <= MAX_BROADCAST_CELLS:
            cells = F.broadcast(cells)
        lookup = located.select(
            "*",
            F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("_level"),
        )
        size = F.lit(base) * F.pow(F.lit(2.0), F.col("_level"))
        lookup = lookup.withColumn("_cx", F.floor(F.col(x) / size)).withColumn(
            "_cy", F.floor(F.col(y) / size)
        )
        joined = lookup.join(
            cells,
            (lookup["_level"] == cells["level"])
            & (lookup["_cx"] == cells["cx"])
            & (lookup["_cy"] == cells["cy"])
            & (cells["x_min"] <= lookup[x])
            & (lookup[x] <= cells["x_max"])
            & (cells["y_min"] <= lookup[y])
            & (lookup[y] <= cells["y_max"]),
        )
        parts.append(joined.select(*[lookup[c] for c in points.columns], cells["bounding_box_id"]))
    if n_odd:
        odd = _odd_boxes(boxes).withColumnRenamed("id", "bounding_box_id")
        odd = F.broadcast(odd) if n_odd <= MAX_BROADCAST_CELLS else odd
        near = points.join(
            odd,
            (odd["x_min"] <= points[x])
            & (points[x] <= odd["x_max"])
            & (odd["y_min"] <= points[y])
            & (points[y] <= odd["y_max"]),
        )
        parts.append(near.select(*[points[c] for c in points.columns], odd["bounding_box_id"]))
    if not parts:
        return points.where(F.lit(False)).withColumn("bounding_box_id", F.lit(None).cast("long"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def points_outside_boxes(points: DataFrame, boxes: DataFrame, x: str, y: str) -> DataFrame:
    """The points that lie in no box, those with a NULL coordinate included.

    One anti-join per grid level; with broadcast cells no point is shuffled.
    """
    base, levels, n_regular, n_odd = _grid(boxes)

    def inside(side: DataFrame) -> Column:
        return F.col(x).between(side["x_min"], side["x_max"]) & F.col(y).between(side["y_min"], side["y_max"])

    for level in levels:
        size = base * 2.0**level
        cells = _box_cells(boxes, base).where(F.col("level") == level)
        cells = F.broadcast(cells) if 9 * n_regular <= MAX_BROADCAST_CELLS else cells
        met = (F.floor(F.col(x) / size) == cells["cx"]) & (F.floor(F.col(y) / size) == cells["cy"])
        points = points.join(cells, met & inside(cells), "left_anti")
    if n_odd:
        odd = _odd_boxes(boxes)
        points = points.join(odd, inside(odd), "left_anti")
    return points


def box_trip_pairs(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    pairs = points_in_boxes(trips.select("id", "origin_x", "origin_y"), boxes, "origin_x", "origin_y")
    return pairs.select("id", "bounding_box_id")


def overlapping_boxes(boxes: DataFrame) -> DataFrame:
    """Pairs of regular boxes sharing at least one point, with their overlap area.

    Each box is indexed in the same grid; two boxes can only meet if they share
    a cell at the level of the larger one, so the self-join is an equi-join on
    the cells of the larger box against the cells covered by the smaller one.
    """
    regular = regular_boxes(boxes).select("id", "x_min", "y_min", "x_max", "y_max")
    base, levels, _, _ = _grid(boxes)
    if not levels:
        return regular.select(
            F.col("id").alias("box_a"), F.col("id").alias("box_b"), F.lit(0.0).alias("overlap_area")
        ).limit(0)
    cells = _box_cells(regular, base)
    # A box also overlaps at most 2 x 2 cells at every level above its own; two
    # boxes that meet share a cell at the level of the larger one.
    probe = regular.select(
        F.col("id").alias("other_id"),
        F.col("x_min").alias("ox_min"),
        F.col("y_min").alias("oy_min"),
        F.col("x_max").alias("ox_max"),
        F.col("y_max").alias("oy_max"),
        F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("plevel"),
        _level(base).alias("own_level"),
    ).where(F.col("plevel") >= F.col("own_level"))
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("plevel"))
    probe = probe.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("ox_min") / size), F.floor(F.col("ox_max") / size))).alias("pcx"),
        F.floor(F.col("oy_min") / size).alias("pcy0"),
        F.floor(F.col("oy_max") / size).alias("pcy1"),
    ).select("*", F.explode(F.sequence("pcy0", "pcy1")).alias("pcy"))
    met = cells.join(
        probe,
        (cells["level"] == probe["plevel"])
        & (cells["cx"] == probe["pcx"])
        & (cells["cy"] == probe["pcy"])
        & (cells["bounding_box_id"] != probe["other_id"])
        & (cells["x_min"] <= probe["ox_max"])
        & (probe["ox_min"] <= cells["x_max"])
        & (cells["y_min"] <= probe["oy_max"])
        & (probe["oy_min"] <= cells["y_max"]),
    )
    pairs = met.select(
        F.least("bounding_box_id", "other_id").alias("box_a"),
        F.greatest("bounding_box_id", "other_id").alias("box_b"),
        (
            (F.least("x_max", "ox_max") - F.greatest("x_min", "ox_min"))
            * (F.least("y_max", "oy_max") - F.greatest("y_min", "oy_min"))
        ).alias("overlap_area"),
    )
    return pairs.dropDuplicates(["box_a", "box_b"])


def box_problems(boxes: DataFrame) -> DataFrame:
    """The first problem of each box that cannot hold a trip (or only points on a line)."""
    bounds = [F.col(c) for c in ("x_min", "y_min", "x_max", "y_max")]
    null_bound = bounds[0].isNull() | bounds[1].isNull() | bounds[2].isNull() | bounds[3].isNull()
    problem = (
        F.when(null_bound, "null_bound")
        .when((F.col("x_min") > F.col("x_max")) | (F.col("y_min") > F.col("y_max")), "inverted")
        .when((F.col("x_min") == F.col("x_max")) | (F.col("y_min") == F.col("y_max")), "zero_area")
    )
    return boxes.select(F.col("id").alias("bounding_box_id"), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )

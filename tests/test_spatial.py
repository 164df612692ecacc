"""The grid box join returns exactly the pairs of a plain nested-loop comparison."""

import random

from wayfare.operators import spatial
from wayfare.operators.spatial import box_problems, overlapping_boxes, points_in_boxes

# Made-up boxes: shared corners, an empty one, an inverted one, a zero-height
# one, a NULL bound and one much larger than the rest.
BOXES = [
    (1, 0.0, 0.0, 1.0, 1.0),
    (2, 1.0, 1.0, 2.0, 2.0),
    (3, 5.0, 5.0, 6.0, 6.0),
    (4, 2.0, 2.0, 0.0, 0.0),
    (5, 0.5, 0.5, 1.5, 0.5),
    (6, None, 0.0, 1.0, 1.0),
    (7, -10.0, -10.0, 10.0, 10.0),
    (8, 0.25, 0.25, 0.3, 0.3),
]


def _inside(p, b):
    _, x0, y0, x1, y1 = b
    x, y = p
    if None in (x0, y0, x1, y1, x, y):
        return False
    return x0 <= x <= x1 and y0 <= y <= y1


def test_grid_join_matches_nested_loop(spark):
    rnd = random.Random(7)
    points = [(i, rnd.choice([0.0, 0.5, 1.0, 1.5, 2.0, 0.25, 0.3]) if i % 3 == 0 else rnd.uniform(-12, 12),
               rnd.choice([0.0, 0.5, 1.0, 2.0, 0.3]) if i % 4 == 0 else rnd.uniform(-12, 12)) for i in range(400)]
    points += [(1000, None, 1.0), (1001, 0.5, None)]
    trips = spark.createDataFrame(points, "id long, origin_x double, origin_y double")
    boxes = spark.createDataFrame(BOXES, "id long, x_min double, y_min double, x_max double, y_max double")
    got = sorted((r.id, r.bounding_box_id) for r in points_in_boxes(trips, boxes, "origin_x", "origin_y").collect())
    want = sorted((p[0], b[0]) for p in points for b in BOXES if _inside(p[1:], b))
    assert got == want


def test_overlapping_boxes(spark):
    boxes = spark.createDataFrame(BOXES, "id long, x_min double, y_min double, x_max double, y_max double")
    got = {(r.box_a, r.box_b): r.overlap_area for r in overlapping_boxes(boxes).collect()}
    ok = [b for b in BOXES if None not in b and b[1] <= b[3] and b[2] <= b[4]]
    want = {}
    for a in ok:
        for b in ok:
            if a[0] < b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]:
                want[(a[0], b[0])] = (min(a[3], b[3]) - max(a[1], b[1])) * (min(a[4], b[4]) - max(a[2], b[2]))
    assert got == want


def test_box_problems(spark):
    boxes = spark.createDataFrame(BOXES, "id long, x_min double, y_min double, x_max double, y_max double")
    got = {r.bounding_box_id: r.problem for r in box_problems(boxes).collect()}
    assert got == {4: "inverted", 5: "zero_area", 6: "null_bound"}


def test_every_box_size_is_found(spark):
    """Boxes whose sizes are near powers of two of each other, against a plain nested comparison."""
    draw = random.Random(11)
    sides = [0.25, 0.5, 1.0, 2.0, 4.0, 0.24, 0.26, 3.99, 4.01, 8.0, 16.01]
    boxes = [(k, 3.96, 3.96, 4.21, 4.21) for k in (1, 2, 3)] + [(4, -9.55, -9.55, -5.55, -5.55)]
    for k in range(5, 120):
        x, y = (round(draw.uniform(-20, 20), 2) for _ in range(2))
        boxes.append((k, x, y, round(x + draw.choice(sides), 2), round(y + draw.choice(sides), 2)))
    points = [(0, -7.55, -7.55)] + [(k, round(draw.uniform(-20, 25), 2), round(draw.uniform(-20, 25), 2)) for k in range(1, 400)]
    points += [(400 + b[0], b[1], b[4]) for b in boxes]  # corners
    for some in (boxes[:4], boxes):
        table = spark.createDataFrame(some, "id long, x_min double, y_min double, x_max double, y_max double")
        trips = spark.createDataFrame(points, "id long, x double, y double")
        found = {(r.id, r.bounding_box_id) for r in spatial.points_in_boxes(trips, table, "x", "y").collect()}
        assert found == {(i, b[0]) for i, x, y in points for b in some if b[1] <= x <= b[3] and b[2] <= y <= b[4]}
        pairs = {(r.box_a, r.box_b) for r in spatial.overlapping_boxes(table).collect()}
        assert pairs == {(a[0], b[0]) for a in some for b in some if a[0] < b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]}

"""Places: nearest boxes, dense routes, files by place, rolling figures, repairs and bursts, against plain loops."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import pytest

from wayfare.operators.density import dense_routes
from wayfare.operators.nearest import boxes_to_compare, nearest_boxes
from wayfare.plans import boxes, cleaning, places, regions
from wayfare.plans.tables import Tables
from wayfare.schemas import POINT_COLUMNS, TRIPS


def test_nearest_box_equals_all_pairs(spark, tables_odd):
    t = Tables(spark, tables_odd)
    usable = [b for b in t.bounding_boxes.collect() if None not in tuple(b) and b.x_min <= b.x_max and b.y_min <= b.y_max]
    expected = {}
    for r in t.trips.collect():
        if r.origin_x is not None and r.origin_y is not None:
            gaps = [(math.hypot(max(b.x_min - r.origin_x, r.origin_x - b.x_max, 0), max(b.y_min - r.origin_y, r.origin_y - b.y_max, 0)), b.id) for b in usable]
            if min(gaps)[0] > 0:
                expected[r.id] = (r.region, min(gaps)[1], min(gaps)[0])
    found = boxes.nearest_box(spark, tables_odd).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        assert (r.region, r.bounding_box_id, pytest.approx(r.distance)) == expected[r.id]
    assert nearest_boxes(t.trips, t.bounding_boxes.where("false"), "origin_x", "origin_y").count() == 0


def test_far_points_meet_few_boxes(spark):
    grid = [(100 * i + j, i / 4, j / 4, i / 4 + 0.1, j / 4 + 0.1) for i in range(30) for j in range(30)]
    grid += [(9000 + i, *box[1:]) for i, box in enumerate(grid[:50])]  # copies, of which the lowest id counts
    boxes = spark.createDataFrame(grid, "id long, x_min double, y_min double, x_max double, y_max double")
    places = [(-90.0, 3.2), (58.0, -40.0), (0.0, 500.0), (3.15, 3.2), (-0.01, -0.01), (7.6, 7.35), (60.0, 60.0)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "n long, x double, y double")
    found = {r.n: (r.bounding_box_id, r.distance) for r in nearest_boxes(points, boxes, "x", "y").collect()}
    for i, (x, y) in enumerate(places):
        distance, nearest = min((math.sqrt(max(a - x, x - c, 0) ** 2 + max(b - y, y - d, 0) ** 2), n) for n, a, b, c, d in grid)
        assert found[i] == (nearest, pytest.approx(distance))
    lists, _ = boxes_to_compare(points, boxes.where("id < 9000"), "x", "y")
    assert max(len(r.boxes) for r in lists.collect()) <= 60


def trips_at(spark, points, region="A"):
    return spark.createDataFrame([(i, region, *map(float, p), None, None) for i, p in enumerate(points)], TRIPS)


def plain_routes(trips):
    """Connect dense cells by visiting neighbours one by one."""
    cells = defaultdict(Counter)
    place = {}
    for r in trips:
        point = [r[c] for c in POINT_COLUMNS]
        if r.region is not None and None not in point:
            place[r.id] = tuple(math.floor(50 * v) for v in point)
            cells[r.region][place[r.id]] += 1
    routes = {}
    for region, counts in cells.items():
        dense = {c for c, n in counts.items() if n >= 2 and n >= 0.002 * sum(counts.values())}
        groups = []
        while dense:
            group, todo = [], [dense.pop()]
            while todo:
                group.append(todo.pop())
                near = {c for c in dense if all(abs(a - b) <= 1 for a, b in zip(c, group[-1]))}
                dense -= near
                todo += near
            groups.append((-sum(counts[c] for c in group), min(group), group))
        for number, (_, _, group) in enumerate(sorted(groups), 1):
            routes |= {(region, c): f"route-{number}" for c in group}
    return {r.id: routes.get((r.region, place.get(r.id))) for r in trips}


def test_dense_routes_equal_a_plain_search(spark, tables_small):
    trips = Tables(spark, tables_small).trips
    found = {r.id: r.route for r in dense_routes(trips).collect()}
    assert found == plain_routes(trips.collect()) and len(set(found.values())) > 3


def test_two_curved_routes_stay_apart(spark):
    """Two half circles, one inside the other, and a stray trip."""
    turns = [math.pi * k / 200 for k in range(200) for _ in range(3)]
    curves = [(r * math.cos(a), r * math.sin(a), 0.001, 0.001) for r in (0.5, 0.3) for a in turns]
    found = {r.id: r.route for r in dense_routes(trips_at(spark, [*curves, (5, 5, 5, 5)])).collect()}
    assert len({found[k] for k in range(600)}) == len({found[k] for k in range(600, 1200)}) == 1
    assert {found[0], found[600], found[1200]} == {"route-1", "route-2", None}


@pytest.mark.parametrize("files", [64, 5])
def test_files_by_place(spark, tables_small, tmp_path, files):
    trips = Tables(spark, tables_small).trips
    path = f"{tmp_path}/by-place"
    file_of = {r.id: r.file for r in places.store_by_place(trips, path, files).collect()}
    origins = {r.id: (r.origin_x, r.origin_y) for r in trips.collect()}
    assert set(file_of) == set(origins) and len(set(file_of.values())) == files
    assert len(list((tmp_path / "by-place" / "trips").glob("*/*.parquet"))) == files
    known = {i: o for i, o in origins.items() if None not in o}
    sizes = Counter(file_of[i] for i in known)
    assert max(sizes.values()) <= 2 * len(known) / files
    if files == 64:
        extents = defaultdict(list)
        for i, o in known.items():
            extents[file_of[i]].append(o)
        extents = [(min(x), max(x), min(y), max(y)) for x, y in (zip(*points) for points in extents.values())]
        needed = [sum(a <= x + 0.05 and b >= x - 0.05 and c <= y + 0.05 and d >= y - 0.05 for a, b, c, d in extents) for x, y in known.values()]
        assert statistics.mean(needed) <= 0.1 * files
    x, y = known[min(known)]
    found = places.trips_in_area(spark, path, x - 0.05, y - 0.05, x + 0.05, y + 0.05)
    inside = {i for i, (a, b) in known.items() if x - 0.05 <= a <= x + 0.05 and y - 0.05 <= b <= y + 0.05}
    assert {r.id for r in found.collect()} == inside
    assert len(found.inputFiles()) < files


def test_many_trips_from_one_place_share_files_evenly(spark, tmp_path):
    trips = trips_at(spark, [(1, 2, 3, 4)] * 1000)
    sizes = Counter(r.file for r in places.store_by_place(trips, f"{tmp_path}/one", 8).collect())
    assert len(sizes) == 8 and max(sizes.values()) <= 250


def test_rolling_profile_is_close_to_the_exact_one(spark, tables_small):
    held = defaultdict(list)
    for r in Tables(spark, tables_small).trips.collect():
        if r.datetime and None not in [r[c] for c in POINT_COLUMNS]:
            place = math.floor(100 * r.origin_x), math.floor(100 * r.origin_y)
            held[r.region, r.datetime.date()].append((place, math.sqrt((r.destination_x - r.origin_x) ** 2 + (r.destination_y - r.origin_y) ** 2)))
    found = regions.rolling_region_profile(spark, tables_small).collect()
    assert {(r.region, r.day) for r in found} == set(held) and len(found) == len(held)
    for r in found:
        inside = [trip for back in range(28) for trip in held.get((r.region, r.day - dt.timedelta(back)), [])]
        exact = len({place for place, _ in inside})
        assert r.trips == len(inside) and abs(r.places - exact) <= max(1, 0.05 * exact)
        for share in (sum(n <= r.median_length for _, n in inside), sum(n >= r.median_length for _, n in inside)):
            assert share >= 0.48 * len(inside)


def test_repairs_equal_a_loop(spark, tables_odd):
    rows = {r.id: r for r in cleaning.standardize_trips(spark, tables_odd).collect()}
    ends = [("origin_x", "origin_y"), ("destination_x", "destination_y")]
    points = defaultdict(lambda: ([], []))
    for r in rows.values():
        if r.region is not None:
            for pair in ends:
                for values, c in zip(points[r.region], pair):
                    if r[c] is not None:
                        values.append(r[c])
    middles = {g: (statistics.median(x), statistics.median(y)) for g, (x, y) in points.items() if x and y}

    def near(point, middle):
        return all(abs(a - b) <= 1 for a, b in zip(point, middle))

    found = cleaning.repair_trips(spark, tables_odd).collect()
    assert len(found) == len(rows)
    done = Counter()
    for got in found:
        want, repairs = rows[got.id].asDict(), []
        for name, pair in zip(("origin", "destination"), ends):
            point = [want[c] for c in pair]
            if want["region"] in middles and None not in point and not near(point, middles[want["region"]]):
                back = near(point[::-1], middles[want["region"]])
                want |= zip(pair, point[::-1] if back else (None, None))
                repairs.append(f"{name}_{'swapped' if back else 'removed'}")
        if want["region"] is None and want["origin_x"] is not None and want["origin_y"] is not None:
            origin = want["origin_x"], want["origin_y"]
            close = [(math.dist(origin, m), g) for g, m in middles.items() if near(origin, m)]
            if close:
                want["region"] = min(close)[1]
                repairs.append("region_filled")
        assert got.asDict() == want | {"repairs": ",".join(repairs)}
        done.update(repairs)
    assert done["region_filled"]

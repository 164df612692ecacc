"""Route model: k per region, nearest-center labels, centers as means, cost near the best fit."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.operators import routes
from wayfare.plans import routing
from wayfare.operators.routes import CENTER, KMeansParams, _measures, fit_route_centers, packed_points, route_costs, score_routes
from wayfare.plans.routing import label_routes
from wayfare.plans.tables import Tables


@pytest.fixture(scope="module")
def fitted(spark, tables_small):
    trips = Tables(spark, tables_small).trips
    centers = fit_route_centers(trips)
    pts = trips.where(
        "region is not null and origin_x is not null and origin_y is not null "
        "and destination_x is not null and destination_y is not null"
    ).toPandas()
    model = {}
    for r in centers.collect():
        model.setdefault(r.region, {})[r.cluster] = np.array(r.center)
    return trips, centers, pts, model


def _local_best(X, k, rng, starts=10):
    best = None
    for _ in range(starts):
        C = [X[rng.integers(len(X))]]
        for _ in range(1, k):
            d2 = ((X[:, None] - np.array(C)[None]) ** 2).sum(-1).min(1)
            if d2.sum() == 0:
                break
            C.append(X[rng.choice(len(X), p=d2 / d2.sum())])
        C = np.array(C)
        for _ in range(100):
            lab = ((X[:, None] - C[None]) ** 2).sum(-1).argmin(1)
            C2 = np.array([X[lab == j].mean(0) if (lab == j).any() else C[j] for j in range(len(C))])
            if np.allclose(C, C2):
                break
            C = C2
        cost = ((X[:, None] - C[None]) ** 2).sum(-1).min(1).sum()
        best = cost if best is None else min(best, cost)
    return best


def test_k_is_min_of_five_and_distinct_points(fitted):
    _, _, pts, model = fitted
    cols = ["origin_x", "origin_y", "destination_x", "destination_y"]
    for region, group in pts.groupby("region"):
        distinct = len(group[cols].drop_duplicates())
        assert len(model[region]) == min(5, distinct), region
        assert sorted(model[region]) == list(range(len(model[region])))


def test_clusters_numbered_by_ascending_center(fitted):
    _, _, _, model = fitted
    for region, centers in model.items():
        ordered = [tuple(centers[c]) for c in sorted(centers)]
        assert ordered == sorted(ordered), region


def test_centers_are_means_and_cost_is_near_best(fitted):
    _, _, pts, model = fitted
    cols = ["origin_x", "origin_y", "destination_x", "destination_y"]
    rng = np.random.default_rng(1)
    for region, group in pts.groupby("region"):
        X = group[cols].to_numpy()
        clusters = sorted(model[region])
        C = np.array([model[region][c] for c in clusters])
        labels = ((X[:, None] - C[None]) ** 2).sum(-1).argmin(1)
        for j in range(len(C)):
            if (labels == j).any():
                assert np.allclose(X[labels == j].mean(0), C[j], atol=1e-3), region
        cost = ((X - C[labels]) ** 2).sum()
        best = _local_best(X, len(C), rng)
        assert cost <= 1.05 * best + 1e-9, (region, cost, best)


def test_route_costs_match_points(spark, fitted):
    trips, centers, pts, _ = fitted
    costs = {r.region: r for r in route_costs(trips, centers).collect()}
    for region, group in pts.groupby("region"):
        assert costs[region].points == len(group)


def test_labels_are_nearest_center(spark, fitted):
    trips, centers, _, model = fitted
    labelled = label_routes(trips, centers).toPandas()
    cols = ["origin_x", "origin_y", "destination_x", "destination_y"]
    for row in labelled.itertuples():
        coords = [getattr(row, c) for c in cols]
        if row.region is None or row.region not in model or any(v is None or v != v for v in coords):
            assert row.route is None
            continue
        d = {c: float(((np.array(coords) - v) ** 2).sum()) for c, v in model[row.region].items()}
        best = min(d, key=lambda c: (d[c], c))
        assert row.route == f"route-{best + 1}"


@pytest.mark.parametrize("most", [0, 16])
def test_nearest_centers_are_the_same_in_columns_and_in_an_array(spark, monkeypatch, capsys, most):
    # Made-up model: clusters 1 and 3 lie equally far from the first trip; region B has one center.
    monkeypatch.setattr(routes, "MAX_CENTER_COLUMNS", most)
    model = [("A", 3, [2.0, 0.0, 0.0, 0.0]), ("A", 1, [0.0, 0.0, 0.0, 0.0]), ("A", 2, [9.0, 0.0, 0.0, 0.0]), ("B", 0, [1.0, 1.0, 1.0, 1.0])]
    trips = [(1, "A", 1.0), (2, "A", 8.0), (3, "B", 1.0), (4, "C", 1.0), (5, None, 1.0), (6, "A", None)]
    trips = spark.createDataFrame(trips, "id long, region string, origin_x double").selectExpr("*", "0D origin_y", "0D destination_x", "0D destination_y")
    scored = score_routes(trips, spark.createDataFrame(model, "region string, cluster int, center array<double>"))
    found = {r.id: (r.cluster, r.route, r.distance) for r in scored.collect()}
    assert found == {1: (1, "route-2", 1.0), 2: (2, "route-3", 1.0), 3: (0, "route-1", 3**0.5), **dict.fromkeys((4, 5, 6), (None, None, None))}
    scored.explain()
    assert ("transform(" in capsys.readouterr().out) == (most == 0)


def test_tiny_and_unseen_regions(spark):
    # Made-up trips: one region with a single repeated point, one with three points.
    rows = [(1, "solo", 1.0, 1.0, 2.0, 2.0), (2, "solo", 1.0, 1.0, 2.0, 2.0)]
    rows += [(10 + i, "three", float(i), 0.0, 0.0, 0.0) for i in range(3)]
    rows += [(20, None, 1.0, 1.0, 1.0, 1.0), (21, "three", None, 0.0, 0.0, 0.0)]
    trips = spark.createDataFrame(rows, "id long, region string, origin_x double, origin_y double, destination_x double, destination_y double")
    centers = fit_route_centers(trips)
    k = {r.region: r.n for r in centers.groupBy("region").agg(F.count("*").alias("n")).collect()}
    assert k == {"solo": 1, "three": 3}
    scored = {r.id: r.route for r in score_routes(trips, centers).collect()}
    assert scored[1] == "route-1" and scored[20] is None and scored[21] is None
    assert sorted(scored[i] for i in (10, 11, 12)) == ["route-1", "route-2", "route-3"]


def test_rare_points_get_centers_beside_a_busy_one(spark):
    # Made-up region: 400 trips on one point and six rare points, some very close to it.
    rows = [(i, "busy", 1.0, 1.0, 1.0, 1.0) for i in range(400)]
    rows += [(1000 + j, "busy", 1.0 + 10.0 ** (j - 4), 1.0, 1.0, 1.0) for j in range(6)]
    trips = spark.createDataFrame(rows, "id long, region string, origin_x double, origin_y double, destination_x double, destination_y double")
    centers = fit_route_centers(trips, KMeansParams(draws=1))
    assert centers.select("cluster", F.col("center")[0]).distinct().count() == 5


def test_points_are_measured_in_blocks_of_a_region(spark):
    # Made-up trips in two regions; one block holds thousands of them.
    trips = spark.range(50_000).coalesce(1).selectExpr(
        "id", "if(id % 5 = 0, 'A', 'B') as region", "id / 7 as origin_x", "1D as origin_y", "2D as destination_x", "3D as destination_y"
    )
    blocks = packed_points(trips, [5], KMeansParams()).selectExpr("region", "cast(octet_length(points) / 32 as long) as n", "octet_length(draws5) / 8 as draws").collect()
    assert len(blocks) == 4 and all(b.n == b.draws for b in blocks)
    assert {r: sum(b.n for b in blocks if b.region == r) for r in "AB"} == {"A": 10_000, "B": 40_000}


def test_distances_are_measured_in_small_pieces():
    # Made-up points on a coarse grid, so that many have two nearest centers.
    rng = np.random.default_rng(3)
    points, centers = rng.integers(0, 4, (4, 200_000)) / 2, {c: rng.integers(0, 4, 30) / 2 for c in CENTER}
    two_nearest = _measures()[-2]
    tracemalloc.start()
    at, first, second = two_nearest(points, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * (at.nbytes + first.nbytes + second.nbytes)
    d2 = ((points[:, None] - np.stack([centers[c] for c in CENTER])[:, :, None]) ** 2).sum(0)
    assert np.array_equal(at, d2.argmin(0))
    assert np.array_equal([first, second], np.sort(d2, 0)[:2])


def test_route_counts_follow_from_their_centers(spark, fitted, tables_small):
    _, _, pts, _ = fitted
    cols = ["origin_x", "origin_y", "destination_x", "destination_y"]
    found = {}
    for row in routing.route_count_scan(spark, tables_small).collect():
        found.setdefault(row.region, {})[row.k] = row
    rng = np.random.default_rng(2)
    assert set(found) == {r for r, g in pts.groupby("region") if len(g[cols].drop_duplicates()) > 1}
    for region, fits in found.items():
        X = pts[pts.region == region][cols].to_numpy()
        assert sorted(fits) == list(range(2, min(8, len(np.unique(X, axis=0))) + 1))
        for k, row in fits.items():
            assert row.centers == sorted(row.centers) and len(row.centers) == k
            d = np.sort(np.sqrt(((X[:, None] - np.array(row.centers)[None]) ** 2).sum(-1)), axis=1)
            assert row.points == len(X)
            assert np.isclose(row.cost, (d[:, 0] ** 2).sum(), atol=1e-9)
            assert np.isclose(row.silhouette, ((d[:, 1] - d[:, 0]) / d[:, 1]).mean())
            assert row.cost <= 1.25 * _local_best(X, k, rng, 3) + 1e-9, (region, k)
        best = min(fits, key=lambda k: (-fits[k].silhouette, k))
        assert [k for k in fits if fits[k].best] == [best]


def test_stability_counts_changed_routes(spark, fitted, tables_small):
    trips, _, pts, _ = fitted
    cols = ["origin_x", "origin_y", "destination_x", "destination_y"]
    saved = {}
    for r in Tables(spark, tables_small).route_centroids.collect():
        saved.setdefault(r.region, {})[r.cluster] = r.center
    rows = routing.route_assignment_stability(spark, tables_small).collect()
    assert {r.region for r in rows} == set(saved) & set(pts.region)
    for row in rows:
        X = pts[pts.region == row.region][cols].to_numpy()
        old = np.array([saved[row.region][c] for c in sorted(saved[row.region])])
        a, b = (((X[:, None] - np.array(C)[None]) ** 2).sum(-1).argmin(1) for C in (old, row.centers))
        assert (row.trips, row.changed) == (len(X), (a != b).sum())
        assert row.share == row.changed / row.trips


def test_drift_is_the_distance_to_the_nearest_fresh_center(spark, fitted, tables_small):
    _, _, _, model = fitted
    saved = {(r.region, r.cluster): r.center for r in Tables(spark, tables_small).route_centroids.collect()}
    rows = {(r.region, r.cluster): r.drift for r in routing.route_model_drift(spark, tables_small).collect()}
    assert set(rows) == {key for key in saved if key[0] in model}
    for (region, cluster), drift in rows.items():
        nearest = min(np.linalg.norm(c - np.array(saved[region, cluster])) for c in model[region].values())
        assert np.isclose(drift, nearest, atol=1e-6)


def test_empty_and_null_regions_stay_apart(spark, tmp_path):
    rows = [(k, region, float(k % 3), 1.0, 2.0, 3.0) for k, region in enumerate(["", None, "A"] * 12)]
    trips = spark.createDataFrame(rows, "id long, region string, origin_x double, origin_y double, destination_x double, destination_y double")
    trips = trips.withColumns({"datetime": F.lit("2024-01-02 03:04:05").cast("timestamp_ntz"), "datasource": F.lit("app")})
    routed = routing.group_routes_job(trips, f"{tmp_path}/model", f"{tmp_path}/routed").collect()
    assert {r.id: r.region for r in routed} == {r[0]: r[1] for r in rows}
    assert {r.region for r in routed if r.route is None} == {None}


def test_costs_compare_each_trip_once(spark, fitted, capsys):
    trips, centers, _, _ = fitted
    route_costs(trips, centers).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_min(") == 1 and "transform(" not in plan


def test_a_fit_takes_few_jobs(spark):
    # Made-up trips on a line: each pass over them should need a handful of jobs.
    trips = spark.range(500).selectExpr("id", "'A' as region", "id / 7 as origin_x", "1D as origin_y", "2D as destination_x", "3D as destination_y")
    spark.sparkContext.setJobGroup("fit", "a fit of one region")
    try:
        fit_route_centers(trips, KMeansParams(max_iter=1))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) < 50

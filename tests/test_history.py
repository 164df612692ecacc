"""Reports and route models that follow the ingestion runs, against rebuilding them by plain loops."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from wayfare.plans import report_history, route_history
from wayfare.plans.layers import run_instants, rows_of_run
from wayfare.plans.reports import build_weekly_report, report_table, routed_trips
from wayfare.plans.tables import Tables
from wayfare.schemas import POINT_COLUMNS
from wayfare.sources import versions


def rows(table):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in table.collect()), key=str)


def test_report_of_each_run_equals_a_rebuild(spark, tables_odd, tmp_path, monkeypatch):
    t = Tables(spark, tables_odd)
    paths = f"{tmp_path}/counts", f"{tmp_path}/report"
    written = versions.write_text
    calls = []

    def stopped(*args):  # after the first run's report and the second run's counts
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        written(*args)

    monkeypatch.setattr(versions, "write_text", stopped)
    with pytest.raises(KeyboardInterrupt):
        report_history.report_by_run_job(t.trip_snapshots, t.route_centroids, t.bounding_boxes, *paths)
    monkeypatch.undo()
    runs = run_instants(t.trip_snapshots)
    assert set(report_table(spark, paths[1]).labels()) == {runs[0].isoformat()}
    for _ in range(2):
        found = report_history.report_by_run_job(t.trip_snapshots, t.route_centroids, t.bounding_boxes, *paths)
        assert report_table(spark, paths[1]).numbers() == list(range(1, len(runs) + 1))
    for run in runs:
        trips = rows_of_run(t.trip_snapshots, run).dropDuplicates(["id"]).select(*t.trips.columns)
        rebuilt = build_weekly_report(routed_trips(trips, t.route_centroids), t.bounding_boxes)
        assert rows(found.where(found.run == run).drop("run")) == rows(rebuilt)


def nearest(centers, point):
    """Distance and cluster of the nearest center."""
    return min((math.dist(center, point), cluster) for cluster, center in centers.items())


def test_route_model_follows_the_runs(spark, tables_odd, tmp_path):
    t = Tables(spark, tables_odd)
    first = defaultdict(dict)
    for r in t.route_centroids.collect():
        first[r.region][r.cluster] = list(r.center)
    raw = t.trip_snapshots.collect()
    runs = sorted({r.ingestion_timestamp for r in raw})
    past = {(g, c): ([0.0] * 4, 0.0) for g, cs in first.items() for c in cs}  # sums and weights
    models, seen, expected = {None: first}, set(), {}
    for before, run in zip([None, *runs], runs):
        moved = {k: ([0.5 * v for v in sums], 0.5 * weight) for k, (sums, weight) in past.items()}
        counts = defaultdict(int)
        for r in {r.id: r for r in raw if r.ingestion_timestamp == run and r.id not in seen}.values():
            point = [r[c] for c in POINT_COLUMNS]
            if r.region in first and None not in point:
                distance, cluster = nearest(models[before][r.region], point)
                if distance <= 1:
                    sums, weight = moved[r.region, cluster]
                    moved[r.region, cluster] = [a + b for a, b in zip(sums, point)], weight + 1
                    counts[r.region, cluster] += 1
        seen |= {r.id for r in raw if r.ingestion_timestamp == run}
        past, models[run] = moved, defaultdict(dict)
        for (g, c), (sums, weight) in moved.items():
            models[run][g][c] = [v / weight for v in sums] if weight else first[g][c]
            expected[run, g, c] = (models[run][g][c], counts[g, c])
    for _ in range(2):
        states = route_history.update_model_job(t.trip_snapshots, t.route_centroids, f"{tmp_path}/model")
        found = {(run, r.region, r.cluster): (r.center, r.new_trips) for run, m in states.items() for r in m.collect()}
        assert len(found) == len(expected)
        for (run, g, c), (center, n) in expected.items():
            got = found[run.astimezone(dt.timezone.utc), g, c]
            assert got[0] == pytest.approx(center) and got[1] == n

    labelled = {r.id: r for r in route_history.route_at_trip_time(t.trips, t.route_centroids, states).collect()}
    instants = {run.astimezone(dt.timezone.utc).replace(tzinfo=None): run for run in runs}
    for r in t.trips.collect():
        point, got = [r[c] for c in POINT_COLUMNS], labelled.pop(r.id)
        route = run = None
        if r.datetime and r.region in first and None not in point:
            run = max((u for u in instants if u < r.datetime), default=None)
            route = f"route-{nearest(models[instants.get(run)][r.region], point)[1] + 1}"
        found_run = got.model_run and got.model_run.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (got.region, found_run, got.route) == (r.region, run, route)
    assert not labelled

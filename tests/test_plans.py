"""Physical plans keep the shapes the jobs rely on at scale."""

from wayfare.plans import boxes, regions, serving
from wayfare.plans.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_join_is_an_equi_join(spark, tables_small):
    plan = _plan(boxes.box_trip_pairs(spark, tables_small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_pages_are_found_by_equality(spark, tables_small):
    plan = _plan(serving.paginate_trips(spark, tables_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, tables_small):
    plan = _plan(regions.cheap_mobile_regions(spark, tables_small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(datasource,cheap_mobile)" in scan
    assert "ReadSchema: struct<region:string,datasource:string>" in scan


def test_routes_are_scored_without_python(spark, tables_small):
    t = Tables(spark, tables_small)
    from wayfare.operators.routes import score_routes

    plan = _plan(score_routes(t.trips, t.route_centroids))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan

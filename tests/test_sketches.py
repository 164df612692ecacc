"""Approximate answers stay within their stated error."""

from pyspark.sql import functions as F

from wayfare.operators.sketches import approx_top_values
from wayfare.plans import regions
from wayfare.plans.tables import Tables


def test_approx_top_regions_within_bounds(spark, tables_small):
    trips = Tables(spark, tables_small).trips
    n = trips.count()
    exact = {r.region: r.c for r in trips.groupBy("region").agg(F.count("*").alias("c")).collect()}
    got = {r.region: r.estimate for r in regions.approx_top_regions(spark, tables_small).collect()}
    assert len(got) <= 10
    kth = sorted(exact.values(), reverse=True)[9]
    for region, est in got.items():
        assert abs(est - exact[region]) <= 0.001 * n
        assert exact[region] >= kth - 0.002 * n
    for region, c in exact.items():
        if c > kth + 0.002 * n:
            assert region in got


def test_approx_distinct_points(spark, tables_small):
    exact = {r.region: r.distinct_points for r in regions.region_distinct_points(spark, tables_small).collect()}
    got = {r.region: r.estimate for r in regions.approx_distinct_points(spark, tables_small).collect()}
    assert set(got) == set(exact)
    for region, e in exact.items():
        if e <= 5:
            assert got[region] == e
        assert abs(got[region] - e) <= 0.05 * e


def test_null_is_one_value_among_the_top(spark):
    rows = [(None,)] * 50 + [("a",)] * 60 + [("b",)] * 40 + [("",)] * 30
    top = approx_top_values(spark.createDataFrame(rows, "region string"), "region", 3)
    assert [tuple(r) for r in top.collect()] == [("a", 60), (None, 50), ("b", 40)]

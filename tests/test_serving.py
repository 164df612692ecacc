"""JSON exports read back as the rows they came from; plans stay on the JVM."""

import datetime as dt
import json

from collections import defaultdict

from pyspark.sql import functions as F

from wayfare.plans import reports, serving
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIPS


def test_trip_json_round_trip(spark, tables_tiny):
    objects = {r.id: json.loads(r.json) for r in serving.json_objects(Tables(spark, tables_tiny).trips, [
        "id", "region", "origin_x", "origin_y", "destination_x", "destination_y", "datetime", "datasource"]).collect()}
    for row in Tables(spark, tables_tiny).trips.collect():
        obj = objects[row.id]
        assert list(obj) == ["id", "region", "origin_x", "origin_y", "destination_x", "destination_y", "datetime", "datasource"]
        for k in obj:
            v = getattr(row, k)
            if isinstance(v, dt.datetime):
                assert obj[k] == v.strftime("%Y-%m-%dT%H:%M:%S")
            else:
                assert obj[k] == v


def test_report_plan_has_no_python_and_prunes_columns(spark, tables_small):
    t = Tables(spark, tables_small)
    plan = reports.build_weekly_report(reports.routed_trips(t.trips, t.route_centroids), t.bounding_boxes)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "datasource" not in text.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_paging_covers_every_trip_once(spark, tables_small):
    trips = Tables(spark, tables_small).trips
    n = trips.count()
    pages = spark.createDataFrame([(p, p, 500) for p in range(1, n // 500 + 3)], "request_id long, page long, per_page long")
    pages = pages.selectExpr("request_id", "page", "(page - 1) * per_page + 1 as lo", "page * per_page as hi")
    got = serving.ranked_pages(trips, pages, block=700)
    ranks = sorted(r.rank for r in got.collect())
    assert ranks == list(range(1, n + 1))
    ids = [r.id for r in got.orderBy("rank").collect()]
    assert ids == sorted(ids)


def test_numerals_beyond_bigint(spark):
    big = "99999999999999999999"
    rows = [(1, big, "10"), (2, "1", f"-{big}"), (3, f"-{big}", "2"), (4, "1", big), (5, "2", " 2 ")]
    requests = spark.createDataFrame([(i, "trips", p, n) for i, p, n in rows], "request_id long, endpoint string, page string, per_page string")
    ids = [1, 2, 3, 4, 10**15]  # one far from the others
    trips = spark.createDataFrame([(i,) for i in ids], "id long").select("id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TRIPS.fields if f.name != "id"])
    found = defaultdict(list)
    for r in serving.ranked_pages(trips, serving.page_requests(requests)).orderBy("rank").collect():
        found[r.request_id].append(r.id)
    assert found == {3: [1, 2], 4: ids, 5: [3, 4]}


def test_report_json_holds_the_report(spark, tables_odd, tmp_path):
    objects = serving.export_report_json(spark, tables_odd, f"{tmp_path}/report")
    found = {r.id: json.loads(r.json) for r in objects.collect()}
    report = {r.id: r.asDict() for r in reports.weekly_report(spark, tables_odd).collect()}
    assert found == report
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/report").collect()]
    assert {line["id"]: line for line in lines} == report

"""SQL tables through JDBC, on an in-memory embedded Derby database (no server)."""

import uuid

from pyspark.sql import functions as F

from wayfare.plans.reports import publish_report_jdbc
from wayfare.plans.tables import Tables
from wayfare.schemas import REPORT, TRIPS
from wayfare.sources.files import conform, read_jdbc_table, write_jdbc_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _url():
    return f"jdbc:derby:memory:wayfare{uuid.uuid4().hex[:8]};create=true"


def test_trips_round_trip_with_parallel_read(spark, tables_tiny):
    url = _url()
    trips = Tables(spark, tables_tiny).trips
    write_jdbc_table(trips, url, "trips", mode="append", properties=DRIVER)
    back = conform(
        read_jdbc_table(spark, url, "trips", {**DRIVER, "pushDownPredicate": "false"}, partition_column="id", num_partitions=4),
        TRIPS,
    )
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0


def test_report_table_is_replaced(spark):
    url = _url()
    rows = [(1, "region_weekly_average", "a", None, None, 2.0), (2, "bounding_box_weekly_average", None, None, 7, 1.5)]
    report = spark.createDataFrame(rows, REPORT)
    publish_report_jdbc(report, url, "report_weekly_average", DRIVER)
    publish_report_jdbc(report.where(F.col("id") == 1), url, "report_weekly_average", DRIVER)
    back = conform(read_jdbc_table(spark, url, "report_weekly_average", DRIVER), REPORT)
    assert [tuple(r) for r in back.collect()] == [rows[0]]

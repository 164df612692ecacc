"""Answers to API requests, computed in bulk, and JSON exports.

``api_requests`` holds report lookups and trip paging calls with raw text
parameters. Rather than one query per request, each job answers every request
in one plan: lookups are an equi-join against the report, paging is a join
against trips ranked by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.ids import with_consecutive_ids
from wayfare.operators.joins import broadcast_if_small
from wayfare.plans.reports import build_weekly_report, routed_trips
from wayfare.plans.tables import Tables
from wayfare.schemas import REPORT, TRIP_COLUMNS
from wayfare.session import materialize, scratch_path

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
REPORT_ENDPOINT = "report_weekly_average"
PAGING_ENDPOINT = "trips"
FILTERS = ["report", "region", "route", "bounding_box_id"]


def _is_filter(text: Column) -> Column:
    """A parameter filters unless it is NULL, empty or exactly ``all``."""
    return text.isNotNull() & (text != "") & (text != "all")


def _integer(text: Column) -> Column:
    """Trimmed text as a BIGINT when it is an integer numeral, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long"))


def lookup_reports(requests: DataFrame, report: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``report`` matching each lookup request, as an equi-join.

    Each request has a mask of the filters it uses. Every report row is
    offered once per mask (16 masks), keyed by its values in the masked
    columns and a constant elsewhere, so a request joins on
    ``(mask, k_report, k_region, k_route, k_box)`` equality. A NULL report
    value never equals a filter, so a region filter drops box rows.
    """
    lookups = requests.where(F.col("endpoint") == REPORT_ENDPOINT).select(
        "request_id",
        *[F.when(_is_filter(F.col(c)), F.col(c)).alias(f"f_{c}") for c in ("report", "region", "route")],
        F.when(_is_filter(F.col("bbox_id")), F.lit(True)).alias("f_box_on"),
        _integer(F.col("bbox_id")).alias("f_box"),
    )
    bits = [
        F.col("f_report").isNotNull(),
        F.col("f_region").isNotNull(),
        F.col("f_route").isNotNull(),
        F.col("f_box_on").isNotNull(),
    ]
    mask = sum(F.when(b, F.lit(1 << i)).otherwise(F.lit(0)) for i, b in enumerate(bits))
    keyed = lookups.select(
        "request_id",
        mask.alias("mask"),
        F.coalesce(F.col("f_report"), F.lit("")).alias("k_report"),
        F.coalesce(F.col("f_region"), F.lit("")).alias("k_region"),
        F.coalesce(F.col("f_route"), F.lit("")).alias("k_route"),
        F.when(F.col("f_box_on").isNull(), F.lit(0)).otherwise(F.col("f_box")).cast("long").alias("k_box"),
    )
    # The report is stored once, so counting it for the broadcast decision
    # does not compute it twice.
    report = materialize(report.select(*REPORT.fieldNames()), scratch_path(report.sparkSession, "lookup-report"))
    masks = F.explode(F.sequence(F.lit(0), F.lit(15))).alias("mask")
    offered = report.select("*", masks).select(
        *REPORT.fieldNames(),
        "mask",
        F.when(F.col("mask").bitwiseAND(1) > 0, F.col("report")).otherwise(F.lit("")).alias("k_report"),
        F.when(F.col("mask").bitwiseAND(2) > 0, F.col("region")).otherwise(F.lit("")).alias("k_region"),
        F.when(F.col("mask").bitwiseAND(4) > 0, F.col("route")).otherwise(F.lit("")).alias("k_route"),
        F.when(F.col("mask").bitwiseAND(8) > 0, F.col("bounding_box_id")).otherwise(F.lit(0)).cast("long").alias("k_box"),
    )
    offered = broadcast_if_small(offered, max_broadcast_rows)
    matched = keyed.join(offered, ["mask", "k_report", "k_region", "k_route", "k_box"])
    return matched.select("request_id", *REPORT.fieldNames())


def report_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = build_weekly_report(routed_trips(t.trips, t.route_centroids), t.bounding_boxes)
    return lookup_reports(t.api_requests, report)


def _clamped_integer(text: Column) -> Column:
    """As ``_integer``, but numerals beyond BIGINT become its largest or smallest value."""
    trimmed = F.trim(text)
    beyond = F.when(trimmed.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(trimmed.rlike(INTEGER_PATTERN), F.coalesce(trimmed.try_cast("long"), beyond))


def page_requests(requests: DataFrame, default_per_page: int = 10) -> DataFrame:
    """Paging requests with the page used and the rank range [lo, hi] of their trips."""
    raw_page = _clamped_integer(F.col("page"))
    raw_size = _clamped_integer(F.col("per_page"))
    page = F.greatest(F.coalesce(raw_page, F.lit(1)), F.lit(1))
    size = F.coalesce(raw_size, F.lit(default_per_page))
    paged = requests.where(F.col("endpoint") == PAGING_ENDPOINT).select(
        "request_id", page.cast("long").alias("page"), size.cast("long").alias("per_page")
    ).where(F.col("per_page") > 0)
    lo = F.try_add(F.try_multiply(F.col("page") - 1, F.col("per_page")), F.lit(1))
    hi = F.try_multiply(F.col("page"), F.col("per_page"))
    return paged.select("request_id", "page", lo.alias("lo"), F.coalesce(hi, F.lit(2**63 - 1)).alias("hi")).where(
        F.col("lo").isNotNull()
    )


def ranked_pages(trips: DataFrame, pages: DataFrame, block: int = 1000) -> DataFrame:
    """Trips on each requested page, with their rank by id.

    Ids are dealt into sorted ranges of about equal size and numbered in order,
    however unevenly they are spread. Ranks and requests then meet in blocks of
    ``block`` ranks, of which a request has only those that hold trips, and the
    ids found fetch their trips.
    """
    count = trips.count()
    ordered = trips.select("id").repartitionByRange("id").sortWithinPartitions("id")
    ranks = with_consecutive_ids(ordered, 1, "rank").withColumn("block", F.floor(F.col("rank") / block))
    there = pages.where(F.col("lo") <= count).withColumn("hi", F.least("hi", F.lit(count)))
    blocks = F.sequence(F.floor(F.col("lo") / block), F.floor(F.col("hi") / block))
    wanted = there.select("request_id", "page", "lo", "hi", F.explode(blocks).alias("block"))
    found = ranks.join(wanted, "block").where(F.col("rank").between(F.col("lo"), F.col("hi")))
    return found.select("request_id", "page", "rank", "id").join(trips, "id").select("request_id", "page", "rank", *TRIP_COLUMNS)


def paginate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ranked_pages(t.trips, page_requests(t.api_requests))


def json_objects(table: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``key`` and one JSON object per row with every column, NULLs written as null."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
    return table.select(F.col(key), F.to_json(F.struct(*columns), options).alias("json"))


def write_json_lines(objects: DataFrame, path: str) -> DataFrame:
    """Write the objects as newline-delimited JSON text files."""
    objects.select("json").write.mode("overwrite").text(path)
    return objects


def export_trips_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    objects = json_objects(Tables(spark, tables_dir).trips, TRIP_COLUMNS)
    return write_json_lines(objects, out_path or scratch_path(spark, "trips-json"))


def export_report_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = build_weekly_report(routed_trips(t.trips, t.route_centroids), t.bounding_boxes)
    report = materialize(report, scratch_path(spark, "report"))
    objects = json_objects(report, REPORT.fieldNames())
    return write_json_lines(objects, out_path or scratch_path(spark, "report-json"))

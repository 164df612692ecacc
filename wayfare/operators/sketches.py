"""Bounded-memory estimates: frequent values and distinct counts.

``approx_top_values`` uses Spark's ``approx_top_k`` aggregate, a mergeable
frequent-items sketch: every task keeps a fixed-size summary of its rows and
only the summaries are shuffled, so one pass answers with bounded memory even
when one value holds a third of the rows. With ``max_items`` tracked, a count
is off by at most about ``3.5 / max_items`` of all rows.

``approx_distinct_points`` uses HyperLogLog++ (``approx_count_distinct``) and
makes small counts exact with a second, cheap aggregation restricted to the
regions whose estimate is small, so ``min(5, estimate)`` is the exact number
of routes a region can have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.schemas import POINT_COLUMNS


def approx_top_values(table: DataFrame, column: str, k: int, max_items: int = 8192) -> DataFrame:
    """The k most frequent values of ``column`` (NULL a value) with estimated counts."""
    summary = table.agg(F.expr(f"approx_top_k(`{column}`, {k}, {max_items})").alias("top"))
    items = summary.select(F.inline("top")).select(
        F.col("item").alias(column), F.col("count").cast("long").alias("estimate")
    )
    return items.orderBy(F.desc("estimate"), F.asc_nulls_first(column)).limit(k)


def approx_distinct_points(trips: DataFrame, rsd: float = 0.01, exact_below: int = 64) -> DataFrame:
    """Per region, the estimated number of distinct (origin, destination) points."""
    usable = trips.where(F.col("region").isNotNull())
    for c in POINT_COLUMNS:
        usable = usable.where(F.col(c).isNotNull())
    point = F.struct(*POINT_COLUMNS)
    estimate = usable.groupBy("region").agg(
        F.approx_count_distinct(point, rsd).alias("estimate")
    )
    small = estimate.where(F.col("estimate") <= exact_below).select("region")
    exact = (
        usable.join(small, "region", "left_semi")
        .groupBy("region", *POINT_COLUMNS)
        .agg(F.lit(1).alias("one"))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimate.join(exact, "region", "left").select(
        "region", F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("estimate")
    )

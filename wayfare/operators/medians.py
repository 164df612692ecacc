"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import materialize, scratch_path


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` for each group; the mean of the two middle ones of an even number.

    NULL values are left out. Equal values are counted first and then dealt in
    sorted ranges, so neither a large group nor a frequent value ends up in one
    task. Running totals of the ranges tell which of them hold the middle, and
    only those are searched.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id())
    ranges = materialize(ranges, scratch_path(values.sparkSession, "medians"))
    in_order = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "part").agg(F.sum("n").alias("held")).select(
        *keys,
        "part",
        "held",
        F.coalesce(F.sum("held").over(in_order), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy(*keys)).alias("total"),
    )
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = totals.where((F.col("before") < upper) & (F.col("before") + F.col("held") >= lower)).drop("held")
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy(value))
    found = ranges.join(middle, [*keys, "part"]).withColumn("up_to", up_to)
    hits = [F.when((F.col("up_to") >= r) & (F.col("up_to") - F.col("n") < r), 1).otherwise(0) for r in (lower, upper)]
    return (
        found.withColumn("hits", hits[0] + hits[1])
        .where("hits > 0")
        .groupBy(*keys)
        .agg((F.sum(F.col(value) * F.col("hits")) / 2).alias("median"))
    )

"""Summaries per region and day that can be added up over any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.calendar import trip_date
from wayfare.schemas import POINT_COLUMNS

PLACES_PER_DEGREE = 100
#: Sizes of the sketches: places are estimated within about 1 %, ranks of lengths within about 0.3 %.
DISTINCT_BITS = 14
RANK_SIZE = 1000


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One row per region and day: ``trips``, and sketches of the ``places`` they start at and of their ``lengths``.

    Trips without a time or a coordinate are left out. NULL is a region.
    """
    usable = trips.where(F.col("datetime").isNotNull())
    for c in POINT_COLUMNS:
        usable = usable.where(F.col(c).isNotNull())
    x, y = (F.floor(F.col(c) * PLACES_PER_DEGREE).cast("string") for c in ("origin_x", "origin_y"))
    dx, dy = (F.col(f"destination_{a}") - F.col(f"origin_{a}") for a in ("x", "y"))
    length = F.sqrt(dx * dx + dy * dy)
    return usable.groupBy("region", trip_date(F.col("datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(F.concat_ws(":", x, y), F.lit(DISTINCT_BITS)).alias("places"),
        F.kll_sketch_agg_double(length, F.lit(RANK_SIZE)).alias("lengths"),
    )


def over_days(summaries: DataFrame, days: int) -> DataFrame:
    """For every region and day with trips, the figures of the ``days`` days that end with it, from summaries alone."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    periods = summaries.select("*", ahead).withColumn("own", F.col("ahead") == 0).withColumn("day", F.date_add("day", F.col("ahead")))
    return (
        periods.groupBy("region", "day")
        .agg(
            F.max("own").alias("own"),
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"),
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("lengths", F.lit(RANK_SIZE)), F.lit(0.5)).alias("median_length"),
        )
        .where("own")
        .drop("own")
    )

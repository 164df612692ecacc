"""Weekly counts and weekly averages for any grouping keys.

The average of a group is its number of trips with a known week divided by the
number of distinct week values among its trips, where an unknown (NULL) week is
one more value that adds nothing to the sum. Weeks without trips do not count.

It is computed in two hash aggregations: counts per (keys, week), which Spark
combines map-side so only small partial counts are shuffled, then the mean of
those counts per keys. A hot key costs nothing extra, because each task
pre-aggregates its own rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.calendar import iso_week


def with_trip_week(trips: DataFrame, column: str = "trip_week") -> DataFrame:
    return trips.withColumn(column, iso_week(F.col("datetime")))


def weekly_counts(
    table: DataFrame, keys: Sequence[str], week_cols: Sequence[str] = ("trip_week",)
) -> DataFrame:
    """Rows with a known week per (keys, week); a NULL-week group is kept with count 0."""
    first_week = week_cols[0]
    return table.groupBy(*keys, *week_cols).agg(
        F.count(F.col(first_week)).alias("trip_count")
    )


def average_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of the per-week counts of each group; 0.0 when every week is NULL."""
    return counts.groupBy(*keys).agg(F.avg("trip_count").cast("double").alias("weekly_average"))


def weekly_average(
    table: DataFrame, keys: Sequence[str], week_cols: Sequence[str] = ("trip_week",)
) -> DataFrame:
    return average_of_counts(weekly_counts(table, keys, week_cols), keys)


def tag_report(averages: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Prefix a constant ``report`` column naming the grouping."""
    return averages.select(F.lit(name).alias("report"), *keys, "weekly_average")

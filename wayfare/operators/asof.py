"""Join rows with the newest of a series of instants before their own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.calendar import MICROS_PER_DAY
from wayfare.operators.joins import broadcast_if_small

MAX_BROADCAST_DAYS = 100_000


def with_latest_before(table: DataFrame, micros: Column, instants: Sequence[int], column: str) -> DataFrame:
    """Add the latest of ``instants`` before ``micros``, both in microseconds; NULL if there is none.

    Rows meet the series by day: each day knows the last instant before it and
    its own ones. So a row is compared with those of one day, not with all.
    """
    if not instants:
        return table.withColumn(column, F.lit(None).cast("long"))
    series = sorted(set(instants))
    days: dict[int, list[int]] = {}
    for t in series:
        days.setdefault(t // MICROS_PER_DAY, []).append(t)
    rows, last = [], None
    for day in range(series[0] // MICROS_PER_DAY, series[-1] // MICROS_PER_DAY + 2):
        rows.append((day, last, days.get(day, [])))
        last = days.get(day, [last])[-1]
    known = table.sparkSession.createDataFrame(rows, "_day long, _before long, _within array<long>")
    day = F.least(F.floor(micros / MICROS_PER_DAY), F.lit(rows[-1][0]))  # all later days are alike
    joined = table.withColumn("_at", micros).join(broadcast_if_small(known, MAX_BROADCAST_DAYS), day == F.col("_day"), "left")
    found = F.coalesce(F.array_max(F.filter("_within", lambda t: t < F.col("_at"))), F.col("_before"))
    return joined.withColumn(column, found).select(*table.columns, column)

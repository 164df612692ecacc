"""Join helpers that broadcast only a side whose size has been checked.

Sides produced by an aggregation inside the same plan are not hinted: adaptive
execution measures them after their shuffle and picks a broadcast join only
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``side`` only after counting it; larger sides take a shuffle join.

    Use for dimension tables read from storage (boxes, route centers), where
    one count over the small table is cheap and the bound is then proven.
    """
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side


def same_values(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: all ``columns`` are equal, NULL equal to NULL."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])

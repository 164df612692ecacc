"""Consecutive surrogate ids without a global sort.

Rows get ``start, start + 1, ...`` in one distributed pass: the table is
materialized once (so its partitions are fixed), each partition's row count is
taken, running offsets are computed over that small table of counts, and each
row adds its partition's offset to its position in the partition. Which row
gets which id follows file order and is otherwise unspecified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import materialize, scratch_path

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_consecutive_ids(df: DataFrame, start, id_col: str = "id", work_path: str | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows from ``start`` (an int or a one-value Column)."""
    spark = df.sparkSession
    path = work_path or scratch_path(spark, "ids")
    tagged = materialize(
        df.select(
            "*",
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("_pos"),
        ),
        path,
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per input partition: broadcast regardless of data size.
    out = tagged.join(F.broadcast(offsets), "_part")
    first = start if not isinstance(start, int) else F.lit(start)
    new_id = (first + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("long")
    return out.select(new_id.alias(id_col), *[c for c in df.columns if c != id_col])

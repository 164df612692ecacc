"""Tables laid out in partition folders.

A folder's name cannot tell an empty region from NULL, so tables with a folder
for each region keep a flag that can.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLAG = "region_is_empty"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def write_folders(table: DataFrame, path: str, by: Sequence[str]) -> None:
    """Add ``table`` to the files at ``path``, in folders by the columns ``by`` if there are any.

    Rows of a folder go together, and adaptive execution splits a hot folder
    over several tasks. It must not merge small ones into few tasks, as the
    time goes into creating files: every shuffle partition writes its folders.
    """
    if not by:
        table.write.mode("append").parquet(path)
        return
    if "region" in by:
        table = table.withColumn(FLAG, F.col("region") == "")
    with _setting(table.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        table.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)

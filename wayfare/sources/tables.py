"""Read the named tables of a folder (``<folder>/<name>.parquet``) with fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import TABLES
from wayfare.sources.versions import VersionedTable


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    The explicit schema keeps types stable (a timestamp without zone stays
    ``TIMESTAMP_NTZ``) and lets the Parquet scan prune columns and push filters.
    A table with versions gives its newest.
    """
    return VersionedTable(spark, table_path(folder, name), TABLES[name]).read()

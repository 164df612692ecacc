"""Access to the named tables of a folder."""

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.tables import read_table


class Tables:
    """Lazily read tables of one folder: ``Tables(spark, folder).trips``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

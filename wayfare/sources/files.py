"""Text feeds and SQL databases.

Feeds are read with an explicit all-text schema, never inferred, so a dirty
value stays text until the typing step decides what it is. JDBC reads are
split into parallel range queries on a numeric key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import BOX_FEED, TRIP_FEED


def read_feed(spark: SparkSession, path: str, schema, fmt: str = "csv") -> DataFrame:
    """Read a feed as text columns. CSV files have a header; Parquet drops need the same columns."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # An unquoted empty field is NULL and a quoted empty field is empty text.
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def read_trip_feed(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    return read_feed(spark, path, TRIP_FEED, fmt)


def read_box_feed(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    return read_feed(spark, path, BOX_FEED, fmt)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole SQL table; with ``partition_column``, as parallel range queries.

    Bounds come from one ``min``/``max`` query, so every row is read exactly once
    whatever the key's gaps.
    """
    props = dict(properties or {})

    def reader():
        r = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
        for k, v in props.items():
            r = r.option(k, v)
        return r

    if partition_column is None:
        return reader().option("dbtable", table).load()
    # Quote the key as the database's dialect does (Spark may have created it quoted).
    key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
    bounds = reader().option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first()
    if bounds is None or bounds[0] is None:
        return reader().option("dbtable", table).load()
    return (
        reader()
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", int(bounds[0]))
        .option("upperBound", int(bounds[1]) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Append to (or with ``mode='overwrite'`` replace) a SQL table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast a table read from a database to a declared schema (types differ by driver)."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

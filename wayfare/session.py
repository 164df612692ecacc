"""Session settings and scratch tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as set for this session.

    Without that setting it is a folder on the session's default file system,
    which all executors reach; in a local session that is this machine's disk.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
        folder = f"{default.toString().rstrip('/')}/tmp/wayfare-scratch"
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/wayfare/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: one job, lineage cut, survives executor loss."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(status.getPath().getName() for status in found)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that is there completely or not at all; it must not exist yet."""
    jvm = spark._jvm
    hpath, part = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.part")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(part, hpath):
        raise FileExistsError(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file that marks a finished step."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (scratch tables)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def ensure_checkpoint_folder(spark: SparkSession, default: str) -> None:
    """Set a checkpoint folder only when the session has none (local runs and tests)."""
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(default)

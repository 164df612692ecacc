"""The lake layers: raw snapshots, the transformed layer and their history.

* **Raw** (``ingestion_date`` partitions): every ingestion run appends a full
  copy of the source table stamped with the run's instant. A rerun for the same
  instant replaces that run's rows instead of adding them again, and a faulty
  run can be withdrawn.
* **Transformed** (``region``/``trip_date`` partitions): the newest ingested
  version of each trip with its calendar columns, rebuilt as a whole or merged
  by trip id.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.calendar import MICROS_PER_HOUR, iso_week, ntz_micros, trip_date
from wayfare.operators.joins import broadcast_if_small, same_values
from wayfare.plans.tables import Tables
from wayfare.schemas import RAW, TRANSFORMED, TRIP_COLUMNS
from wayfare.session import materialize, remove_path, scratch_path
from wayfare.sources.versions import SENT_KEYS, VersionedTable

VALUE_COLUMNS = [c for c in TRIP_COLUMNS if c != "id"]

# Snapshot rows that a task compares at most, about (some 50 MB).
TASK_ROWS = 1_000_000


def raw_layer(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, RAW, ["ingestion_date"])


def transformed_layer(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, TRANSFORMED, ["region", "trip_date"])


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return raw_layer(spark, raw_path).read()


def read_transformed(spark: SparkSession, path: str) -> DataFrame:
    return transformed_layer(spark, path).read()


def _utc(run_at: datetime) -> datetime:
    return run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc)


def stamp(trips: DataFrame, run_at: datetime) -> DataFrame:
    """Trips with the run's instant and its UTC date, the same on every row."""
    t = _utc(run_at)
    return trips.select(
        *TRIP_COLUMNS,
        F.lit(t).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(t.astimezone(timezone.utc).date()).alias("ingestion_date"),
    )


# ---------------------------------------------------------------- raw layer


def append_run(stamped: DataFrame, raw_path: str, run_at: datetime) -> None:
    """Append one run's rows; if rows of the same instant exist (a rerun), put the new ones in their place."""
    layer = raw_layer(stamped.sparkSession, raw_path)
    if layer.read().where(of_run(run_at)).limit(1).count():
        layer.merge(stamped, ["ingestion_timestamp"], _run_key(stamped.sparkSession, run_at))
    else:
        layer.append(stamped)


def of_run(run_at: datetime) -> Column:
    """Rows of one run; naming its day as well keeps other days' folders unread."""
    t = _utc(run_at)
    return (F.col("ingestion_date") == F.lit(t.astimezone(timezone.utc).date())) & (F.col("ingestion_timestamp") == F.lit(t))


def rows_of_run(raw: DataFrame, run_at: datetime) -> DataFrame:
    return raw.where(of_run(run_at))


def run_instants(raw: DataFrame) -> list[datetime]:
    """The instants of all ingestion runs in time order."""
    runs = raw.select(F.unix_micros("ingestion_timestamp").alias("t")).distinct().collect()
    return [datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=r.t) for r in sorted(runs)]


def _run_key(spark: SparkSession, run_at: datetime) -> DataFrame:
    return spark.createDataFrame([(_utc(run_at),)], "ingestion_timestamp timestamp")


def ingest_snapshot_job(trips: DataFrame, raw_path: str, run_at: datetime) -> DataFrame:
    """Copy the whole source table into the raw layer as the snapshot of ``run_at``."""
    append_run(stamp(trips, run_at), raw_path, run_at)
    return read_raw(trips.sparkSession, raw_path)


def incremental_ingest_job(trips: DataFrame, raw_path: str, run_at: datetime) -> DataFrame:
    """Append only trips with an id above the largest id already in the raw layer.

    The id threshold is read before the append, so a rerun after a stop before
    the append gives the same rows and a rerun after it adds only trips that
    are new since. Rows already in the layer stay, whatever run they belong to.
    """
    spark = trips.sparkSession
    layer = raw_layer(spark, raw_path)
    last = layer.read().agg(F.max("id")).first()[0]
    new = trips if last is None else trips.where(F.col("id") > F.lit(last))
    stamped = stamp(new, run_at)
    layer.append(stamped)
    return stamped


def ingestion_status_job(trips: DataFrame, raw_path: str, run_at: datetime) -> DataFrame:
    """Run one ingestion and return its status row when the write has ended.

    The counts are collected by an ``Observation`` on the written rows: Spark
    fills it when the write job finishes, so nothing polls. A failed write
    leaves the raw layer as it was (the append commits atomically) and reports
    ``failed`` with nothing written; the log has the cause.
    """
    spark = trips.sparkSession
    seen = Observation("ingestion")
    observed = stamp(trips, run_at).observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime_rows"),
    )
    try:
        append_run(observed, raw_path, run_at)
        metrics = seen.get
        status, read, written, nulls = "succeeded", metrics["rows"], metrics["rows"], metrics["null_datetime_rows"]
    except Exception:
        logging.getLogger(__name__).exception("ingestion of %s failed", run_at)
        status, read, written, nulls = "failed", 0, 0, 0
    row = [(_utc(run_at), status, int(read), int(written), int(nulls))]
    return spark.createDataFrame(
        row, "run_at timestamp, status string, rows_read long, rows_written long, null_datetime_rows long"
    )


# ---------------------------------------------------------------- transformed layer


def dedup_latest(raw: DataFrame) -> DataFrame:
    """The newest ingested version of each trip: one row per id.

    One shuffle on ``id`` and a sort within each id; ids hold a handful of
    versions, so no group is large. Copies within a run are identical.
    Where the session's shuffle partitions are too few for the rows, the rows
    are dealt to more, so that what a task reads does not grow with the table.
    """
    tasks = -(-raw.count() // TASK_ROWS)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(tasks, "id")
    newest = Window.partitionBy("id").orderBy(F.desc("ingestion_timestamp"))
    return raw.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def with_calendar(table: DataFrame) -> DataFrame:
    return table.select(
        *TRIP_COLUMNS,
        "ingestion_timestamp",
        trip_date(F.col("datetime")).alias("trip_date"),
        iso_week(F.col("datetime")).alias("trip_week"),
    )


def transform(raw: DataFrame) -> DataFrame:
    return with_calendar(dedup_latest(raw))


def transform_job(raw: DataFrame, transformed_path: str) -> DataFrame:
    """Replace the whole transformed layer, one folder per region and day."""
    return transformed_layer(raw.sparkSession, transformed_path).replace(transform(raw))


def upsert_transformed_job(trips: DataFrame, transformed_path: str, run_at: datetime) -> DataFrame:
    """Merge the source table, as the snapshot of ``run_at``, into the transformed layer by id.

    Only the (region, trip_date) partitions that lose an old version or gain a
    new one are written again; the others stay as they are.
    """
    spark = trips.sparkSession
    layer = transformed_layer(spark, transformed_path)
    # The layer has very many small files, so they are read once.
    copy = scratch_path(spark, "current")
    current = materialize(layer.read(), copy)
    incoming = with_calendar(stamp(trips, run_at))
    folders = [incoming, current.join(incoming.select("id"), "id", "left_semi")]
    touched = folders[0].select(*layer.by).unionByName(folders[1].select(*layer.by)).distinct()
    touched = materialize(touched, scratch_path(spark, "touched"))
    kept = current.join(incoming.select("id"), "id", "left_anti")
    kept = kept.join(broadcast_if_small(touched, SENT_KEYS), same_values(kept, touched, layer.by), "left_semi")
    merged = layer.merge(kept.unionByName(incoming), layer.by, touched)
    remove_path(spark, copy)
    return merged


def undo_run_job(raw_path: str, transformed_path: str, spark: SparkSession, run_at: datetime | None = None) -> DataFrame:
    """Withdraw an ingestion run, the latest by default, and rebuild the transformed layer from the others.

    Each layer changes as a whole. After a stop in between, the same call with
    the run's instant completes the withdrawal; repeating it changes nothing.
    """
    layer = raw_layer(spark, raw_path)
    if run_at is None:
        run_at = next(reversed(run_instants(layer.read())), None)
    if run_at and layer.read().where(of_run(run_at)).limit(1).count():
        layer.remove(_run_key(spark, run_at))
    return transform_job(layer.read(), transformed_path)


# ---------------------------------------------------------------- history


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Trips whose values differ between a run and the next run that holds them."""
    versions = raw.dropDuplicates(["id", "ingestion_timestamp"])
    nxt = Window.partitionBy("id").orderBy("ingestion_timestamp")
    with_next = versions.select(
        "id",
        F.col("ingestion_timestamp").alias("from_run"),
        F.lead("ingestion_timestamp").over(nxt).alias("to_run"),
        *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS],
        *[F.lead(c).over(nxt).alias(f"new_{c}") for c in VALUE_COLUMNS],
    ).where(F.col("to_run").isNotNull())
    names = F.array(
        *[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    )
    changed = F.array_join(F.filter(names, lambda n: n.isNotNull()), ",")
    return with_next.select(
        "id",
        "from_run",
        "to_run",
        changed.alias("changed"),
        "old_datasource",
        "new_datasource",
        "old_datetime",
        "new_datetime",
    ).where(F.length("changed") > 0)


def version_history(raw: DataFrame) -> DataFrame:
    """One row per version of a trip: a longest stretch of successive runs that hold it unchanged.

    Rows repeated within a run count once. All versions of an id come from one
    shuffle on it.
    """
    in_time = Window.orderBy("ingestion_timestamp")  # one row per run
    runs = raw.select("ingestion_timestamp").distinct().withColumn("run", F.row_number().over(in_time))
    by_run = Window.partitionBy("id").orderBy("run")
    values = F.struct(*VALUE_COLUMNS)
    goes_on = (F.col("run") - F.lag("run").over(by_run) <= 1) & values.eqNullSafe(F.lag(values).over(by_run))
    return (
        raw.join(F.broadcast(runs), "ingestion_timestamp")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(by_run))
        .groupBy("id", "version")
        .agg(
            F.first(values).alias("v"),
            F.min("ingestion_timestamp").alias("first_run"),
            F.max("ingestion_timestamp").alias("last_run"),
            (F.max("run") - F.min("run") + 1).cast("long").alias("runs"),
        )
        .select("id", "v.*", "first_run", "last_run", "runs")
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Trips first ingested by a run although their time precedes the run before it."""
    runs = raw.select("ingestion_timestamp").distinct()
    previous = runs.select(
        F.col("ingestion_timestamp").alias("first_run"),
        F.lag("ingestion_timestamp").over(Window.orderBy("ingestion_timestamp")).alias("previous_run"),
    )
    first_seen = Window.partitionBy("id").orderBy("ingestion_timestamp")
    firsts = (
        raw.withColumn("_rank", F.row_number().over(first_seen))
        .where("_rank = 1")
        .select("id", "region", "datetime", F.col("ingestion_timestamp").alias("first_run"))
    )
    lag_micros = F.unix_micros(F.col("previous_run")) - ntz_micros(F.col("datetime"))
    return (
        firsts.join(F.broadcast(previous), "first_run")
        .where(F.col("previous_run").isNotNull() & F.col("datetime").isNotNull() & (lag_micros > 0))
        .select(
            "id",
            "region",
            "datetime",
            "first_run",
            "previous_run",
            (lag_micros / F.lit(float(MICROS_PER_HOUR))).alias("lag_hours"),
        )
    )


def deleted_from_source(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Raw-layer trips whose id is no longer in the source table, as last ingested."""
    latest = dedup_latest(raw).join(trips.select("id"), "id", "left_anti")
    return latest.select("id", F.col("ingestion_timestamp").alias("last_run"), "region", "datasource")


# ---------------------------------------------------------------- jobs over a tables folder


def dedup_latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_latest(Tables(spark, tables_dir).trip_snapshots)


def transform_trips(spark: SparkSession, tables_dir: str, transformed_path: str | None = None) -> DataFrame:
    raw = Tables(spark, tables_dir).trip_snapshots
    return transform_job(raw, transformed_path or scratch_path(spark, "transformed"))


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(Tables(spark, tables_dir).trip_snapshots)


def late_trip_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(Tables(spark, tables_dir).trip_snapshots)


def deleted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return deleted_from_source(t.trip_snapshots, t.trips)


def trip_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshots condensed to versions, from which every snapshot can be restored."""
    return version_history(Tables(spark, tables_dir).trip_snapshots)

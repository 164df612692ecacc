"""Raw and transformed layers: reruns, merges and history."""

import datetime as dt
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wayfare.plans import layers, refresh
from wayfare.plans.tables import Tables
from wayfare.schemas import TRIPS
from wayfare.sources import versions

RUN = dt.datetime(2024, 4, 29, 2, 0, tzinfo=dt.timezone.utc)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _raw(spark, tables_dir, work):
    path = f"{work}/raw"
    Tables(spark, tables_dir).trip_snapshots.write.partitionBy("ingestion_date").parquet(path)
    return path


def test_ingest_twice_keeps_one_copy(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    raw = _raw(spark, tables_tiny, work)
    before = t.trip_snapshots.count()
    trips = t.trips.count()
    layers.ingest_snapshot_job(t.trips, raw, RUN)
    after = layers.ingest_snapshot_job(t.trips, raw, RUN)
    assert after.count() == before + trips
    stamped = after.where(F.col("ingestion_timestamp") == F.lit(RUN))
    assert stamped.count() == trips
    assert stamped.select("ingestion_date").distinct().collect()[0][0] == dt.date(2024, 4, 29)


def test_incremental_ingest_rerun_adds_nothing(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    raw = _raw(spark, tables_tiny, work)
    top = t.trip_snapshots.agg(F.max("id")).first()[0]
    first = layers.incremental_ingest_job(t.trips, raw, RUN).collect()
    assert {r.id for r in first} == {r.id for r in t.trips.where(F.col("id") > top).collect()}
    assert layers.incremental_ingest_job(t.trips, raw, RUN).count() == 0


def test_ingestion_status(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    raw = _raw(spark, tables_tiny, work)
    row = layers.ingestion_status_job(t.trips, raw, RUN).first()
    assert row.status == "succeeded"
    assert row.rows_read == row.rows_written == t.trips.count()
    assert row.null_datetime_rows == t.trips.where("datetime is null").count()


def test_upsert_equals_rebuild(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    layers.transform_job(t.trip_snapshots, f"{work}/transformed")
    merged = layers.upsert_transformed_job(t.trips, f"{work}/transformed", RUN)
    rebuilt = layers.transform(t.trip_snapshots.unionByName(layers.stamp(t.trips, RUN)))
    assert merged.count() == rebuilt.count()
    assert merged.exceptAll(rebuilt.select(*merged.columns)).count() == 0


def test_transformed_layer_keeps_region_text(spark, tables_tiny, work):
    t = Tables(spark, tables_tiny)
    stored = layers.transform_job(t.trip_snapshots, f"{work}/transformed")
    assert {r[0] for r in stored.select("region").distinct().collect()} == {
        r[0] for r in t.trip_snapshots.select("region").distinct().collect()
    }
    assert stored.exceptAll(layers.transform(t.trip_snapshots)).count() == 0


def test_dedup_is_idempotent(spark, tables_tiny):
    raw = Tables(spark, tables_tiny).trip_snapshots
    once = layers.dedup_latest(raw)
    assert once.count() == raw.select("id").distinct().count()
    assert layers.dedup_latest(once).exceptAll(once).count() == 0


def test_failed_ingestion_reports_nothing_written(spark, tables_tiny, tmp_path):
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("a plain file where the raw layer should be\n")
    row = layers.ingestion_status_job(Tables(spark, tables_tiny).trips, str(blocker), RUN).first()
    assert (row.status, row.rows_written) == ("failed", 0)
    assert blocker.read_text().startswith("a plain file")


def _trips(spark, *rows):
    """Trips of an id and a region."""
    at = dt.datetime(2024, 1, 2, 3)
    frame = spark.createDataFrame([(i, region, 1.0, 2.0, 3.0, 4.0, at, "app") for i, region in rows], TRIPS.simpleString()[7:-1].replace(":", " "))
    return frame.select(*TRIPS.fieldNames())


def _regions(table):
    return sorted(((r.id, r.region) for r in table.collect()), key=lambda x: x[0])


def test_upsert_when_a_partition_loses_its_last_trip(spark, work):
    layers.transform_job(layers.stamp(_trips(spark, (1, "A"), (2, ""), (3, None), (4, "D")), RUN), work)
    merged = layers.upsert_transformed_job(_trips(spark, (1, "C"), (2, "A")), work, RUN + dt.timedelta(hours=1))
    assert _regions(merged) == [(1, "C"), (2, "A"), (3, None), (4, "D")]
    merged = layers.upsert_transformed_job(_trips(spark, (2, "")), work, RUN + dt.timedelta(hours=2))
    assert _regions(merged) == [(1, "C"), (2, ""), (3, None), (4, "D")]


def test_upsert_writes_from_a_copy_of_the_layer(spark, work, monkeypatch):
    layers.transform_job(layers.stamp(_trips(spark, (1, "A"), (2, "B")), RUN), work)
    merge, read = versions.VersionedTable.merge, []
    monkeypatch.setattr(versions.VersionedTable, "merge", lambda table, rows, *rest: read.extend(rows.inputFiles()) or merge(table, rows, *rest))
    merged = layers.upsert_transformed_job(_trips(spark, (3, "A")), work, RUN + dt.timedelta(hours=1))
    assert _regions(merged) == [(1, "A"), (2, "B"), (3, "A")]
    assert read and not [name for name in read if work in name]


def test_incremental_rerun_after_the_source_grew(spark, work):
    other = RUN - dt.timedelta(hours=1)
    layers.ingest_snapshot_job(_trips(spark, (1, "A")), work, other)
    for known in (2, 3, 3):
        layers.incremental_ingest_job(_trips(spark, *((i, "A") for i in range(1, known + 1))), work, RUN)
        assert [i for i, _ in _regions(layers.read_raw(spark, work))] == list(range(1, known + 1))


@pytest.fixture
def stop(monkeypatch):
    """Stops the next write just before its new version counts."""

    def during(job):
        def stopped(*args):
            raise KeyboardInterrupt

        monkeypatch.setattr(versions, "write_text", stopped)
        with pytest.raises(KeyboardInterrupt):
            job()
        monkeypatch.undo()

    return during


def test_a_stopped_rerun_leaves_the_run_as_it_was(spark, work, stop):
    other = RUN - dt.timedelta(hours=1)
    layers.ingest_snapshot_job(_trips(spark, (1, "A"), (2, "B")), work, other)
    layers.ingest_snapshot_job(_trips(spark, (1, "A")), work, RUN)
    stop(lambda: layers.ingest_snapshot_job(_trips(spark, (1, "A"), (3, "C")), work, RUN))
    assert _regions(layers.read_raw(spark, work)) == [(1, "A"), (1, "A"), (2, "B")]
    found = layers.ingest_snapshot_job(_trips(spark, (1, "A"), (3, "C")), work, RUN)
    assert _regions(found) == [(1, "A"), (1, "A"), (2, "B"), (3, "C")]
    assert found.where(F.col("ingestion_timestamp") == F.lit(other)).count() == 2


def test_a_stopped_merge_repeats_no_trip(spark, work, stop):
    """The layer is rebuilt between a merge that stops and the next one, and a trip has moved since."""
    layers.transform_job(layers.stamp(_trips(spark, (1, "A"), (2, "B")), RUN), work)
    stop(lambda: layers.upsert_transformed_job(_trips(spark, (1, "B")), work, RUN + dt.timedelta(hours=1)))
    layers.transform_job(layers.stamp(_trips(spark, (1, "C"), (2, "B")), RUN + dt.timedelta(hours=2)), work)
    merged = layers.upsert_transformed_job(_trips(spark, (1, "C")), work, RUN + dt.timedelta(hours=3))
    assert _regions(merged) == [(1, "C"), (2, "B")]


def test_merge_writes_only_the_folders_that_change(spark, work):
    layers.transform_job(layers.stamp(_trips(spark, (1, "A"), (2, "B"), (3, "B"), (4, None)), RUN), work)
    layers.upsert_transformed_job(_trips(spark, (2, "D")), work, RUN + dt.timedelta(hours=1))
    layer = layers.transformed_layer(spark, work)
    newest = layer.version().parts[-1].folder
    assert {f.name for f in Path(newest).glob("region=*")} == {"region=B", "region=D"}
    assert _regions(layer.read(1)) == [(1, "A"), (2, "B"), (3, "B"), (4, None)]


def test_a_withdrawn_run_leaves_no_trace(spark, tmp_path, stop):
    raw, transformed = f"{tmp_path}/raw", f"{tmp_path}/transformed"
    runs = [RUN, RUN + dt.timedelta(hours=1), RUN + dt.timedelta(days=1)]
    for run, trips in zip(runs, ([(1, "A"), (2, "B")], [(1, "C"), (2, "B")], [(1, "D"), (3, "D")])):
        layers.ingest_snapshot_job(_trips(spark, *trips), raw, run)
    everything = _regions(layers.read_raw(spark, raw))
    stop(lambda: layers.undo_run_job(raw, transformed, spark))
    assert _regions(layers.read_raw(spark, raw)) == everything
    for run in (None, runs[2], runs[2]):
        assert _regions(layers.undo_run_job(raw, transformed, spark, run)) == [(1, "C"), (2, "B")]
    layers.ingest_snapshot_job(_trips(spark, (4, "E")), raw, RUN + dt.timedelta(days=2))
    assert _regions(layers.undo_run_job(raw, transformed, spark)) == [(1, "C"), (2, "B")]
    assert _regions(layers.undo_run_job(raw, transformed, spark)) == [(1, "A"), (2, "B")]
    assert _regions(layers.undo_run_job(raw, transformed, spark)) == []


def test_refresh_does_not_read_its_layers_of_small_files(spark, tables_tiny, work, monkeypatch):
    t = Tables(spark, tables_tiny)
    read, paths = versions.VersionedTable.read, []
    monkeypatch.setattr(versions.VersionedTable, "read", lambda table, *number: paths.append(table.path) or read(table, *number))
    report = refresh.refresh(t.trips, t.bounding_boxes, _raw(spark, tables_tiny, work), f"{work}/lake", RUN)
    assert report.count() > 0
    assert f"{work}/lake/report_weekly_average" in paths
    assert not {f"{work}/lake/transformed", f"{work}/lake/trips_with_routes"} & set(paths)
    monkeypatch.undo()
    assert layers.read_transformed(spark, f"{work}/lake/transformed").count() == layers.dedup_latest(layers.read_raw(spark, f"{work}/raw")).count()


def test_tasks_that_find_the_newest_versions_do_not_grow(spark, monkeypatch):
    monkeypatch.setattr(layers, "TASK_ROWS", 100)
    raw = spark.range(4000).selectExpr("id % 2000 as id", "timestamp_seconds(id) as ingestion_timestamp")
    newest = layers.dedup_latest(raw).withColumn("task", F.spark_partition_id()).collect()
    sizes = Counter(row.task for row in newest)
    assert sorted(row.id for row in newest) == list(range(2000))
    assert len(sizes) == 40 and max(sizes.values()) < 100

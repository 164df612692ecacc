"""Exact duplicates of texts, with only possibly repeated ones shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.rows import without
from wayfare.session import materialize, remove_path, scratch_path

#: Largest Bloom filter in bits (32 MB); it bounds what is sent to every task.
FILTER_BITS = 1 << 28
#: Filter bits for each row, and the positions that a row sets.
BITS_PER_ROW = 16
POSITIONS = 4
SEGMENT_BYTES = 1 << 16
#: Rows that a task reads of a slice, and rows in a file that slices are read from.
ROWS_AT_ONCE = 1 << 22
#: Groups in which the tasks' filters are merged before they are merged together.
MERGED_APART = 128


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of 64-bit hashes, one row each; ``bits`` is a power of two."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return (h[:, None] + step[:, None] * np.arange(POSITIONS, dtype=np.uint64)) & np.uint64(bits - 1)


def _held(packed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether all positions of each row are set."""
    return ((packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _put(packed: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(packed, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))


def repeated_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A packed Bloom filter that holds every value of column ``h`` that occurs twice or more.

    The first filter takes every hash; those that it already held go into the
    second. Tasks fill their own pair; where two tasks' first filters overlap,
    the overlap joins the second. The result is at most ``bits`` long.
    """

    def fill(batches):
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            at = _positions(values, bits)
            _put(again, at[(counts > 1) | _held(once, at)])
            _put(once, at)
        part = TaskContext.get().partitionId() % MERGED_APART
        for k in range(0, len(once), SEGMENT_BYTES):
            if once[k : k + SEGMENT_BYTES].any():
                parts = [[k], [part], [once[k : k + SEGMENT_BYTES].tobytes()], [again[k : k + SEGMENT_BYTES].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts], ["start", "part", "once", "again"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once = again = np.uint8(0)
        for a, b in zip(parts["once"], parts["again"]):
            a = np.frombuffer(a, np.uint8)
            again = again | np.frombuffer(b, np.uint8) | (once & a)
            once = once | a
        return parts[["start", "part"]].head(1).assign(once=[once.tobytes()], again=[again.tobytes()])

    kinds = "start long, part long, once binary, again binary"
    segments = hashes.select("h").mapInArrow(fill, kinds)
    for keys in (["start", "part"], ["start"]):
        segments = segments.groupBy(*keys).applyInPandas(merge, kinds)
    out = np.zeros(bits // 8, np.uint8)
    for row in segments.select("start", "again").toLocalIterator():
        out[row.start : row.start + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return out


def _slices(stored: DataFrame, slices: int, rows: int, path: str) -> Iterator[DataFrame]:
    """Cut rows into ``slices`` ranges of their hash, a power of two; each is read by tasks with enough to do.

    The rows are written to ``path`` in large files sorted by hash, so a range
    is a short stretch of each file and there are no files for each slice.
    """
    ordered = materialize(stored.coalesce(-(-rows // ROWS_AT_ONCE)).sortWithinPartitions("h"), path)
    shift = 65 - slices.bit_length()
    sizes = ordered.groupBy(F.shiftright("h", shift).alias("slice")).count().collect()
    for k, size in sorted(sizes):
        yield ordered.where(F.col("h").between(k << shift, ((k + 1) << shift) - 1)).coalesce(-(-size // ROWS_AT_ONCE))


def text_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    One row per input row: ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256``. A NULL text counts as empty.
    A NULL id stays only if its whole group has no id; rows that repeat an id
    and its text share its verdict.

    Texts never move: the scan leaves an id and a digest of each. Rows are cut
    into slices by hash, as many as it takes for a slice to suit a filter of
    ``filter_bits``, so the filter stays the same size however many rows there are.
    """
    spark = docs.sparkSession
    digests = docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(text_col, F.lit("")).cast("binary"), 256).alias("text_sha256")
    )
    digests_at, ordered_at, tested = (scratch_path(spark, "digests") for _ in range(3))
    stored = materialize(digests.withColumn("h", F.xxhash64("text_sha256")), digests_at)
    rows = stored.count()
    if not rows:
        return digests.selectExpr("doc_id", "doc_id as keep_id", "1L as group_size", "true as kept", "text_sha256")
    bits = min(filter_bits, max(SEGMENT_BYTES * 8, 1 << (rows * BITS_PER_ROW - 1).bit_length()))
    slices = 1 << (-(-rows * BITS_PER_ROW // filter_bits) - 1).bit_length()

    for part in _slices(stored, slices, rows, ordered_at) if slices > 1 else [stored]:
        repeated = spark.sparkContext.broadcast(repeated_filter(part, bits))

        @F.pandas_udf("boolean")
        def perhaps(h: pd.Series) -> pd.Series:
            return pd.Series(_held(repeated.value, _positions(h.to_numpy(), bits)))

        part.select("doc_id", "text_sha256", perhaps("h").alias("perhaps")).write.mode("append").parquet(tested)
        repeated.unpersist()
    remove_path(spark, digests_at)
    remove_path(spark, ordered_at)

    seen = spark.read.parquet(tested)
    alone, perhaps_repeated = seen.where("not perhaps"), seen.where("perhaps")
    # A table of its own, so that the join can split a text that very many rows share.
    groups = materialize(
        perhaps_repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        scratch_path(spark, "text-groups"),
    )
    return alone.selectExpr("doc_id", "doc_id as keep_id", "1L as group_size", "true as kept", "text_sha256").unionByName(
        perhaps_repeated.join(groups, "text_sha256").selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "text_sha256"
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, that with the largest id, with all its columns.

    A NULL text counts as empty. Of rows that repeat an id with its text, any
    one stays; rows that share an id but not the text are judged apart. Only
    such repeated rows are shuffled with their texts.
    """
    key = "digest".ljust(max(map(len, docs.columns)) + 1, "_")  # no column has so long a name
    found = text_groups(docs, id_col, text_col).where("group_size > 1")
    found = found.select(F.col("doc_id").alias(id_col), F.unhex("text_sha256").alias(key), "kept")
    copies = materialize(found, scratch_path(docs.sparkSession, "copies"))
    digest = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")).cast("binary"), 256))
    left = without(docs.withColumn(key, digest), copies.where("not kept").drop("kept"))
    repeated = copies.where("kept").groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        one_each = left.join(repeated, key, "left_semi").dropDuplicates([key])
        left = without(left, repeated).unionByName(one_each)
    return left.drop(key)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return text_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

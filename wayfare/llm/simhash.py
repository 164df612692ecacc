"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.rows import without
from wayfare.session import materialize, scratch_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: each bit as in most of its shingles' hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of
    fewer words than a shingle has one shingle of all its words; a text without
    words has fingerprint 0. Repeated shingles count each time.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):  # bounds the memory of very long texts
        counts += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            bits = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` at most ``max_distance`` apart.

    Every fingerprint is sent to all values within half the distance of it. Two
    fingerprints are close exactly if they meet at such a value, and all that
    meet there are close to each other; so a chain through them links them all,
    and a value never gathers more fingerprints than its ball holds (65 for 2 bits).
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips))
    variants = prints.select("bits", F.explode(masks).alias("mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant")
    )
    before = F.lag("bits").over(Window.partitionBy("variant").orderBy("bits"))
    return (
        variants.select("bits", before.alias("a"))
        .where("a is not null")
        .select("a", F.col("bits").alias("b"))
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints link up, directly or through others.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. NULL and empty texts share
    fingerprint 0 and so form a group. Ids are whole numbers; repeated ids stay
    repeated, and a NULL id never names a group that has another id.

    Copies cost little: only distinct fingerprints are compared.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, id_col, text_col, words), scratch_path(spark, "simhash"))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), scratch_path(spark, "simhash"))
    roots = connected_components(close_fingerprints(distinct, max_distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    # A table of its own, so that the join below can split a fingerprint that very many rows share.
    named = materialize(grouped.join(smallest, "root").select("bits", "component_id"), scratch_path(spark, "simhash"))
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Rows without an id stay. Rows that share an id go only if all of them are to go.
    """
    goes = F.coalesce(F.col("doc_id") != F.col("component_id"), F.lit(False))
    found = near_duplicates(docs, id_col, text_col).groupBy("doc_id").agg(F.bool_and(goes).alias("goes"))
    gone = found.where("goes").select(F.col("doc_id").alias(id_col))
    return without(docs, materialize(gone, scratch_path(docs.sparkSession, "near-duplicates")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

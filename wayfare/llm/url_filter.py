"""Judge URLs by a list of blocked and allowed sites and sections of sites."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import materialize, scratch_path

#: Sites and sections with their verdicts; the longest that fits a URL decides.
LISTED = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]

#: Of the blocked Bloom filter: 64-bit words in a block (a cache line), bits for each entry, and
#: the largest size (32 MB), which bounds what is sent to every task.
BLOCK_WORDS = 8
BITS_PER_ENTRY = 16
FILTER_BITS = 1 << 28

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in lower case and the path without query and fragment; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def possible_entries(host: str, path: str, labels: int, slashes: int) -> list[str]:
    """All entries of up to so many host labels and slashes that would fit, such as ``net/en/``."""
    ends, at = [], -1
    while len(ends) < slashes and (at := path.find("/", at + 1)) >= 0:
        ends.append(path[: at + 1])
    names = host.split(".") if ends else []
    return [".".join(names[-n:]) + end for n in range(1, min(len(names), labels) + 1) for end in ends]


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the words of its block, and one bit in each of them."""
    h = hashes.astype(np.uint64)[:, None]
    lanes = np.arange(BLOCK_WORDS, dtype=np.uint64)
    salts = (lanes * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(32)) % np.uint64(blocks) * np.uint64(BLOCK_WORDS) + lanes, np.uint64(1) << ((h * salts) >> np.uint64(58))


def _hashes(entries: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(e.encode()) for e in entries], dtype=np.uint64)


def blocked_filter(entries: DataFrame, count: int) -> np.ndarray:
    """The words of a blocked Bloom filter of the column ``rule``."""
    blocks = max(1, min(FILTER_BITS, count * BITS_PER_ENTRY) // (64 * BLOCK_WORDS))

    def bits(frames):
        for frame in frames:
            words, bit = _places(_hashes(frame["rule"].tolist()), blocks)
            yield pd.DataFrame({"word": words.ravel().astype(np.int64), "bits": bit.ravel().view(np.int64)})

    rows = entries.select("rule").mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    out = np.zeros(blocks * BLOCK_WORDS, np.int64)
    for row in rows.toLocalIterator():
        out[row.word] = row.bits
    return out.view(np.uint64)


def judge_urls(
    pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Give every URL the verdict of the longest listed entry that fits it.

    ``listed (rule, verdict)`` has entries like ``example.com/de/``: a host and
    a path that starts and ends with a slash. An entry fits its host and all
    subdomains, for paths that start with the entry's. An entry listed twice
    has the smaller verdict. URLs that no entry fits, NULL and malformed ones
    among them, get ``otherwise`` and a NULL ``rule``.

    One row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A Bloom filter of the entries goes to every task. Only URLs with a possible
    hit there reach the exact join; all others pass without a shuffle.
    """
    spark = pages.sparkSession
    entries = listed.where("rule is not null and verdict is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    entries = materialize(entries, scratch_path(spark, "listed-urls"))
    hosts = F.split(F.substring_index("rule", "/", 1), r"\.")
    count, labels, slashes = entries.agg(
        F.count("rule"), F.max(F.size(hosts)), F.max(F.size(F.split("rule", "/")) - 1)
    ).first()
    words = spark.sparkContext.broadcast(blocked_filter(entries, count))

    def look_up(batches):
        blocks = len(words.value) // BLOCK_WORDS
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column(1).to_pylist()]
            fits = [possible_entries(host, path, labels or 0, slashes or 0) for host, path in parts]
            at, bit = _places(_hashes([e for each in fits for e in each]), blocks)
            held = iter(((words.value[at] & bit) == bit).all(axis=1).tolist())
            columns = [
                batch.column(0),
                pa.array([host for host, _ in parts], pa.string()),
                pa.array([path for _, path in parts], pa.string()),
                pa.array([[e for e in each if next(held)] for each in fits], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "possible"])

    looked = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string")).mapInArrow(
        look_up, "page_id long, host string, path string, possible array<string>"
    )
    passed = looked.where(F.size("possible") == 0)
    hits = looked.where(F.size("possible") > 0).withColumn("row", F.monotonically_increasing_id())
    fitting = hits.withColumn("rule", F.explode("possible")).drop("possible").join(entries, "rule", "left")
    longest = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("size"), "rule", "verdict")))
    judged = fitting.groupBy("row", "page_id", "host", "path").agg(longest.alias("best"))
    return judged.select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    ).unionByName(
        passed.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of every crawled page's URL under the listed sites."""
    listed = spark.createDataFrame(LISTED, "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), listed)

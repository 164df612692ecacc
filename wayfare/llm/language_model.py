"""Score texts by a maximum-entropy language model trained on the corpus itself.

The model has one weight for every run of two and of three words in the
training texts, so it grows with them. The chance of a word after a context is
the distribution closest to that after the shorter context (the one of least
relative entropy) in which each word seen there has its smoothed frequency::

    p(w | context) = (n(context w) + PRIOR * p(w | shorter context)) / (n(context) + PRIOR)

This solution is exact, so the weights follow from counts and need no descent.
The shortest context is none, with the smoothed frequencies of single words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words that a task holds before it sends their counts on or forgets their hashes.
COUNTED_AT_ONCE = 300_000
#: Tokens that a task looks up at a time, and tokens for each block of the table of runs.
#: A run is asked for once in a chunk, so large ones save messages; they take about 400 MB in a task.
CHUNK = 3_000_000
BLOCK = 1_000_000
SMOOTHING = 0.5
#: How many sightings the chances after the shorter context are worth, for contexts of one and of two words.
PRIORS = (1000.0, 20.0)
END = b""
#: These stand before the first word of a text: one that the model learns from, and any other.
START, OTHER_START = np.uint64(1), np.uint64(2)
#: Bits of the hash of a word or a run. Two runs share a count with a chance of one in 10^15.
BITS = 50


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and one end."""
    return [*(text or b"").lower().split(), END]


def _hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def vocabulary(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """The number of tokens in all texts and of different ones; only hashes of the words are shuffled."""

    def run(batches):
        counts: Counter[bytes] = Counter()

        def sent():
            hashes = np.fromiter(map(_hash, counts), np.uint64, len(counts)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([None, *hashes], pa.int64()), pa.array([counts.total(), *[0] * len(counts)])], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield sent()
                    counts.clear()
        yield sent()

    partial = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "word long, n long")
    found = partial.groupBy("word").agg(F.sum("n").alias("n")).agg(F.sum("n").alias("n"), F.count("word").alias("words")).first()
    return found.n or 0, found.words


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers by their first, second and further bytes, which compress well when most are small."""
    return zlib.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _mixed(a: np.ndarray, b: np.ndarray, order: int) -> np.ndarray:
    x = (a * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order)) ^ (b + (a >> np.uint64(29)))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def runs_of_words(words: np.ndarray) -> np.ndarray:
    """Hashes of the one, two and three words that end at each place; a start stands before each text."""
    starts = words <= OTHER_START
    words = np.where(starts, START, words)
    before = np.where(starts, START, np.roll(words, 1))
    first = np.where(starts, START, np.roll(before, 1))
    two = _mixed(before, words, 2)
    return np.concatenate([_mixed(words, words, 1), two, _mixed(_mixed(first, before, 2), words, 3)]) >> np.uint64(64 - BITS)


def learnt_runs(words: np.ndarray) -> np.ndarray:
    """For every run, whether it stands in a text to learn from."""
    starts = np.flatnonzero(words <= OTHER_START)
    return np.tile(np.repeat(words[starts] == START, np.diff(starts, append=len(words))), 3)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
    """Ids of texts and the hashed words of all, each text after a start."""
    hashes: dict[bytes, int] = {}
    ids, words, size = [], [], 0
    for batch in batches:
        for doc_id, text, learn in zip(*(batch.column(k) for k in range(3))):
            own = tokens(text.as_py())
            if len(hashes) > COUNTED_AT_ONCE:
                hashes.clear()
            for word in set(own).difference(hashes):
                hashes[word] = _hash(word) >> (64 - BITS)
            ids.append(doc_id.as_py())
            words.append(np.array([START if learn.as_py() else OTHER_START]))
            words.append(np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own)))
            size += len(own)
            if size >= CHUNK:
                yield ids, np.concatenate(words)
                ids, words, size = [], [], 0
    if ids:
        yield ids, np.concatenate(words)


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text under the model and under plain word counts.

    The model is trained on the rows for which ``learn`` is true. One row per
    input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training
    texts hold), ``train_tokens``, ``base_score`` and ``score``. A NULL or empty
    text is one end. Without training texts all words are unknown.

    Tasks send the distinct runs of their texts to the blocks of a table, by hash;
    each block adds up the counts and sends back what other tasks have counted.
    """
    learn = F.coalesce(learn, F.lit(False))
    seen, different = vocabulary(docs.where(learn), text_col)
    all_words = float(np.log10(seen + SMOOTHING * (different + 1)))
    width = -(-(1 << BITS) // (seen // BLOCK + 1))
    schema = "chunk long, block long, ids array<long>, data binary, counts binary"

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["chunk", "block", "ids", "data", "counts"])

    def ask(batches):
        for k, (ids, words) in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 32) + k
            # The words themselves, numbered by frequency, travel in a block of their own.
            distinct, places, times = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            yield batch_of([(chunk, -1 - chunk, ids, _packed(distinct[order]), _packed(rank[places]))])
            del distinct, places, times, order, rank
            runs = np.sort((runs_of_words(words) << np.uint64(1)) | learnt_runs(words))
            keys = runs >> np.uint64(1)
            firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.add.reduceat(runs & np.uint64(1), firsts)
            keys = keys[firsts]
            blocks = keys // np.uint64(width)
            ends = np.append(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(keys))
            for start, end in zip(np.append(0, ends[:-1]), ends):
                steps = np.diff(keys[start:end], prepend=np.uint64(0))
                yield batch_of([(chunk, int(blocks[start]), None, _packed(steps), _packed(counts[start:end]))])

    def answer(table: pa.Table) -> pa.Table:
        if table["block"][0].as_py() < 0:
            return table
        keys = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in table["data"]]
        counts = np.concatenate([_unpacked(x.as_py()) for x in table["counts"]])
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(places, counts)[places]
        # The asking chunk knows its own counts, which is often all there is.
        found = np.split(sums - counts, np.cumsum([len(x) for x in keys])[:-1])
        rows = [(c, b, None, None, _packed(x)) for c, b, x in zip(table["chunk"].to_pylist(), table["block"].to_pylist(), found)]
        return pa.Table.from_batches([batch_of(rows)])

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # the words come first, then the counts in the order of the runs
        words = _unpacked(table["data"][0].as_py())[_unpacked(table["counts"][0].as_py()).astype(np.int64)]
        _, places = np.unique(runs_of_words(words), return_inverse=True)
        others = np.concatenate([_unpacked(x.as_py()) for x in table["counts"][1:]])
        sums = others + np.bincount(places, learnt_runs(words), len(others))
        one, two, three = sums[places].astype(float).reshape(3, -1)
        del places, sums
        base = np.log10(one + SMOOTHING) - all_words
        chance = 10**base
        for prior, run, context in ((PRIORS[0], two, one), (PRIORS[1], three, two)):
            chance = (run + prior * chance) / (np.roll(context, 1) + prior)
        starts = np.flatnonzero(words <= OTHER_START)
        real = words > OTHER_START
        sizes = np.add.reduceat(real.astype(np.int64), starts)
        known, plain, full = (np.add.reduceat(np.where(real, x, 0), starts) for x in (one > 0, base, np.log10(chance)))
        columns = [table["ids"][0].values, sizes, known.astype(np.int64), np.full(len(sizes), seen), plain, full]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), learn.alias("learn"))
    answers = texts.mapInArrow(ask, schema).groupBy("block").applyInArrow(answer, schema)
    return answers.groupBy("chunk").applyInArrow(
        combine, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their ids, that the model never learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 1


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, with a fifth held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scores = score(docs, ~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Pack tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.bpe import PIECES, TrieBpe
from wayfare.llm.word_ids import tokenizer_path

WINDOW = 1024
END_ID = 0
#: Tokens packed together. It bounds a task's memory; each such block has at most one short sequence.
BLOCK_TOKENS = 4_000_000
#: Common lengths that combinations of three start from, and steps of the solver.
COMMON_LENGTHS = 32
SOLVER_STEPS = 40


class TextIds:
    """Token ids of texts by the vocabulary file's own library, or a faster one with the same result."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        vocabulary = TrieBpe(path)
        merged = list(vocabulary.made)
        # The fast library takes a token's id for the rank of its merge.
        self.fast = merged == sorted(merged) and tiktoken.Encoding(
            "vocabulary", pat_str=PIECES.pattern, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.specials
        )

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return np.array(self.fast.encode(text, allowed_special="all"), "<u4")
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


def combinations_that_fill(counts: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths that add up to the window, 0 for none.

    ``counts[n]`` is the number of pieces of length ``n``. Pairs are complete;
    combinations of three have at least one of the commonest lengths.
    """
    window = len(counts)
    there = np.flatnonzero(counts[1:]) + 1
    pairs = np.stack([there, window - there, np.zeros_like(there)], axis=1)
    common = np.sort(there[np.argsort(-counts[there], kind="stable")][:COMMON_LENGTHS])
    a, b = (x.ravel() for x in np.meshgrid(common, there, indexing="ij"))
    rows = np.concatenate([pairs, np.stack([a, b, window - a - b], axis=1)])
    rows = np.sort(rows[(rows[:, 2] >= 0) & (rows[:, 1] < window)], axis=1)
    rows = np.unique(rows, axis=0)
    return rows[((counts[rows] > 0) | (rows == 0)).all(axis=1) & (rows.sum(axis=1) == window)]


def repeat_counts(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram.

    Multiplicative updates keep the solution non-negative and never raise the error.
    """
    target = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    times = np.ones(len(rows))
    wanted = target[rows].sum(axis=1)
    for _ in range(SOLVER_STEPS):
        used = np.bincount(rows.ravel(), np.repeat(times, rows.shape[1]), len(counts))
        used[0] = 0
        times *= wanted / np.maximum(used[rows].sum(axis=1), 1e-9)
    return times


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(piece, start, length)`` that use up pieces shorter than the window.

    Rounded combinations fill whole windows. What is left is packed greedily,
    largest first; where nothing fits a gap, the shortest piece is cut to fill
    it. So only the last sequence can be short.
    """
    counts = np.bincount(np.array(lengths, int), minlength=window)
    pieces = defaultdict(list)
    for k, length in enumerate(lengths):
        pieces[length].append(k)
    sequences = []
    rows = combinations_that_fill(counts)
    times = repeat_counts(rows, counts)
    for row in np.argsort(-times, kind="stable"):
        parts = [n for n in rows[row].tolist() if n]
        for _ in range(max(1, round(times[row]))):
            if any(len(pieces[n]) < parts.count(n) for n in parts):
                break
            sequences.append([(pieces[n].pop(), 0, n) for n in parts])

    left = sorted((n, k, 0) for n, each in pieces.items() if n for k in each)
    while left:
        sequence, gap = [], window
        while left and gap:
            at = bisect_right(left, (gap, len(lengths), 0)) - 1
            length, piece, start = left.pop(max(at, 0))
            if length > gap:
                insort(left, (length - gap, piece, start + gap))
                length = gap
            sequence.append((piece, start, length))
            gap -= length
        sequences.append(sequence)
    return sequences


_encoders: dict[str, TextIds] = {}


def _encoder(path: str) -> TextIds:
    if path not in _encoders:
        _encoders[path] = TextIds(path)
    return _encoders[path]


def _pack_block(block: list[tuple[int, np.ndarray]], window: int) -> Iterator[list[tuple[int, int, np.ndarray, int]]]:
    """Sequences of ``(doc_id, start, ids, doc_tokens)``: full windows first, then the documents' ends."""
    for doc_id, ids in block:
        for start in range(0, len(ids) - window + 1, window):
            yield [(doc_id, start, ids[start : start + window], len(ids))]
    for sequence in pack_lengths([len(ids) % window for _, ids in block], window):
        out = []
        for k, start, length in sequence:
            doc_id, ids = block[k]
            start += len(ids) - len(ids) % window
            out.append((doc_id, start, ids[start : start + length], len(ids)))
        yield out


def pack(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenise every text, add ``end_id`` and lay all ids into sequences of ``window`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (ids of the document
    before it), ``ids`` (little-endian 32-bit numbers), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each id lies
    in exactly one piece. A NULL or empty text is one end token. Repeated rows
    are packed each time.

    Every task packs what it reads, in blocks of ``block_tokens``, so nothing is
    shuffled, memory is bounded and a lost task repeats only its own sequences.
    """
    path = tokenizer_path(path)

    def run(batches):
        first = TaskContext.get().partitionId() << 33
        number = 0

        def rows(block):
            nonlocal number
            columns = [[] for _ in range(7)]
            for sequence in _pack_block(block, window):
                offset = 0
                for doc_id, start, ids, total in sequence:
                    for column, value in zip(columns, (doc_id, start, ids.tobytes(), len(ids), total, first + number, offset)):
                        column.append(value)
                    offset += len(ids)
                number += 1
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(_encoder(path).encode(text.as_py() or ""), np.array([end_id], "<u4"))
                block.append((doc_id.as_py(), ids))
                size += len(ids)
                if size >= block_tokens:
                    yield rows(block)
                    block, size = [], 0
        if block:
            yield rows(block)

    schema = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

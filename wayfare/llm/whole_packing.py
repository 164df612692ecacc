"""Pack whole documents into as few training sequences as possible.

Only a document longer than a sequence is cut. How the pieces go together is
solved once, by bin completion over the number of pieces of each length: that
histogram has one entry per length, whatever the size of the corpus, and a
filling found for one set of lengths is repeated as long as such pieces last.
The pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.packing import TextIds
from wayfare.llm.word_ids import tokenizer_path
from wayfare.session import materialize, scratch_path

WINDOW = 1024
END_ID = 2
#: Fillings compared at each step of the search, and steps before the best solution so far is taken.
FILLINGS = 40
STEPS = 20_000
#: Bits for a piece's rank among those of its length.
RANK_BITS = 44

Filling = tuple[int, ...]


def fewest_possible(counts: dict[int, int], window: int) -> int:
    """A bound that no packing can beat: long pieces need a sequence each, and the rest has to fit beside them."""
    sizes = np.zeros(window + 1)
    sizes[list(counts)] = list(counts.values())
    lengths = np.arange(window + 1)
    best = 0
    for small in range(window // 2 + 1):
        alone = sizes[window - small + 1 :].sum()
        halves = slice(window // 2 + 1, window - small + 1)
        free = (sizes[halves] * (window - lengths[halves])).sum()
        rest = slice(small, window // 2 + 1)
        more = max(0, (sizes[rest] * lengths[rest]).sum() - free)
        best = max(best, int(alone + sizes[halves].sum() + -(-more // window)))
    return best


def fillings(counts: dict[int, int], lengths: list[int], gap: int, top: int) -> Iterator[Filling]:
    """Ways to fill ``gap`` with pieces up to ``top``, longest first; one piece that fits exactly beats all others."""
    if gap <= top and counts.get(gap):
        yield (gap,)
        return
    fits = False
    for k in range(bisect_right(lengths, min(gap, top)) - 1, -1, -1):
        n = lengths[k]
        for times in range(min(counts[n], gap // n), 0, -1):
            fits = True
            for rest in fillings(counts, lengths, gap - n * times, n - 1):
                yield (n,) * times + rest
    if not fits:
        yield ()


def _undominated(found: list[Filling]) -> list[Filling]:
    """Leave out fillings whose pieces could each be swapped for one at least as long; least waste first."""
    kept: list[Filling] = []
    for filling in sorted(found, key=lambda f: (-sum(f), len(f))):
        if not any(len(k) >= len(filling) and all(a >= b for a, b in zip(k, filling)) for k in kept):
            kept.append(filling)
    return kept


def complete_bins(counts: dict[int, int], window: int = WINDOW) -> list[tuple[Filling, int]]:
    """Fillings and how often to use each, so that all pieces lie in as few sequences as the search finds.

    ``counts`` has the number of pieces of each length from 1 to ``window``.
    Depth first, the longest piece left gets its undominated fillings in turn,
    for all such pieces at once and then for a single one. A branch ends when
    it has wasted more than a solution better than the incumbent could afford.
    The first incumbent fills each gap with the longest piece that fits.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    total = sum(n * c for n, c in left.items())
    bound = fewest_possible(left, window)

    def repeats(filling: Filling) -> int:
        return min(left[n] // times for n, times in Counter(filling).items())

    def use(filling: Filling, times: int) -> None:
        for n in filling:
            left[n] -= times

    def around_longest(most: int) -> list[Filling]:
        """The first fillings around the longest piece that is left."""
        lengths = sorted(n for n, c in left.items() if c)
        top = lengths[-1]
        use((top,), 1)
        found = _undominated(list(islice(fillings(left, lengths, window - top, top), most)))
        use((top,), -1)
        return [(top, *filling) for filling in found]

    def best_fit() -> list[tuple[Filling, int]]:
        plan = []
        while any(left.values()):
            (filling,) = around_longest(1)
            plan.append((filling, repeats(filling)))
            use(*plan[-1])
        for filling, times in plan:
            use(filling, -times)
        return plan

    def choices() -> Iterator[tuple[Filling, int]]:
        often = [(f, repeats(f)) for f in around_longest(FILLINGS)]
        return iter(often + [(f, 1) for f, times in often if times > 1])

    best = best_fit()
    size = sum(times for _, times in best)
    if size == bound:
        return best
    plan: list[tuple[Filling, int]] = []
    waste, open_choices = 0, [choices()]
    for _ in range(STEPS):
        choice = next(open_choices[-1], None)
        if choice is None:
            open_choices.pop()
            if not open_choices:
                break
        else:
            use(*choice)
            plan.append(choice)
            waste += (window - sum(choice[0])) * choice[1]
            if waste <= (size - 1) * window - total:
                if any(left.values()):
                    open_choices.append(choices())
                    continue
                best, size = list(plan), sum(times for _, times in plan)
                if size == bound:
                    break
        filling, times = plan.pop()
        waste -= (window - sum(filling)) * times
        use(filling, -times)
    return best


class Places:
    """Where a piece lies, by its length and its rank among the pieces of that length."""

    def __init__(self, plan: list[tuple[Filling, int]]):
        rows, passed, sequence = [], defaultdict(int), 0
        for filling, times in plan:
            offset = 0
            for n, each in Counter(filling).items():
                rows.append((n << RANK_BITS | passed[n], sequence, each, offset))
                passed[n] += each * times
                offset += n * each
            sequence += times
        self.keys, self.sequences, self.each, self.offsets = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def __call__(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = lengths << RANK_BITS | ranks
        at = np.searchsorted(self.keys, keys, "right") - 1
        sequences, nth = np.divmod(keys - self.keys[at], self.each[at])
        return self.sequences[at] + sequences, self.offsets[at] + nth * lengths


@cache
def _encoder(path: str) -> TextIds:
    return TextIds(path)


def cut_pieces(docs: DataFrame, path: str, id_col: str, text_col: str, window: int, end_id: int) -> DataFrame:
    """The documents' token ids, cut only where they exceed ``window``.

    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """

    def run(batches):
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            columns = [[] for _ in range(8)]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(_encoder(path).encode(text.as_py() or ""), np.array([end_id], "<u4"))
                ends = range(len(ids) % window or window, len(ids) + 1, window)
                for piece, end in enumerate(ends):
                    start = max(0, end - window) if piece else 0
                    part = ids[start:end].tobytes()
                    row = (doc_id.as_py(), piece, start, end - start, part, zlib.crc32(part), task, seen[end - start])
                    seen[end - start] += 1
                    for column, value in zip(columns, row):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, task long, nth long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def pack_whole(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise every text, add ``end_id`` and lay the documents whole into few sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian 32-bit numbers),
    ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence. A document
    longer than ``window`` has a shorter first piece and full ones after it. A
    NULL or empty text is one end token; repeated rows are packed each time; an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    pieces = materialize(
        cut_pieces(docs, tokenizer_path(path), id_col, text_col, window, end_id), scratch_path(spark, "whole-pieces")
    )
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per length.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(complete_bins(counts, window))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        sequences, offsets = places(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    passed = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("passed"))
    return (
        pieces.join(passed, ["length", "task"])
        .withColumn("place", place("length", F.col("passed") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")
    )


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the fewest sequences found, with a checksum of its ids."""
    return pack_whole(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("ids")

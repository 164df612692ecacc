"""Mine collocations: phrases far more frequent than chance would put their parts together.

Words get ids by frequency, and a phrase of two words is a pair of ids. Pairs
that are frequent get ids of their own, so a phrase of three words is again a
pair, of the phrases that begin at its first and its second word. A rare part
makes the whole rare, so each round only looks at what the one before has left.

Texts are held in chunks of one language. A task counts the pairs of a chunk in
tiles of the id plane: crowded tiles by direct address in a dense array, the
others as sorted coordinates. The counts go to blocks, by a hash of the pair, as
packed arrays. Each block adds up what all chunks send, ranks its frequent pairs
and answers each chunk with their ranks, so no task ever needs all of them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.language_model import _packed, _unpacked
from wayfare.session import materialize, remove_path, scratch_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: Words in a chunk; it bounds a task's memory.
CHUNK = 2_000_000
#: Words of the corpus for each block that counts are added up in; it bounds a task's memory too.
BLOCK = 2_000_000
#: Ids on a tile's side, and pairs from which on a tile is dense.
TILE = 2048
DENSE = TILE * TILE // 16
#: Groups that a language's phrases are ranked in before the best of each are ranked together.
RANKED_APART = 1024

#: Ends a piece of text; no UTF-8 text has this byte.
BREAK = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def words_and_breaks(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and ``BREAK`` wherever a phrase cannot go on."""
    return [*(text or b"").lower().translate(_BREAKS).replace(BREAK, b" " + BREAK + b" ").split(), BREAK]


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ``a, b`` with their counts, and for every given pair which of them it is."""
    first, second, times, which = [], [], [], np.empty(len(a), np.int32)
    found = 0

    def add(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> None:
        nonlocal found
        first.append(x), second.append(y), times.append(n)
        found += len(n)

    columns, column = np.unique(a // TILE, return_inverse=True)
    rows, row = np.unique(b // TILE, return_inverse=True)
    _, tile, sizes = np.unique(column * len(rows) + row, return_inverse=True, return_counts=True)
    for dense in np.flatnonzero(sizes >= DENSE):
        inside = np.flatnonzero(tile == dense)
        x, y = a[inside], b[inside]
        cells = np.bincount(x % TILE * TILE + y % TILE, minlength=TILE * TILE)
        there = np.flatnonzero(cells)
        numbers = np.zeros(TILE * TILE, np.int32)
        numbers[there] = found + np.arange(len(there))
        which[inside] = numbers[x % TILE * TILE + y % TILE]
        add(x[0] // TILE * TILE + there // TILE, y[0] // TILE * TILE + there % TILE, cells[there])
    rest = np.flatnonzero(sizes[tile] < DENSE)
    xs, x = np.unique(a[rest], return_inverse=True)
    ys, y = np.unique(b[rest], return_inverse=True)
    pairs, at, n = np.unique(x * max(1, len(ys)) + y, return_inverse=True, return_counts=True)
    which[rest] = found + at
    add(xs[pairs // max(1, len(ys))], ys[pairs % max(1, len(ys))], n)
    return np.concatenate(first), np.concatenate(second), np.concatenate(times), which


CHUNKS = "lang string, chunk long, size long, sequence binary, words binary"
COUNTS = "lang string, chunk long, block long, words binary, a binary, b binary, n binary"
ANSWERS = "lang string, chunk long, block long, ranks binary, id long, word binary, a long, b long, n long"
_KINDS = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _table(schema: str, **columns) -> pa.Table:
    """A table with the columns of ``schema``; one value stands for all rows, and a missing column is NULL."""
    size = max((len(x) for x in columns.values() if isinstance(x, (list, np.ndarray, pa.Array))), default=1)
    fields = [field.split() for field in schema.split(", ")]
    values = [columns.get(name) for name, _ in fields]
    arrays = []
    for value, (_, kind) in zip(values, fields):
        if isinstance(value, pa.Array):
            arrays.append(value.cast(_KINDS[kind]))
        elif isinstance(value, (list, np.ndarray)):
            arrays.append(pa.array(value, _KINDS[kind]))
        else:
            arrays.append(pa.repeat(pa.scalar(value, _KINDS[kind]), size))
    return pa.table(arrays, [name for name, _ in fields])


def chunks_of_words(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Texts as sequences of numbers, 0 for a break, and the distinct words that the numbers from 1 on stand for.

    The words of a chunk are in the order of their checksums, so that those of a block are neighbours.
    """

    def run(batches):
        task, made = TaskContext.get().partitionId(), count()
        held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        size = 0

        def chunks():
            for lang, (numbers, sequences) in held.items():
                words = list(numbers)[1:]
                order = np.argsort(_checksums(words), kind="stable")
                places = np.zeros(len(words) + 1, np.int64)
                places[order + 1] = np.arange(1, len(words) + 1)
                sequence = places[np.concatenate(sequences)]
                joined = zlib.compress(b" ".join(words[k] for k in order), 1)
                row = {"size": np.count_nonzero(sequence), "sequence": _packed(sequence), "words": joined}
                if words:
                    yield from _table(CHUNKS, lang=lang, chunk=task << 32 | next(made), **row).to_batches()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, sequences = held.setdefault(lang, (defaultdict(count(1).__next__, {BREAK: 0}), []))
                words = words_and_breaks(text.as_py())
                sequences.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= CHUNK:
                    yield from chunks()
                    held.clear()
                    size = 0
        yield from chunks()

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, CHUNKS)


def _checksums(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _parts(blocks: np.ndarray) -> list[slice]:
    """Where each block starts and ends in a sorted array of blocks."""
    ends = np.append(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks))
    return [slice(start, end) for start, end in zip([0, *ends[:-1]], ends) if end > start]


def _word_counts(blocks: int, lang: str, chunk: int, sequence: np.ndarray, words: bytes) -> pa.Table:
    """A chunk's distinct words and their counts, one row for each block."""
    words = zlib.decompress(words).split(b" ")
    n = np.bincount(sequence, minlength=len(words) + 1)[1:]
    block = _checksums(words) * np.uint64(blocks) >> np.uint64(32)
    parts = _parts(block)
    sent = [zlib.compress(b" ".join(words[part]), 1) for part in parts]
    return _table(COUNTS, lang=lang, chunk=chunk, block=[int(block[x.start]) for x in parts], words=sent, n=[_packed(n[x]) for x in parts])


def _pairs(sequence: np.ndarray, blocks: int) -> tuple[np.ndarray, ...]:
    """The distinct pairs of neighbours in a sequence, by block, and where each pair of neighbours is and which it is."""
    both = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    a, b, n, which = count_pairs(sequence[both], sequence[both + 1])
    mixed = (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    block = (mixed ^ (mixed >> np.uint64(32))) % np.uint64(blocks)
    order = np.lexsort((b, a, block))
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return block[order], a[order], b[order], n[order], both, places[which]


def _pair_counts(blocks: int, lang: str, chunk: int, sequence: np.ndarray, words: None) -> pa.Table:
    """A chunk's distinct pairs and their counts, one row for each block."""
    block, a, b, n, _, _ = _pairs(sequence, blocks)
    parts = _parts(block)
    sent = {"a": [_packed(np.diff(a[x], prepend=0)) for x in parts], "b": [_packed(b[x]) for x in parts], "n": [_packed(n[x]) for x in parts]}
    return _table(COUNTS, lang=lang, chunk=chunk, block=[int(block[x.start]) for x in parts], **sent)


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [_unpacked(x.as_py()).astype(np.int64) for x in column]


def _add_up(table: pa.Table, blocks: int, min_count: int) -> pa.Table:
    """What is frequent in a block, with its id and count, and for each chunk the ranks of all it has sent, 0 if rare.

    Ids rise as frequencies fall, and those of different blocks differ.
    """
    counts = _numbers(table["n"])
    if table["words"].null_count:
        a, b = np.concatenate([np.cumsum(x) for x in _numbers(table["a"])]), np.concatenate(_numbers(table["b"]))
        seconds, second = np.unique(b, return_inverse=True)
        pairs, at = np.unique(a * len(seconds) + second, return_inverse=True)
    else:
        sent = pa.concat_arrays([pa.array(zlib.decompress(x.as_py()).split(b" "), pa.large_binary()) for x in table["words"]])
        coded = sent.dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy()
    total = np.zeros(at.max(initial=-1) + 1, np.int64)
    np.add.at(total, at, np.concatenate(counts))
    often = np.flatnonzero(total >= min_count)
    often = often[np.argsort(-total[often], kind="stable")]
    ranks = np.zeros(len(total), np.int64)
    ranks[often] = np.arange(1, len(often) + 1)
    lang, block = table["lang"][0].as_py(), table["block"][0].as_py()
    if table["words"].null_count:
        keys = {"a": pairs[often] // len(seconds), "b": seconds[pairs[often] % len(seconds)]}
    else:
        keys = {"word": words.take(pa.array(often))}
    found = _table(ANSWERS, lang=lang, id=_ids(ranks[often], block, blocks), n=total[often], **keys)
    answers = [_packed(x) for x in np.split(ranks[at], np.cumsum([len(x) for x in counts])[:-1])]
    return pa.concat_tables([found, _table(ANSWERS, lang=lang, chunk=table["chunk"].combine_chunks(), block=block, ranks=answers)])


def _ids(ranks: np.ndarray, block: int, blocks: int) -> np.ndarray:
    """Ids from 1 on of a block's ranks; 0 stays 0."""
    return np.where(ranks > 0, (ranks - 1) * blocks + block + 1, 0)


def _renumber(chunk: pa.Table, answers: pa.Table, blocks: int, pairs: bool) -> pa.Table:
    """The chunk as a sequence of the ids of its frequent words or pairs; others are 0, of which one in a row is enough."""
    sequence = _unpacked(chunk["sequence"][0].as_py()).astype(np.int64)
    answers = answers.sort_by("block")
    ids = np.concatenate([np.zeros(1, np.int64), *(_ids(x, block, blocks) for x, block in zip(_numbers(answers["ranks"]), answers["block"].to_pylist()))])
    if pairs:
        *_, both, which = _pairs(sequence, blocks)
        sequence = np.zeros_like(sequence)
        sequence[both] = which + 1
    found = ids[sequence]
    found = found[(found > 0) | (np.append(0, found[:-1]) > 0)]
    return _table(CHUNKS, lang=chunk["lang"][0].as_py(), chunk=chunk["chunk"][0].as_py(), size=len(found), sequence=_packed(found))


def count_in_blocks(chunks: DataFrame, blocks: int, min_count: int, counts: Callable[..., pa.Table]) -> DataFrame:
    """Add up what ``counts`` finds in every chunk: the frequent ones with their ids, and an answer to each chunk."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sequence = _unpacked(row["sequence"]).astype(np.int64)
                yield from counts(blocks, row["lang"], row["chunk"], sequence, row["words"]).to_batches()

    sent = chunks.select("lang", "chunk", "sequence", "words").mapInArrow(ask, COUNTS)
    return sent.groupBy("lang", "block").applyInArrow(lambda table: _add_up(table, blocks, min_count), ANSWERS)


def with_ids(chunks: DataFrame, answers: DataFrame, blocks: int, pairs: bool) -> DataFrame:
    """Every chunk as a sequence of the ids of its frequent words or, with ``pairs``, of its frequent pairs."""

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _renumber(chunk, answers, blocks, pairs)

    ranks = answers.where("chunk is not null").select("chunk", "block", "ranks")
    return chunks.select("lang", "chunk", "sequence").groupBy("chunk").cogroup(ranks.groupBy("chunk")).applyInArrow(run, CHUNKS)


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Phrases of two to ``max_words`` words found ``min_count`` times or more in a language, with their cohesion.

    One row per phrase: ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its two parts), ``n`` (words of the language) and ``score``,
    ``1000 * a * n / (l * r)`` rounded down. Of all cuts into two parts the one
    with the lowest score counts, and of equal ones the first. Phrases that
    only occur inside a longer one are left out.

    Texts are split at white space and at ``.,;:!?`` and line breaks, which no
    phrase crosses; A-Z count as a-z. Texts without a language are ``und``;
    NULL and empty texts have no words. Repeated rows count each time.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "phrases")

    chunks = materialize(chunks_of_words(docs, lang_col, text_col), f"{scratch}/chunks-1")
    words_of = materialize(chunks.groupBy("lang").agg(F.sum("size").alias("n")), f"{scratch}/words")
    blocks = (words_of.agg(F.sum("n")).first()[0] or 0) // BLOCK + 1
    answers = materialize(count_in_blocks(chunks, blocks, min_count, _word_counts), f"{scratch}/answers-1")
    each = F.array("n")
    shorter = materialize(
        answers.where("id is not null").select("lang", "id", F.array("word").alias("words"), each.alias("firsts"), each.alias("lasts")),
        f"{scratch}/phrases-1",
    )
    levels = []
    for size in range(2, max_words + 1):
        chunks = materialize(with_ids(chunks, answers, blocks, pairs=size > 2), f"{scratch}/chunks-{size}")
        for used in ("chunks", "answers"):
            remove_path(spark, f"{scratch}/{used}-{size - 1}")
        answers = materialize(count_in_blocks(chunks, blocks, min_count, _pair_counts), f"{scratch}/answers-{size}")
        left = shorter.select("lang", F.col("id").alias("a"), F.col("words").alias("start"), "firsts")
        right = shorter.select("lang", F.col("id").alias("b"), F.array(F.element_at("words", -1)).alias("end"), "lasts")
        shorter = materialize(
            answers.where("id is not null")
            .select("lang", "id", "a", "b", "n")
            .join(left, ["lang", "a"])
            .join(right, ["lang", "b"])
            .select(
                "id", "a", "b", "lang", F.concat("start", "end").alias("words"),
                F.concat("firsts", each).alias("firsts"), F.concat("lasts", each).alias("lasts"),
            ),
            f"{scratch}/phrases-{size}",
        )
        levels.append(shorter)
    for used in ("chunks", "answers"):
        remove_path(spark, f"{scratch}/{used}-{max_words}")

    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        phrases = level.withColumn("n", F.element_at("firsts", -1))
        if longer is not None:
            times = F.element_at("firsts", -1).alias("inside")
            around = longer.select("lang", F.col("a").alias("id"), times).unionByName(longer.select("lang", F.col("b").alias("id"), times))
            most = around.groupBy("lang", "id").agg(F.max("inside").alias("inside"))
            phrases = phrases.join(most, ["lang", "id"], "left").where("inside is null or inside < n").drop("inside")
        kept.append(phrases.select("lang", "words", "firsts", "lasts", F.col("n").alias("a")))
    phrases = kept[0]
    for level in kept[1:]:
        phrases = phrases.unionByName(level)
    # Products of counts can pass 64 bits, so they are decimals.
    cuts = F.expr(
        """array_min(transform(sequence(1, size(words) - 1), k -> struct(
            (1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))
                div (cast(firsts[k - 1] as decimal(18, 0)) * cast(lasts[size(words) - k - 1] as decimal(18, 0))) as score,
            k, firsts[k - 1] as l, lasts[size(words) - k - 1] as r)))"""
    )
    text = F.array_join(F.transform("words", lambda w: w.cast("string")), " ")
    return (
        phrases.join(words_of, "lang")
        .withColumn("cut", cuts)
        .select("lang", text.alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    )


def strongest(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language by score, then occurrences, then phrase, with their ``rank`` from 1.

    The best of many groups are ranked first, so that no task ranks all phrases of a language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    apart = F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))
    together = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return phrases.withColumn("rank", apart).where(F.col("rank") <= top).withColumn("rank", together).where(F.col("rank") <= top)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    found = strongest(mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

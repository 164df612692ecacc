"""Statistics of a document's text that tell prose from junk."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = (".", "!", "?")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "log_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share", "distinct_share",
    "capital_share", "digit_share", "exclamations_per_word", "stops_per_word", "words_per_line", "top_word_share",
]


def text_stats(text: str | None) -> tuple[list[int], list[float]]:
    """The counts ``COUNTS`` and the features ``FEATURES`` of a whole text; all 0 without words.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line; ``n_repeat_words`` the words that lie in
    a run of three words found twice or more in the text.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        found = Counter(runs)
        end = 0  # of the words counted so far
        for k, run in enumerate(runs):
            if found[run] > 1:
                repeated += k + 3 - max(end, k)
                end = k + 3
    distinct = Counter(words)
    features = [
        np.log1p(n),
        word_chars / n,
        symbols / n,
        dup_lines / len(lines),
        repeated / n,
        len(distinct) / n**0.8,
        (len(data) - len(data.translate(None, CAPITALS))) / word_chars,
        (len(data) - len(data.translate(None, DIGITS))) / word_chars,
        text.count("!") / n,
        sum(map(text.count, STOPS)) / n,
        np.log1p(n / len(lines)),
        max(distinct.values()) / n,
    ]
    return [n, word_chars, symbols, dup_lines, repeated], features


def with_text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the counts and the array ``features`` of every row; a NULL text counts as empty."""

    def run(batches):
        for batch in batches:
            stats = [text_stats(t.as_py()) for t in batch.column(1)]
            counts = np.array([c for c, _ in stats], np.int64).reshape(-1, len(COUNTS))
            features = pa.array([f for _, f in stats], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T), features], ["doc_id", *COUNTS, "features"]
            )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def labelled_features(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, to fit a classifier on.

    The sample is the same for the same ids, whatever their order. Rows without
    a label or an id are left out, as are labels without a document.
    """
    rows = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label_col).alias("label"))
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows ids and labels: small enough for every task.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id", "left_semi")
    found = with_text_stats(texts).select("doc_id", "features").join(F.broadcast(sample), "doc_id").select("features", "label").toPandas()
    return np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES)), found["label"].to_numpy(float)

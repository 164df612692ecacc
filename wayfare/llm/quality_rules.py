"""Keep or reject documents by boosted trees over statistics of their texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_stats import COUNTS, FEATURES, labelled_features, text_stats

#: Labelled documents to learn from at most.
MAX_LABELLED = 20_000
TREES = 60
DEPTH = 3
RATE = 0.2
BINS = 64
MIN_WEIGHT = 2.0
#: More of these never makes a document better.
FALLING = {"symbols_per_word", "dup_line_share", "repeat_share", "exclamations_per_word", "top_word_share"}
#: Reject only documents that are more likely bad than good.
KEEP_FROM = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass
class Trees:
    """Trees of one depth as arrays: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float = 0.0

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The chance that each row is good."""
        total = np.full(len(features), self.start)
        rows = np.arange(len(features))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(features), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(features: np.ndarray, good: np.ndarray, falling: np.ndarray) -> Trees:
    """Boost trees on logistic loss; the chance never rises with a feature marked ``falling``.

    Splits are sought between quantiles of each feature. Where a falling feature
    is split, the middle of both sides' values bounds all that grows below them.
    Without rows of both kinds every document gets the same chance.
    """
    nodes = 2 ** (DEPTH + 1) - 1
    model = Trees(np.zeros((TREES, nodes), int), np.full((TREES, nodes), np.inf), np.zeros((TREES, nodes)))
    if len(set(good.tolist())) < 2:
        model.start = 1.0 if good.all() else -1.0
        return model
    model.start = float(np.log(good.mean() / (1 - good.mean())))
    cuts = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, f], features[:, f]) for f in range(features.shape[1])], axis=1)
    total = np.full(len(good), model.start)

    def step(g, h, low, high):
        return np.clip(g / (h + 1), low, high)

    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        grad, weight = good - chance, chance * (1 - chance)
        todo = [(0, 0, np.arange(len(good)), -np.inf, np.inf)]
        while todo:
            node, depth, rows, low, high = todo.pop()
            g, h = grad[rows].sum(), weight[rows].sum()
            model.value[tree, node] = RATE * step(g, h, low, high)
            if depth == DEPTH:
                total[rows] += model.value[tree, node]
                continue
            best = (1e-6, None)
            for f in range(features.shape[1]):
                left_g = np.bincount(bins[rows, f], grad[rows], BINS).cumsum()[:-1]
                left_h = np.bincount(bins[rows, f], weight[rows], BINS).cumsum()[:-1]
                a, b = step(left_g, left_h, low, high), step(g - left_g, h - left_h, low, high)
                gain = a * left_g - a * a * (left_h + 1) / 2 + b * (g - left_g) - b * b * (h - left_h + 1) / 2
                gain -= (whole := step(g, h, low, high)) * g - whole * whole * (h + 1) / 2
                gain[(left_h < MIN_WEIGHT) | (h - left_h < MIN_WEIGHT) | (falling[f] & (a < b))] = 0
                if (k := int(gain.argmax())) >= 0 and gain[k] > best[0]:
                    best = (gain[k], (f, k, (a[k] + b[k]) / 2))
            if best[1] is None:  # all rows go on to the left
                todo.append((2 * node + 1, depth + 1, rows, low, high))
                continue
            f, k, middle = best[1]
            model.feature[tree, node], model.cut[tree, node] = f, cuts[k, f]
            right = bins[rows, f] > k
            bounds = ((middle, high), (low, middle)) if falling[f] else ((low, high), (low, high))
            todo.append((2 * node + 1, depth + 1, rows[~right], *bounds[0]))
            todo.append((2 * node + 2, depth + 1, rows[right], *bounds[1]))
    return model


def learn_rules(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees that tell ``labels.quality`` from the statistics of at most ``MAX_LABELLED`` documents."""
    return fit_trees(*labelled_features(docs, labels, "quality", MAX_LABELLED), np.isin(FEATURES, list(FALLING)))


def apply_rules(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of every text, whether it fails the plain limits, and whether it is kept.

    One row per input row: ``doc_id``, the counts of ``text_stats``,
    ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than half of them
    in repeated runs), ``chance`` of being good, and ``kept``. NULL and empty
    texts have no words and so fail.
    """

    def run(batches):
        for batch in batches:
            stats = [text_stats(t.as_py()) for t in batch.column(1)]
            counts = np.array([c for c, _ in stats], np.int64).reshape(-1, len(COUNTS))
            chance = model.chances(np.array([f for _, f in stats], float).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in counts.T), pa.array(chance)], names)

    names = ["doc_id", *COUNTS, "chance"]
    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, chance double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
        .mapInArrow(run, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= KEEP_FROM))
    )


def keep_good_documents(docs: DataFrame, model: Trees, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``apply_rules`` keeps, with all their columns and no shuffle."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        counts, features = zip(*map(text_stats, texts)) if len(texts) else ((), ())
        counts = np.array(counts, np.int64).reshape(-1, len(COUNTS))
        passed = (counts[:, 0] >= MIN_WORDS) & (100 * counts[:, 4] <= MAX_REPEATED_PERCENT * counts[:, 0])
        return pd.Series(passed & (model.chances(np.array(features, float).reshape(-1, len(FEATURES))) >= KEEP_FROM))

    return docs.where(good(F.col(text_col).cast("string")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return apply_rules(docs, learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))

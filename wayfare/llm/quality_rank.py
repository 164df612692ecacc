"""Quality scores of documents, learnt from pairs of better and worse ones."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_stats import labelled_features, text_stats
from wayfare.session import materialize, scratch_path

#: Labelled documents to learn from at most, pairs drawn from them, and the penalty on weights.
MAX_LABELLED = 20_000
PAIRS = 100_000
PENALTY = 1e-3
#: The score from which a document counts as good.
GOOD_FROM = 0.7
RANKS = 100_000


@dataclass
class Ranking:
    """Weights of a Bradley-Terry model over document features."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Standardised features and how far each lies above and below the usual."""
        z = np.clip((features - self.middle) / self.spread, -8, 8)
        return np.concatenate([z, np.maximum(np.abs(z) - 1, 0), np.maximum(z - 2, 0)], axis=1)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, and ``GOOD_FROM`` exactly at the threshold."""
        shift = np.log(GOOD_FROM / (1 - GOOD_FROM))
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.threshold + shift, -500, 500)))


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 42) -> Ranking:
    """Learn from random pairs of a good and a bad document which of two is better.

    The chance that ``a`` beats ``b`` is the logistic function of the difference
    of their strengths, so the loss is logistic on feature differences. The
    threshold is the quantile of the strengths at the share of bad documents.
    Without documents of both kinds all get the same score.
    """
    size = features.shape[1]
    if len(set(good.tolist())) < 2:
        return Ranking(np.zeros(size), np.ones(size), np.zeros(3 * size))
    usual = features[good == 1]
    spread = np.maximum(usual.std(axis=0), 0.05 * features.std(axis=0))
    model = Ranking(usual.mean(axis=0), np.where(spread > 0, spread, 1), np.zeros(3 * size))
    draw = np.random.default_rng(seed)
    x = model.inputs(features)
    better, worse = (draw.choice(np.flatnonzero(good == k), pairs) for k in (1, 0))
    difference = x[better] - x[worse]
    for _ in range(15):  # Newton's method
        beats = 1 / (1 + np.exp(-np.clip(difference @ model.weights, -500, 500)))
        slope = difference.T @ (1 - beats) / pairs - PENALTY * model.weights
        curve = (difference * (beats * (1 - beats))[:, None]).T @ difference / pairs + PENALTY * np.eye(x.shape[1])
        model.weights = model.weights + np.linalg.solve(curve, slope)
    model.threshold = float(np.quantile(x @ model.weights, np.mean(good == 0)))
    return model


def set_threshold(model: Ranking, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Ranking:
    """Take the threshold from all labelled documents, however few the model was fitted on.

    It is the quantile of their strengths at their share of bad documents, with
    a rank error of at most one in ``RANKS``. Without any, it stays as it is.
    """

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        return pd.Series(model.strengths(np.array([text_stats(t)[1] for t in texts], float).reshape(len(texts), -1)))

    rows = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    found = docs.select(F.col(id_col).alias("doc_id"), strength(F.col(text_col).cast("string")).alias("strength"))
    found = materialize(found.join(rows, "doc_id").select("strength", "label"), scratch_path(docs.sparkSession, "strengths"))
    bad = found.agg(F.avg((F.col("label") == 0).cast("int"))).first()[0]
    if bad is None:
        return model
    return replace(model, threshold=found.agg(F.percentile_approx("strength", F.lit(bad), F.lit(RANKS))).first()[0])


def rank_quality(docs: DataFrame, model: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row, from the whole text alone.

    NULL and empty texts have the score of a text without words.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_stats(t)[1] for t in texts], float).reshape(len(texts), -1)))

    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col).cast("string")).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out to judge the scores by."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    model = fit_ranking(*labelled_features(docs, labels, "quality", MAX_LABELLED))
    model = set_threshold(model, docs, labels)
    return rank_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )

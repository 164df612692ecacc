"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before has kept and gives them on
with the same columns; the last gives the pieces of the training sequences.

NULL and empty texts have no words, so the quality rules reject them. An empty
table gives an empty table. Columns that a stage does not use pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.exact_dedup import drop_copies
from wayfare.llm.packing import pack
from wayfare.llm.personal_data import learn_spans, mask_personal_data, with_candidates
from wayfare.llm.quality_rules import keep_good_documents, learn_rules
from wayfare.llm.simhash import drop_near_duplicates
from wayfare.session import materialize, remove_path, scratch_path


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; they are learnt from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good_documents(docs, learn_rules(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; a row that is there several times counts as a copy."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    weights = learn_spans(with_candidates(docs.select("text")))
    return mask_personal_data(docs, weights).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' token ids into sequences of one length."""
    return pack(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored until the next one's is."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        docs = materialize(stage(spark, docs, tables_dir), path)
        if before:
            remove_path(spark, before)
        before = path
    return docs

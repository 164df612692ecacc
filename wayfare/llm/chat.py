"""Render conversations for training, once from each participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Whoever speaks under these names gives instructions and takes no part.
INSTRUCTORS = ("system",)
NOBODY = "unknown"
#: Turns in a block. A task handles whole blocks, so one long conversation spreads over tasks.
TURNS_AT_ONCE = 256
#: Turns without a number are in a block with those that begin with the same characters.
SAME_START = 20


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. In
    a rendering, the participant's own turns read ``<|assistant|>``, those of
    others ``<|user|>`` with the speaker's name, and instructions ``<|system|>``.
    Only the participant's own words are trained on.

    One row per participant and turn, so that no dialogue has to fit into one
    row: ``conv_id``, ``speaker``, ``turn``, ``rendered`` (the turn's part of the
    dialogue), ``start`` (characters of the dialogue before it), ``train_start``
    and ``train_end`` (the part to train on, NULL in others' turns). Parts are
    in order of ``start``: by turn, then role and text; repeated rows repeat.
    A turn without a role is by ``unknown``, a NULL text is empty, and turns
    without a conversation are left out, as are dialogues of instructions only.
    """
    numbered = F.col("turn").isNotNull()
    block = F.struct(
        numbered.alias("numbered"),
        F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(0)).alias("part"),
        F.when(numbered, "").otherwise(F.col("role")).alias("role"),
        F.when(numbered, "").otherwise(F.substring("text", 1, SAME_START)).alias("text"),
    )
    said = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit(NOBODY)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("block", block)
    )
    own, instruction = F.col("role") == F.col("speaker"), F.col("role").isin(*INSTRUCTORS)
    header = (
        F.when(instruction, "<|system|>\n")
        .when(own, "<|assistant|>\n")
        .otherwise(F.concat(F.lit("<|user|>\n"), "role", F.lit(": ")))
    )
    # Where a block starts follows from the lengths alone; the texts are shuffled once, to their blocks.
    lengths = said.groupBy("conv_id", "block", "role").agg(F.count(F.lit(1)).alias("turns"), F.sum(F.length("text") + 1).alias("chars"))
    speakers = lengths.where(~instruction).select("conv_id", F.col("role").alias("speaker")).distinct()
    before = Window.partitionBy("conv_id", "speaker").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lengths.join(speakers, "conv_id")
        .groupBy("conv_id", "speaker", "block")
        .agg(F.sum(F.col("chars") + F.col("turns") * F.length(header)).alias("size"))
        .select("conv_id", "speaker", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("passed"))
    )
    within = Window.partitionBy("conv_id", "block", "speaker").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("start") + F.length("header")
    return (
        said.join(blocks.hint("merge"), ["conv_id", "block"])
        .withColumn("header", header)
        .withColumn("rendered", F.concat("header", "text", F.lit("\n")))
        .withColumn("start", F.col("passed") + F.coalesce(F.sum(F.length("rendered")).over(within), F.lit(0)))
        .select(
            "conv_id",
            "speaker",
            "turn",
            "rendered",
            "start",
            F.when(own, words).alias("train_start"),
            F.when(own, words + F.length("text")).alias("train_end"),
        )
    )


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))

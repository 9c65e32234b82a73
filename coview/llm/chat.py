"""Dialogues rendered from each participant's view.

For every participant the whole dialogue is written with that speaker as the
assistant and everybody else as a named user; only what the speaker says is to
be learned.  Each turn stays a row of its own with its place in the rendered
dialogue, so a conversation of any length is never gathered in one value.
Everything is built from column expressions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
NOBODY = "unknown"
# Turns are numbered into blocks of this many, whose lengths are added up first.
BLOCK_TURNS = 1024


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """A row for each turn and each participant of its conversation.

    Returns (conv_id, perspective, turn, speaker, segment, start, learn_from,
    learn_to): ``segment`` is the turn as rendered, ``start`` its first character
    in the dialogue, and ``learn_from:learn_to`` the characters to learn (the
    perspective's own words and their end mark; null for all other turns).  The
    segments in the order of ``start`` are the dialogue.

    System turns are instructions, not a participant: they stay as they are in
    every view.  A null speaker is the participant "unknown", a null text is an
    empty one, and null conversations are one conversation.  Turns that share a
    number are ordered by speaker and text, and repeats stay.  Marks inside a
    text are broken by a blank, so a text cannot end its turn.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(NOBODY)).alias("speaker"),
        F.replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("_text"))
    seats = (rows.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"),
                                                            F.col("speaker").alias("perspective")).distinct())
    own = F.col("speaker") == F.col("perspective")
    name = F.regexp_replace("speaker", r"[\s<>|]+", "_")
    head = (F.when(own, F.lit("<|start|>assistant\n")).when(F.col("speaker") == SYSTEM, F.lit("<|start|>system\n"))
            .otherwise(F.concat(F.lit("<|start|>user name="), name, F.lit("\n"))))
    seen = (rows.join(seats, rows.conv_id.eqNullSafe(F.col("_conv"))).drop("_conv")
            .withColumn("_head", F.length(head)).withColumn("segment", F.concat(head, "_text", F.lit("<|end|>\n")))
            .withColumn("_block", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS)))
    view = ["conv_id", "perspective"]
    blocks = seen.groupBy(*view, "_block").agg(F.sum(F.length("segment")).alias("_size"))
    before = Window.partitionBy(*view).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("conv_id").alias("_conv"), F.col("perspective").alias("_view"),
                           F.col("_block").alias("_at"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    along = (Window.partitionBy(*view, "_block").orderBy("turn", "speaker", "_text")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (seen.withColumn("_in", F.coalesce(F.sum(F.length("segment")).over(along), F.lit(0)))
              .join(blocks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("perspective") == F.col("_view"))
                    & (F.col("_block") == F.col("_at"))).withColumn("start", F.col("_base") + F.col("_in")))
    return placed.select(
        "conv_id", "perspective", "turn", "speaker", "segment", "start",
        F.when(own, F.col("start") + F.col("_head")).alias("learn_from"),
        F.when(own, F.col("start") + F.length("segment") - 1).alias("learn_to"))


def dialogues(turns: DataFrame, **columns: str) -> DataFrame:
    """The rendered dialogues whole: (conv_id, perspective, text, learn), ``learn`` as [from, to) spans."""
    parts = F.sort_array(F.collect_list(F.struct("start", "segment", "learn_from", "learn_to")))
    spans = F.transform(F.filter("p", lambda x: x.learn_from.isNotNull()), lambda x: F.struct(x.learn_from, x.learn_to))
    return (perspectives(turns, **columns).groupBy("conv_id", "perspective").agg(parts.alias("p"))
            .select("conv_id", "perspective", F.array_join("p.segment", "").alias("text"), spans.alias("learn")))

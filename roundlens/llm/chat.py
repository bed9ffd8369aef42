"""Chat formatting by perspective rotation, for dialogues with any number of speakers.

A dialogue of n speakers gives n training texts. In each, one speaker is the assistant, whose words
the model learns, and all others are users who go by their names. The loss mask follows: it marks
exactly the assistant's messages. System messages belong to no speaker and stay as they are.

Long dialogues are cut into segments of ``SEGMENT_TURNS`` turns, so no row holds an unbounded
dialogue. Every segment is rendered for every speaker of the dialogue, also for those who are silent in
it, and begins with the system messages of earlier segments.

Defined results: exact repeats of a message count once, and messages that share a turn are ordered
by speaker and text. A null or empty text is an empty message. A message without a speaker is a
user's without a name. One without a dialogue id or turn has no place in any order, so it forms a
dialogue of its own. A dialogue in which only the system speaks has no perspective and no row.
Control tokens inside texts are broken up, so no text can pretend to be another speaker. Additional
columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.tables import read

SEGMENT_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which no control token is left."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _rendered(message: Column, assistant: Column) -> Column:
    """Header, words and end of one message, seen by ``assistant``."""
    name = F.regexp_replace(_plain(message["speaker"]), r"\s+", " ")
    header = (
        F.when(message["speaker"] == assistant, "assistant")
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .when(name == "", "user")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(OPEN), header, F.lit("\n")).alias("head"),
        F.concat(_plain(message["text"]), F.lit(CLOSE + "\n")).alias("body"),
        F.coalesce(message["speaker"] == assistant, F.lit(False)).alias("learned"),
    )


def _mask(parts: Column) -> Column:
    """Character spans ``[start, end)`` of all learned bodies, end token included and line end not."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(
            end.alias("at"), F.when(part["learned"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans")
        )

    return F.aggregate(parts, start, step, lambda seen: seen["spans"])


def rotate_perspectives(messages: DataFrame, speaker: str = "role", segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per dialogue segment and speaker: the rendered ``text`` and its ``mask`` spans."""
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    said = messages.select(
        "conv_id",
        "turn",
        F.col(speaker).alias("speaker"),
        "text",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        F.when(alone, F.xxhash64("conv_id", "turn", speaker, "text")).alias("_alone"),
    ).distinct()
    segments = said.groupBy("conv_id", "segment", "_alone").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("messages")
    )
    by_system = F.when(F.col("speaker") == SYSTEM, F.struct("turn", "speaker", "text"))
    dialogues = said.groupBy(F.col("conv_id").alias("_conv"), F.col("_alone").alias("_own")).agg(
        F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("speakers"),
        F.sort_array(F.collect_list(by_system)).alias("system"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("_alone").eqNullSafe(F.col("_own"))
    earlier = F.filter("system", lambda m: m["turn"] < F.col("segment") * segment_turns)
    whole = segments.join(dialogues, same).withColumn("messages", F.concat(earlier, "messages"))
    seen = whole.withColumn("assistant", F.explode("speakers"))
    parts = seen.withColumn("parts", F.transform("messages", lambda m: _rendered(m, F.col("assistant"))))
    return parts.select(
        "conv_id",
        "segment",
        "assistant",
        F.size("messages").alias("n_messages"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        _mask(F.col("parts")).alias("mask"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as seen by each of its speakers, with the loss mask."""
    return rotate_perspectives(read(spark, folder, "conversations"))

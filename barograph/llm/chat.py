"""Conversations as training text with turn marks, a loss mask and a reversible escape.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  Each turn is rendered, parsed again and compared with its source.
Where they differ, the content holds something that the grammar would read, and
is escaped: a backslash goes between ``<`` and ``|``, one more where there are
some already, so parsing can take it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The source of an escaped text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """The turns of formatted text, as an array of (role, text); whatever opens a turn counts, wherever it stands."""

    def turn(part: Column) -> Column:
        body = F.substring_index(part, END, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescaped(F.substr(body, F.char_length(role) + 2)).alias("text"),
        )

    parts = F.split(text, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text).

    ``formatted``: the training text.  ``segments``: the same text in pieces
    (text, loss), where ``loss`` marks what the model learns to write: the texts
    of ``trained_role``.  Turns are ordered by turn, then role and text; repeated
    rows stay, and a null role or text is empty.  The steps on single turns run
    before turns meet, so a very long conversation is spread over tasks until then.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def rendered(role: Column, text: Column) -> Column:
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))

    source = F.array(F.struct(F.col("source_role").alias("role"), F.col("source_text").alias("text")))
    turns = (
        conversations.select("conv_id", "turn", role.alias("source_role"), text.alias("source_text"))
        .withColumn("same", parse_turns(rendered(F.col("source_role"), F.col("source_text"))) == source)
        .select(
            "conv_id",
            F.struct(
                "turn",
                F.when(F.col("same"), F.col("source_role"))
                .otherwise(F.replace(escaped(F.col("source_role")), F.lit("\n"), F.lit(BREAK)))
                .alias("role"),
                F.when(F.col("same"), F.col("source_text")).otherwise(escaped(F.col("source_text"))).alias("text"),
                (F.col("source_role") == trained_role).alias("loss"),
            ).alias("t"),
        )
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    pieces = F.transform(
        "turns",
        lambda t: F.array(
            F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")),
        ),
    )
    segments = grouped.select("conv_id", F.flatten(pieces).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns and their digest, the text under the loss mask, and the length."""
    turns = parse_turns(F.col("formatted"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (
        formatted.withColumn("turns", turns)
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(listed, 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )

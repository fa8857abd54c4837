"""Chat transcripts as training text, with a loss mask over the assistant's words.

Each run of turns by one role becomes a block::

    <|turn|>role<|text|>first text<|text|>second text<|end|>

Control strings inside texts and roles get a backslash after their first
character, one more if they have some already, so they never act as control
strings and come back unchanged when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.expressions import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the first character of a control string: of this template, or of other common ones.
_AFTER_ANGLE, _AFTER_BRACKET = r"\\*(?:\||/?s>)", r"\\*/?INST\]"


def escape(text: Column) -> Column:
    """Disarm control strings."""
    return F.regexp_replace(text, rf"(<(?={_AFTER_ANGLE})|\[(?={_AFTER_BRACKET}))", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"(?<=<)\\(?={_AFTER_ANGLE})|(?<=\[)\\(?={_AFTER_BRACKET})", "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``loss_mask``.

    ``turns`` has ``conv_id, turn, role, text``; rows are ordered by turn, then
    role and text, nulls first, and repeated rows all stay. Null roles and texts
    count as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are not read. The mask lists one entry per turn, in code points:
    ``skipped`` ones, then ``learned`` ones that training should predict, then
    ``closing`` ones, which are skipped too.
    """
    rows = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), escape(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text")).alias("item"),
    )
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))

    def merged(items: Column) -> Column:
        """Each turn as what stands before its text, the text, and what stands after it."""

        def part(item: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(items, i - 1)["role"] != item["role"])
            closes = (i == F.size(items) - 1) | (F.get(items, i + 1)["role"] != item["role"])
            return F.struct(
                F.when(opens, F.concat(F.lit(TURN), escape(item["role"]), F.lit(TEXT))).otherwise(TEXT).alias("before"),
                item["text"].alias("text"),
                F.when(closes, END).otherwise("").alias("after"),
                (item["role"] == learned_role).alias("learn"),
            )

        return F.transform(items, part)

    def mask(part: Column) -> Column:
        length = F.length(part["text"])
        return F.struct(
            (F.length(part["before"]) + F.when(part["learn"], 0).otherwise(length)).alias("skipped"),
            F.when(part["learn"], length).otherwise(0).alias("learned"),
            F.length(part["after"]).alias("closing"),
        )

    parts = ordered.select("conv_id", let(F.col("items"), merged).alias("parts"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform("parts", mask).alias("loss_mask"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id, formatted``, ``turns`` (role and text) and ``learned`` texts in order."""

    def turns(block: Column) -> Column:
        return F.transform(F.slice(block, 2, F.size(block)), lambda text: F.struct(unescape(F.get(block, F.lit(0))).alias("role"), unescape(text).alias("text")))

    blocks = F.split(F.col("formatted"), r"<\|end\|>")
    blocks = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(F.substring(b, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def cut(state: Column, run: Column) -> Column:
        found = F.col("formatted").substr(state["at"] + run["skipped"], run["learned"])
        return F.struct(
            (state["at"] + run["skipped"] + run["learned"] + run["closing"]).alias("at"),
            F.when(run["learned"] > 0, F.array_append(state["texts"], unescape(found))).otherwise(state["texts"]).alias("texts"),
        )

    return formatted.select("conv_id", "formatted", F.flatten(F.transform(blocks, turns)).alias("turns"), F.aggregate("loss_mask", start, cut)["texts"].alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return checksums of their turns and of the learned text."""
    read = read_conversations(format_conversations(turns))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

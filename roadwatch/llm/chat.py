"""Formats conversations as training text and reads them back, with Spark expressions only.

    <|im_start|>role<|im_sep|>text<|im_next|>text of the next turn by the same role<|im_end|>

Control strings inside roles and texts are escaped: in ``<|``, ``<\\|``, ``<\\\\|`` and so on, one more
backslash goes before the bar. So ``<|`` only ever begins a control string, and undoing it is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import column

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id and ``formatted``, the whole conversation as one string.

    Turns are sorted by number (equal ones by role and text, so repeated rows stand side by side),
    and adjacent turns of one role share a heading. Null roles and texts count as empty, null
    turn numbers come first, and rows with a null id form one conversation. A conversation is one
    training example and becomes one value, so it must fit into a row.
    """
    rows = turns.select(
        column(conv_id).alias("conv_id"),
        F.struct(
            column(turn).alias("turn"),
            escaped(F.coalesce(column(role).cast("string"), F.lit(""))).alias("role"),
            escaped(F.coalesce(column(text).cast("string"), F.lit(""))).alias("text"),
        ).alias("said"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    said, last = F.col("said"), F.size("said") - 1

    def marked(one: Column, at: Column) -> Column:
        opens = (at == 0) | (said[F.greatest(at - 1, F.lit(0))]["role"] != one["role"])
        closes = (at == last) | (said[F.least(at + 1, last)]["role"] != one["role"])
        heading = F.when(opens, F.concat(F.lit(START), one["role"], F.lit(SEPARATOR))).otherwise(F.lit(NEXT))
        return F.concat(heading, one["text"], F.when(closes, F.lit(END)).otherwise(F.lit("")))

    return sorted_turns.select("conv_id", F.array_join(F.transform(said, marked), "").alias("formatted"))


def parsed_conversations(formatted: DataFrame) -> DataFrame:
    """Formatted conversations with ``turns`` (role and text of each turn, unescaped) read back from the string."""
    blocks = F.split("formatted", r"<\|im_end\|>")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # nothing follows the last end

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|im_sep\|>")
        role = unescaped(F.substr(parts[0], F.lit(len(START) + 1)))
        return F.transform(
            F.split(parts[1], r"<\|im_next\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns_of)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What training sees of each formatted conversation, read back from it.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline of every turn) cover all turns;
    ``loss_chars`` and ``loss_sha256`` the text that the loss counts, which is what assistants say;
    ``formatted_chars`` is the length of the string in code points.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    return parsed_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.aggregate(learned, F.lit(0).cast("long"), lambda n, text: n + F.length(text)).alias("loss_chars"),
        F.sha2(F.array_join(learned, ""), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Conversations as training text that parses back into the same turns.

A turn is rendered as::

    ### role:
    text
    </turn>

Each rendered turn is parsed again and compared with its source.  Where a text holds a control
string, the two differ, and every control string in it gets a backslash in front (after any
backslashes already there), which the parser takes off.  Other texts stay as they are.  All steps are
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(?:</turn>|### [\w.*+%-]*:)"
END = "\n</turn>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{CONTROL})", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{CONTROL})", "$1")


def head(role: Column) -> Column:
    """The first line of a turn; odd characters of a role are percent-encoded."""
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation.

    A text with a control string that has no backslash in front breaks the grammar and is null.
    """
    parts = F.split(formatted, END, -1)
    role_end = lambda part: F.instr(part, ":\n")
    body = lambda part: F.substring(part, role_end(part) + 2, F.length(part))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring(part, F.lit(5), role_end(part) - 5)).alias("role"),
        F.when(~body(part).rlike(rf"(?<!\\){CONTROL}"), unescaped(body(part))).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are ordered by
    turn, then role and text, nulls first; repeated rows are repeated turns, and null roles and texts
    are empty.  ``loss_spans`` are the parts of ``formatted`` to learn from, the assistant's texts:
    start (from 0) and length, in characters.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(head(F.col("role")), "text", F.lit(END))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("body", F.when(parsed(plain).eqNullSafe(source), F.col("text")).otherwise(escaped(F.col("text"))))
    rows = rows.withColumn("piece", F.concat(head(F.col("role")), "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
                           + F.length(head(F.col("role"))))
    ordered = F.sort_array(F.collect_list(F.struct("start", "piece", "role", F.length("body").alias("length"))))
    return (rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.role == TRAINED_ROLE),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the trained text of formatted conversations: conv_id, turns, loss_texts."""
    return formatted.select(
        "conv_id", "formatted", parsed(F.col("formatted")).alias("turns"),
        F.transform("loss_spans", lambda s: unescaped(
            F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length))).alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what their formatted text says."""
    back = read_back(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

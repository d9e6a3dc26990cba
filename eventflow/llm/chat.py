"""Training examples from conversations: one for every assistant turn, with all turns before it as context.

A turn is written as ``<turn>role``, a line break, its text and ``</turn>``.
Backslashes and opening angle brackets inside roles and texts are escaped, so
no text can pass for a mark and the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, complete, formatted, loss_start, loss_chars`` from rows ``conv_id, turn, role, text``.

    ``formatted`` holds all turns up to an assistant's; only that reply, from code
    point ``loss_start`` on, is trained on.  A conversation that ends otherwise
    has one more example, without a trained part, so that ``complete`` marks one
    example with all turns.  Null roles and texts count as empty, null turns come
    first, and rows repeating a turn follow each other by role and text.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), text.alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (i == F.size("turns")) | (F.element_at("turns", i)["role"] == "assistant"))
    examples = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("end") - 1),
                                      lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), "")
    examples = examples.select("conv_id", "example", (F.col("end") == F.size("turns")).alias("complete"),
                               F.concat(before, last["head"]).alias("context"), last.alias("last"))
    trained = F.col("last.role") == "assistant"
    return examples.select(
        "conv_id", "example", "complete", F.concat("context", "last.text", F.lit(CLOSE)).alias("formatted"),
        F.when(trained, F.length("context")).alias("loss_start"),
        F.when(trained, F.length("last.text")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def trained_text(example: DataFrame) -> Column:
    """The text under an example's loss mask, unescaped; empty where nothing is trained on."""
    return F.coalesce(unescape(F.substr(example["formatted"], example["loss_start"] + 1, example["loss_chars"])), F.lit(""))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What a trainer reads back per conversation: its turns, its trained text and their digests.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``formatted_chars`` adds up all examples.
    """
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = examples.where("complete").select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"))
    loss = (examples.select("conv_id", "example", trained_text(examples).alias("loss"), F.length("formatted").alias("chars"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
                                    F.sum("chars").alias("formatted_chars")))
    joined = F.array_join(F.col("losses.loss"), "")
    return (whole.withColumn("key", F.coalesce("conv_id", F.lit(0))).withColumn("none", F.col("conv_id").isNull())
            .join(loss.select(F.coalesce("conv_id", F.lit(0)).alias("key"), F.col("conv_id").isNull().alias("none"),
                              F.length(joined).cast("long").alias("loss_chars"), F.sha2(joined, 256).alias("loss_sha256"),
                              "formatted_chars"), ["key", "none"]).drop("key", "none"))

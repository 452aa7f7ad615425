"""Chat conversations as training examples, one for each assistant reply.

An example holds all turns before a reply as context and the reply itself as the only text that
is trained on. The template marks every turn as ``<|turn|>role<|text|>...<|end|>``. Control
strings inside a role or text get a backslash after their first character (``<\\|end|>``), and
those that have backslashes there get one more, so reading back restores every text exactly and
no text can end its turn.

Where a conversation ends in other turns than a reply, one more example without trained text
holds them, so the examples together carry every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The template's own control strings and those of other common chat templates.
CONTROLS = (r"(?:<(?=\\*(?:\|turn\|>|\|text\|>|\|end\|>|\|im_start\|>|\|im_end\|>|/?s>|<SYS>>|</SYS>>))"
            r"|\[(?=\\*/?INST\]))")
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({CONTROLS})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({CONTROLS})\\", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """conv_id, target (turn position of the trained reply, null for none), text, loss_start and loss_chars.

    ``turns`` has a row for each turn (conv_id, turn, role, text). Null roles and texts are
    empty, repeated turn numbers are ordered by role and text, and rows without a conv_id form
    one conversation. loss_start and loss_chars count characters of ``text``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    marked = talks.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))).alias("marked"))
    last = F.size("turns") - 1
    replies = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == REPLY) | (i == last))
    examples = marked.select("conv_id", "turns", "marked", F.explode(replies).alias("at"))
    text = F.array_join(F.slice("marked", F.lit(1), F.col("at") + 1), "")
    reply = F.get("turns", "at")
    trained = reply["role"] == REPLY
    return examples.select(
        "conv_id", F.when(trained, F.col("at")).alias("target"), text.alias("text"), F.length(escape(reply["text"])).alias("chars"), trained.alias("trained"),
    ).select("conv_id", "target", "text", (F.length("text") - len(END) - F.col("chars")).alias("loss_start"),
             F.when(F.col("trained"), F.col("chars")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example, (role, text) in order, as they were before formatting."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)).alias("text")))


def loss_text(example_text: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substring(example_text, start + 1, chars))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text."""
    read = examples.select("conv_id", F.length("text").cast("long").alias("chars"), "target",
                           loss_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"), "text")
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "chars").alias("text"), F.sum("chars").alias("formatted_chars"), F.count("target").alias("n_examples"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("target", "loss")))), lambda x: x["loss"]), "").alias("loss"))
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")

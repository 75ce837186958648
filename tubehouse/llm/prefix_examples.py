"""Prefix-target expansion of conversations into supervised examples.

Every assistant turn becomes one example: all turns before it are context and
only its own text is trained on. A conversation that does not end with the
assistant gives one more example that trains on nothing, so that no turn is
lost. Examples are plain text with a span of characters under the loss mask.

Template: an assistant turn is ``text</s>``; any other turn is
``[INST]role\\ntext[/INST]``, its role URL-encoded. A control string inside a
text gets a backslash after its first character (``</s>`` becomes ``<\\/s>``),
and one that already has backslashes there gets one more, so the text can
always be restored.

Cases: a null text or role counts as empty; rows whose ``conv_id`` is null form
one conversation; null turns sort first; repeated turns are kept, ordered by
role and text; an empty table gives no examples; further columns are ignored.
An example is one row, so one conversation has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END, OPEN, CLOSE = "</s>", "[INST]", "[/INST]"
_PLAIN = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Examples ``(conv_id, example, text, loss_start, loss_end)`` of ``(conv_id, turn, role, text)`` rows.

    ``example`` is the target's place in its conversation, from 1. The loss
    span is in code points, from 0, its end excluded.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    target = F.col("role") == "assistant"
    formatted = F.when(target, F.concat("body", F.lit(TURN_END))).otherwise(
        F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"), "body", F.lit(CLOSE)))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select(
        "conv_id", target.alias("target"), "body", formatted.alias("own"),
        F.row_number().over(order).alias("example"),
        F.lead(F.lit(True)).over(order).isNull().alias("last"),
        F.array_join(F.collect_list(formatted).over(before), "").alias("context"),
    )
    start = F.length("context")
    return placed.where("target OR last").select(
        "conv_id", "example", F.concat("context", "own").alias("text"),
        F.when(F.col("target"), start).otherwise(0).alias("loss_start"),
        F.when(F.col("target"), start + F.length("body")).otherwise(0).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""
    def turn(part: Column) -> Column:
        inner = F.substring(part, len(OPEN) + 1, F.length(part) - len(OPEN) - len(CLOSE))
        role = F.substring_index(inner, "\n", 1)
        given = F.struct(F.url_decode(role).alias("role"), unescape(F.substring(inner, F.length(role) + 2, F.length(inner))).alias("text"))
        reply = F.struct(F.lit("assistant").alias("role"), unescape(F.substring(part, F.lit(1), F.length(part) - len(TURN_END))).alias("text"))
        return F.when(part.startswith(OPEN), given).otherwise(reply)

    return F.transform(F.regexp_extract_all(text, F.lit(r"(?s)\[INST\].*?\[/INST\]|.*?</s>"), 0), turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: its turns and the text under the loss mask.

    Everything is read back from the formatted texts. ``turns_sha256`` hashes
    role, line break, text, line break of every turn; ``loss_sha256`` the
    trained texts one after another; ``formatted_chars`` counts the characters
    of all examples.
    """
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    one = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    ).withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return one.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )

"""Preference pairs as training text: a shared prompt, then a chosen and a rejected completion.

The longest common prefix of messages is rendered once, as the prompt; what
follows is rendered for either side.  The result has a row for each rendered
message, not one string for a whole conversation, so a conversation of any length
is spread over tasks; joined in order, the rows of a part are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlens.llm.tables import written

OPEN = "<|im_start|>"
CLOSE = "<|im_end|>"


def _messages(conversations: DataFrame, side: str) -> DataFrame:
    """The messages of each pair, exact repeats once; ``message`` numbers those that share a turn, by role and text."""
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))  # messages without a turn number come first
    different = conversations.where("pair_id is not null").select("pair_id", place.alias("turn"), message.alias(side)).distinct()
    return different.withColumn("message", F.row_number().over(Window.partitionBy("pair_id", "turn").orderBy(side)) - 1)


def _rendered(part: Column, message: str) -> list[Column]:
    head = F.concat(F.lit(OPEN), F.col(f"{message}.role"), F.lit("\n"))
    text = F.concat(head, F.col(f"{message}.text"), F.lit(CLOSE), F.lit("\n"))
    learned = (part != "prompt") & (F.col(f"{message}.role") == "assistant")
    return [
        part.alias("part"), F.col(f"{message}.role").alias("role"), text.alias("rendered"),
        F.when(learned, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(text) - 1).otherwise(0).alias("loss_stop"),
    ]


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(pair_id, part, turn, message, role, rendered, loss_start, loss_stop), one row per rendered message.

    Both inputs have pair_id, turn, role and text.  ``part`` is prompt, chosen or
    rejected.  Training loss applies to the characters from loss_start to
    loss_stop of ``rendered``: the words and the closing mark of assistant turns
    in a completion, and nothing else (0 to 0).

    A turn may hold several messages, which ``message`` numbers from 0; only
    exact repeats are folded.  Messages are equal if role and text are.  Identical conversations have only a
    prompt; where the first turns differ, or one side is missing, there is no
    prompt.  A null role or text counts as empty; rows without a pair_id are
    ignored, and so are other columns.
    """
    both = written(_messages(chosen, "chosen").join(_messages(rejected, "rejected"), ["pair_id", "turn", "message"], "full_outer"), "message-pairs")
    place = F.struct("turn", "message")
    parting = both.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair_id").agg(F.min(place).alias("parting"))
    placed = both.join(parting, "pair_id", "left")
    common = F.coalesce(place < F.col("parting"), F.lit(True))
    rows = F.filter(
        F.array(
            F.when(F.col("chosen").isNotNull(), F.struct(*_rendered(F.when(common, "prompt").otherwise("chosen"), "chosen"))),
            F.when(F.col("rejected").isNotNull() & ~common, F.struct(*_rendered(F.lit("rejected"), "rejected"))),
        ),
        lambda r: r.isNotNull(),
    )
    return placed.select("pair_id", "turn", "message", F.explode(rows).alias("r")).select("pair_id", "r.part", "turn", "message", "r.role", "r.rendered", "r.loss_start", "r.loss_stop")

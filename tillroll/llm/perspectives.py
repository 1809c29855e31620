"""Every participant's view of a dialogue, as chat-formatted turns with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unmarked(text: Column) -> Column:
    """``text`` with a space in whatever reads like the start or end mark of a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def rotate_perspectives(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", narrator: str = "system",
) -> DataFrame:
    """One row per turn and participant: the turn as that participant's model sees it.

    Returns ``<conv_col>, perspective, <turn_col>, role, name, rendered, trained, train_from,
    train_to``.  The participant's own turns have the role ``assistant``; others are users under
    their name; the narrator's keep the role ``system`` and nobody takes the narrator's place.
    ``rendered`` in turn order is the whole dialogue.  Characters ``train_from`` to ``train_to``
    of it (end exclusive) bear loss: text and end mark of own turns, none elsewhere.

    A text or name can't end its turn or begin another: marks spelled in it are written
    ``< |im_end|>``, and line breaks of a name as spaces.

    Turns stay rows, so a dialogue of any length is spread over the cluster.  Null texts are
    empty; a turn without a speaker is a nameless user's; null conversations form one;
    repeated turns are kept; a dialogue without participants has no rows.
    """
    conv, speaker = F.col(conv_col), F.col(speaker_col).cast("string")
    said = turns.select(conv.alias("conv"), F.col(turn_col).alias("turn"), speaker.alias("speaker"), F.coalesce(text_col, F.lit("")).alias("text"))
    views = said.where(F.col("speaker") != narrator).select(F.col("conv").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    role = F.when(own, "assistant").when(F.col("speaker") == narrator, "system").otherwise("user")
    seen = said.join(views, said.conv.eqNullSafe(views.of)).withColumn("role", role)
    seen = seen.withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), F.regexp_replace(_unmarked(F.col("name")), r"[\r\n]", " ")), F.lit("")), F.lit("\n"))
    seen = seen.withColumn("head", head).withColumn("body", F.concat(_unmarked(F.col("text")), F.lit("<|im_end|>")))
    start = F.length("head")
    return seen.select(
        F.col("conv").alias(conv_col), "perspective", F.col("turn").alias(turn_col), "role", "name",
        F.concat("head", "body", F.lit("\n")).alias("rendered"), own.alias("trained"),
        F.when(own, start).otherwise(0).alias("train_from"), F.when(own, start + F.length("body")).otherwise(0).alias("train_to"),
    )

"""Chat formatting: one rendering of a dialogue per participant, in DataFrame functions only.

In each rendering one speaker is the assistant that a model learns to imitate
and all others are users with their names. Renderings are returned turn by turn,
so a dialogue of any length is never gathered in one task; written in the order
of `turn`, the pieces are the training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speakers whose turns set the scene: they are never imitated and keep their role.
NARRATORS = ("system",)


def rotate_perspectives(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Render every dialogue once for each of its speakers.

    Returns one row per turn and perspective: the dialogue, perspective (the
    speaker shown as assistant), turn, role (assistant, user or system), name (of
    a user), rendered (the turn with its markers), and mask_start and
    mask_length: the characters of rendered that count for the loss, which are the
    assistant's own words with their end marker; a length of 0 masks the turn.

    Marker signs that a speaker wrote ("<|" and "|>") are pulled apart by a space,
    and line breaks in names become spaces, so nobody can forge a turn of another.

    Null texts are empty turns. A null speaker is a user without a name and no
    perspective. Repeated turns are rendered as often as they occur, turns
    without a dialogue id form one dialogue, and a dialogue without speakers gives no rows.
    """
    conv, speaker = F.col(conv_col), F.col(speaker_col).cast("string")
    said = turns.select(conv.alias("conv"), F.col(turn_col).alias("turn"), speaker.alias("speaker"), _plain(F.coalesce(text_col, F.lit(""))).alias("text"))
    views = said.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NARRATORS)).select(
        F.col("conv").alias("seen_conv"), F.col("speaker").alias("perspective")
    ).distinct()
    seen = said.join(views, F.col("conv").eqNullSafe(F.col("seen_conv")))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker").isin(*NARRATORS), "system").otherwise("user")
    shown = seen.withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), _plain(F.regexp_replace("name", r"[\r\n]+", " "))), F.lit("")), F.lit("|>\n"))
    end = "<|end|>\n"
    return shown.withColumn("head", head).select(
        F.col("conv").alias(conv_col), "perspective", F.col("turn").alias(turn_col), "role", "name",
        F.concat("head", "text", F.lit(end)).alias("rendered"),
        F.length("head").alias("mask_start"),
        F.when(F.col("role") == "assistant", F.length("text") + len(end)).otherwise(0).alias("mask_length"),
    )


def _plain(text: Column) -> Column:
    """A text without the signs that open and close markers."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))

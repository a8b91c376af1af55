"""Rendering a dialogue once for each participant, with that one as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: This role sets the scene for all and is no participant.
SCENE = "system"
NAMELESS = "unknown"


def _plain(text: Column) -> Column:
    """``text`` in which the marks of a turn can't be forged."""
    return F.replace(F.replace(text, F.lit(START), F.lit("< |im_start|>")), F.lit(END), F.lit("< |im_end|>"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """``(conv_id, speaker, text, trained, n_turns)``: each dialogue as each of its participants sees it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The speaker's own
    turns are rendered as the assistant's, the others' as those of a user with
    their name.  ``trained`` lists the spans of ``text``, in code points with the
    end exclusive, that the speaker says: the only ones to learn from.  A turn
    that occurs twice with equal content counts once, turns with equal numbers
    come in order of role and text, null texts are empty and null roles are
    ``unknown``.  Dialogues with nobody but ``system`` give no row.
    """
    role = F.coalesce("role", F.lit(NAMELESS))
    dialogues = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r != SCENE))
    views = dialogues.select("conv_id", "turns", F.explode(speakers).alias("speaker"))

    def header(turn: Column) -> Column:
        name = F.regexp_replace(_plain(turn["role"]), r"\s+", "_")
        return F.concat(
            F.lit(START),
            F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"] == SCENE, SCENE).otherwise(F.concat(F.lit("user name="), name)),
            F.lit("\n"),
        )

    rendered = F.transform(
        "turns",
        lambda t: F.struct(header(t).alias("head"), F.concat(_plain(t["text"]), F.lit(END)).alias("body"), (t["role"] == F.col("speaker")).alias("own")),
    )
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + 1).alias("at"),
            F.when(
                p["own"],
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["at"] + F.char_length(p["head"])).alias("start"),
                        (acc["at"] + F.char_length(p["head"]) + F.char_length(p["body"])).alias("end"),
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return views.select("conv_id", "speaker", rendered.alias("parts")).select(
        "conv_id", "speaker", text.alias("text"), spans.alias("trained"), F.size("parts").alias("n_turns")
    )

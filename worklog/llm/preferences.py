"""Training text for preference tuning: one prompt with two masked completions.

A preference pair is a chosen and a rejected conversation that begin alike.
The turns that they share are rendered once as the prompt; what follows in each
is its completion, with the parts marked on which a model is trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = "<|{role}|>\n"
CLOSING = "<|end|>\n"
TRAINED_ROLE = "assistant"


def _turns(side: str) -> Column:
    """The turns of one side in order; of rows that repeat a turn with the same role and text one counts."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def _shared_turns(one: Column, other: Column) -> Column:
    """How many turns from the first on have the same role and text on both sides."""
    same = F.zip_with(
        one, other, lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def _trained_spans(turns: Column) -> Column:
    """Start and length, in characters, of what a model is trained on: replies with their closing mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.length(_opening(turn))
        length = F.length(turn["text"]) + len(CLOSING)
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((begin + length).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda seen: seen["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render preference pairs as a prompt with a chosen and a rejected completion.

    ``turns`` has a row per turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns per pair ``prompt``, ``prompt_turns``, ``chosen``, ``rejected``, the
    trained spans of both completions as ``chosen_mask`` and ``rejected_mask``,
    and ``usable``, false if either completion has nothing to train on.

    Null roles and texts count as empty, a null turn comes first.  A side
    without turns has an empty completion.  Conversations that are equal share
    all turns, so both completions are empty.
    """
    sides = turns.groupBy("pair_id").agg(_turns("chosen").alias("a"), _turns("rejected").alias("b"))
    sides = sides.withColumn("prompt_turns", _shared_turns(F.col("a"), F.col("b")))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))

    completed = sides.select(
        "pair_id",
        F.slice("a", F.lit(1), F.col("prompt_turns")).alias("shared"),
        "prompt_turns",
        rest("a").alias("a"),
        rest("b").alias("b"),
    )
    masks = completed.withColumn("a_mask", _trained_spans(F.col("a"))).withColumn("b_mask", _trained_spans(F.col("b")))
    return masks.select(
        "pair_id",
        _rendered(F.col("shared")).alias("prompt"),
        "prompt_turns",
        _rendered(F.col("a")).alias("chosen"),
        _rendered(F.col("b")).alias("rejected"),
        F.col("a_mask").alias("chosen_mask"),
        F.col("b_mask").alias("rejected_mask"),
        ((F.size("a_mask") > 0) & (F.size("b_mask") > 0)).alias("usable"),
    )

"""Preference pairs of conversations as prompts with masked completions.

The longest run of turns that a chosen and a rejected conversation share from
the start is rendered once as the prompt.  What follows in each is its
completion, and only what the assistant says there counts for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is its role between these marks, its text, and the end mark.
ROLE_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _rendered(turns: Column) -> Column:
    """Turns with the text before the reply and the reply with its end mark."""
    head = lambda x: F.concat(F.lit(ROLE_START), x["role"], F.lit(ROLE_END))
    return F.transform(turns, lambda x: F.struct(head(x).alias("head"), F.concat(x["text"], F.lit(TURN_END)).alias("body"), x["role"].alias("role")))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda x: F.concat(x["head"], x["body"])), "")


def _learned(turns: Column) -> Column:
    """Stretches ``start``, ``end`` of the rendered turns that the assistant says, in characters."""
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["length"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """``(pair_id, n_shared, prompt, chosen, rejected, chosen_learned, rejected_learned)``, one row for each pair.

    ``turns`` has ``(pair_id, preferred, turn, role, text)``, where ``preferred``
    tells the chosen conversation from the rejected one.  Turns follow each other
    by ``turn``, equal ones by role and text; a repeated row counts once.  A null
    role is ``user`` and a null text is empty; rows with a null ``preferred`` are
    left out.  A conversation that ends where the other goes on has an empty
    completion, as both have if they are equal or one of them has no turns.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda preferred: F.array_sort(F.collect_set(F.when(F.col("preferred") == preferred, said)))
    pairs = turns.where("preferred is not null").groupBy("pair_id").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    pairs = pairs.select("pair_id", _rendered(F.col("chosen")).alias("chosen"), _rendered(F.col("rejected")).alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    pairs = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))
    shared = F.slice("chosen", 1, F.col("n_shared"))
    return pairs.select(
        "pair_id",
        "n_shared",
        _text(shared).alias("prompt"),
        _text(rest("chosen")).alias("chosen"),
        _text(rest("rejected")).alias("rejected"),
        _learned(rest("chosen")).alias("chosen_learned"),
        _learned(rest("rejected")).alias("rejected_learned"),
    )

"""Formatting of chosen and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _pieces(turns: Column, trained_role: str) -> Column:
    """Turns as ``(text, trained)`` pieces: a header, and the words with their end mark."""
    start, rest = TURN.split("{role}")
    between, end = rest.split("{text}")
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(start), t["role"], F.lit(between)).alias("text"), F.lit(False).alias("trained")),
                F.struct(F.concat(t["text"], F.lit(end)).alias("text"), (t["role"] == trained_role).alias("trained")),
            ),
        )
    )


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training example for each pair of conversations in ``turns``.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. The result has ``pair_id``; ``common_turns``, the number of turns that both sides
    begin with alike; ``prompt``, those turns rendered once; and ``chosen`` and ``rejected``,
    the rest of each side as an array of ``(text, trained)``. The pieces' texts joined give the
    completion, and the loss counts only where ``trained`` is true: what ``trained_role`` says.

    Repeated rows count once; different rows with the same turn number follow each other by
    role and text. A NULL role reads as ``user`` and a NULL text as empty. Rows without a pair,
    a turn number or one of the two sides are left out, and so are other columns. Pairs
    that never differ have empty completions; a side without rows has an empty completion.

    Turns meet by pair and number first, so only whole examples are gathered.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, said))).alias(name)
    turns = turns.filter("pair_id IS NOT NULL AND turn IS NOT NULL AND side IN ('chosen', 'rejected')")
    met = turns.groupBy("pair_id", "turn").agg(side("chosen"), side("rejected"))
    pairs = met.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))
    first_other = F.array_position(F.transform("turns", lambda t: t["chosen"] != t["rejected"]), True)
    pairs = pairs.withColumn("alike", F.when(first_other > 0, first_other - 1).otherwise(F.size("turns")).cast("int"))
    rest = F.slice("turns", F.col("alike") + 1, F.size("turns"))
    said_by = lambda turns, name: F.flatten(F.transform(turns, lambda t: t[name]))
    before = said_by(F.slice("turns", F.lit(1), F.col("alike")), "chosen")
    return pairs.select(
        "pair_id",
        F.size(before).alias("common_turns"),
        F.array_join(F.transform(_pieces(before, trained_role), lambda p: p["text"]), "").alias("prompt"),
        *[_pieces(said_by(rest, name), trained_role).alias(name) for name in ("chosen", "rejected")],
    )

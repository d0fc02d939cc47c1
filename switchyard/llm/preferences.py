"""Format pairs of conversations for preference training.

A chosen and a rejected conversation mostly begin alike. The turns they share
become the prompt, rendered once; what follows becomes two completions, cut
into segments that say whether the model is trained on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row for each conversation, with its turns in order; repeated rows count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", turn.alias("one")).groupBy("conv_id").agg(F.array_sort(F.collect_set("one")).alias(name))


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _segments(turns: Column) -> Column:
    """Each turn as its opening, not trained on, and its text with the end mark,
    trained on where the assistant speaks."""
    parts = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), (t["role"] == "assistant").alias("trained")),
        ),
    )
    return F.flatten(parts)


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations of the same ``conv_id`` from two tables of turns
    (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``shared_turns`` (length of the longest common
    beginning, by role and text), ``prompt`` (those turns, rendered), and
    ``chosen`` and ``rejected``: the other turns as segments of ``text`` and
    ``trained``. Equal conversations have empty completions. Conversations in
    one table only, or without ``conv_id``, have no pair and are left out. Null
    roles and texts count as empty. Other columns are not read.
    """
    both = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    same = lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"])
    # A missing turn makes the comparison null, which counts as different.
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: ~F.coalesce(same(x, y), F.lit(False))), True)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    prompt = F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSE)))
    return both.withColumn("shared_turns", shared).select(
        "conv_id", "shared_turns", F.array_join(prompt, "").alias("prompt"), _segments(rest("a")).alias("chosen"), _segments(rest("b")).alias("rejected")
    )

"""Chat formatting of preference pairs: one prompt, two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"


def _rendered(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    role = F.coalesce(turn["role"], F.lit("user"))
    return F.concat(F.lit(before), role, F.lit(after), F.coalesce(turn["text"], F.lit("")), F.lit(CLOSING))


def _completion(turns: Column, shared: Column) -> Column:
    """Rendered turns after the prompt; only the assistant's are learned."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pairs`` (pair_id, chosen, rejected: arrays of role and text) -> training examples.

    The longest run of equal first turns is the prompt, rendered once. What follows
    in each conversation is its completion: an array of (text, learn), where learn
    marks the assistant's turns. Roles and texts that are both null are equal; a
    null conversation counts as empty. usable is false when nothing tells the two
    apart or a completion has no turn to learn.
    """
    turns = lambda c: F.coalesce(c, F.array().cast(pairs.schema[c].dataType))
    rows = pairs.select("pair_id", turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    both = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, both), F.slice("rejected", 1, both),
                      lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    at = F.array_position(same, False)
    rows = rows.withColumn("prompt_turns", F.when(at == 0, F.size(same)).otherwise(at - 1).cast("int"))
    out = rows.select(
        "pair_id", "prompt_turns",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), _rendered), "").alias("prompt"),
        _completion(F.col("chosen"), F.col("prompt_turns")).alias("chosen"),
        _completion(F.col("rejected"), F.col("prompt_turns")).alias("rejected"))
    learns = lambda c: F.exists(c, lambda t: t["learn"])
    return out.withColumn("usable", learns("chosen") & learns("rejected"))

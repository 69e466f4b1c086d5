"""Formatting preference pairs: one shared prompt, and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import materialise

#: How a turn is written; the trained part of a reply is its text with the closing mark.
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render chosen and rejected conversations turn by turn.

    ``turns`` has pair_id, side (chosen or rejected), turn, role and text.  The
    turns before the first one in which the two sides differ are the prompt and
    are rendered once; the rest of each side is its completion.

    Returns pair_id, part (prompt, chosen or rejected), turn, role, rendered,
    and mask_start and mask_length: the characters of ``rendered`` that count
    for the loss.  These are the replies of ``trained_role`` in completions; all
    else has length 0.  In order of turn, role and text the rows of a part make
    up its text; no conversation is gathered in one place, however long.

    Two equal conversations are all prompt.  A side without turns has an empty
    completion, and so has one that the other side continues.  Null turns come
    after all others; a null role is written as ``unknown`` and a null text as
    empty.  Rows repeated within a side count once.
    """
    last = F.lit((1 << 63) - 1)
    rows = turns.where(F.col("side").isin("chosen", "rejected")).select(
        "pair_id",
        "side",
        F.coalesce(F.col("turn").cast("long"), last).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    of = lambda side: F.max(F.col("side") == side).alias(side)
    rows = materialise(rows.groupBy("pair_id", "turn", "role", "text").agg(of("chosen"), of("rejected")), "preference_turns")
    split = rows.where("not (chosen and rejected)").groupBy(F.col("pair_id").alias("pair")).agg(F.min("turn").alias("first_difference"))
    joined = rows.join(split, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
    shared = F.coalesce(F.col("turn") < F.col("first_difference"), F.lit(True))
    sides = F.filter(F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected")), lambda x: x.isNotNull())
    joined = joined.withColumn("part", F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(sides)))
    before, after = OPEN.split("{role}")
    opening = F.concat(F.lit(before), "role", F.lit(after))
    trained = (F.col("part") != "prompt") & (F.col("role") == trained_role)
    return joined.select(
        "pair_id",
        "part",
        F.when(F.col("turn") != last, F.col("turn")).alias("turn"),
        "role",
        F.concat(opening, "text", F.lit(CLOSE)).alias("rendered"),
        F.length(opening).alias("mask_start"),
        F.when(trained, F.length("text") + len(CLOSE)).otherwise(0).alias("mask_length"),
    )

"""Render logged conversations as training text, without snapshots of conversations that went on.

Chat logs often save a conversation again after every turn. A hash of all turns so far, carried from turn to
turn, identifies each prefix; a conversation whose last hash is an inner hash of another one is a
snapshot of it and is dropped, and of equal conversations the one with the lowest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns hashed and rendered together; a longer conversation is rendered in parts.
PART_TURNS = 1024
START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, turn, last and the 128-bit hash (a, b) of all turns up to this one.

    The hash of a prefix is the exclusive or of its turns' hashes, each of which covers the turn number, so parts of
    a long conversation are summed side by side and then shifted by the parts before them.
    """
    # Hashes pass over nulls, so each value comes with a mark that says whether it is there.
    marked = [x for c in ("turn", "role", "text") for x in (F.col(c).isNull(), F.col(c))]
    values = [F.xxhash64(F.lit(salt), *marked) for salt in ("a", "b")]
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS)
    # Repeated rows count once. Rows that share a turn number belong to the same step.
    hashed = (turns.select("conv_id", "turn", part.alias("part"), values[0].alias("a"), values[1].alias("b")).distinct()
              .groupBy("conv_id", "part", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")))
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("part_a"), F.bit_xor("b").alias("part_b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(f"part_{c}").over(earlier), F.lit(0)).alias(f"part_{c}") for c in "ab"],
                          (F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull()).alias("last_part"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn")
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.select("conv_id", "part", "turn", *[F.bit_xor(c).over(running).alias(c) for c in "ab"],
                           F.lead("a").over(within).isNull().alias("last_here"))
    return rolled.join(shifts, ["conv_id", "part"]).select(
        "conv_id", "turn", (F.col("last_part") & F.col("last_here")).alias("last"),
        F.col("a").bitwiseXOR(F.col("part_a")).alias("a"), F.col("b").bitwiseXOR(F.col("part_b")).alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_copies (equal conversations, itself included) of conversations that no other one continues."""
    prefixes = prefix_hashes(turns)
    whole = prefixes.where("last").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = prefixes.where("not last").select("a", "b").distinct()
    return whole.join(inner, ["a", "b"], "left_anti").select("conv_id", "n_copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the text are broken up, so no text can fake a turn."""
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_", "<| im_")
    return F.concat(F.lit(START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit(END + "\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, part, n_copies, n_turns and text of the maximal conversations of ``turns`` (conv_id, turn, role, text).

    Turns without a conv_id are one conversation. Turns follow their number; a null one comes first. Null texts render as empty turns, null roles as
    ``unknown``, repeated rows once. Conversations over 1,024 turns continue in further parts.
    """
    # Inside a struct, a missing conv_id equals another one. Other columns of the input don't matter.
    turns = turns.select(F.struct("conv_id").alias("conv_id"), "turn", "role", "text")
    kept = maximal_conversations(turns)
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS)
    parts = (turns.join(kept, "conv_id").groupBy("conv_id", part.alias("part"), "n_copies")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))
    return parts.select("conv_id.conv_id", "part", "n_copies", F.size("turns").alias("n_turns"),
                        F.array_join(F.transform("turns", lambda t: rendered_turn(t["role"], t["text"])), "").alias("text"))

"""Mix sources to target weights by balanced sampling with the cube method.

Each source's target size is a multiple of what it has. A document is taken as often as the whole part
of that multiple, and once more with the remaining fraction as its probability. The cube method decides
those fractions: it moves the probabilities of three documents at a time along the direction that
keeps both their expected number and their expected size, until one of them reaches 0 or 1. Blocks
of documents are decided side by side; the at most two documents that each block leaves open, and some shorter ones
held back to balance them, meet in fewer blocks, until one small landing problem per source is left.
"""

from __future__ import annotations

import random
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevcast.llm.text import number_copies, words

# Documents of one source decided together.
BLOCK_ROWS = 4096
MOST_REPEATS = 3
SURE = 1e-9


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target per source of ``sizes`` (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share the whole size by
    weight. No target exceeds three times its source's size; the excess is shared by the others. With
    sources ordered by size per weight, the capped ones come first, so one running sum finds the
    share per weight. There is one row per source here, not per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("place", order).withColumn("weight", ((F.col("place") - 1) % 3 + 1).cast("double"))
    limit = MOST_REPEATS * F.col("source_size")
    rising = Window.orderBy(limit / F.col("weight"), "place")
    capped = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(Window.partitionBy()) - capped) / rest
    shared = weighed.withColumn("share", share).withColumn("free", F.col("share") * F.col("weight") <= limit)
    final = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), "place", "share"))).over(Window.partitionBy())
    return shared.withColumn("final", final["share"]).select(
        "source", "place", "source_size", "source_rows",
        F.least(limit.cast("double"), F.col("final") * F.col("weight")).alias("target"))


def land(sizes: list[float], expected: list[float], chances: list[float]) -> list[float]:
    """Decide the last open documents so that the taken size stays nearest to what was expected.

    Where even the best decision misses, documents already decided are turned over, each one the
    document that brings the taken size closest, until none brings it closer. ``expected`` are the chances before any was moved.
    """
    opened = [i for i, p in enumerate(chances) if 0 < p < 1]
    missing = sum(s * (p - q) for s, p, q in zip(sizes, expected, chances))
    best = min(product((0.0, 1.0), repeat=len(opened)), key=lambda take: (
        abs(missing - sum(sizes[i] * (t - chances[i]) for i, t in zip(opened, take))), take))
    for i, taken in zip(opened, best):
        missing -= sizes[i] * (taken - chances[i])
        chances[i] = taken
    free = [i for i, p in enumerate(expected) if SURE < p < 1 - SURE]
    while free:
        after = lambda i: abs(missing - sizes[i] * (1 - 2 * chances[i]))
        i = min(free, key=lambda i: (after(i), i))
        if after(i) >= abs(missing):
            break
        missing -= sizes[i] * (1 - 2 * chances[i])
        chances[i] = 1 - chances[i]
    return chances


def move_chances(sizes: list[float], chances: list[float], seed: int, last: bool, held: int = 0) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and their expected size; at most two stay open.

    Larger documents are decided first, so that what stays open is small. With ``last`` those are
    decided too; otherwise up to ``held`` documents of the shorter half keep their probability.
    """
    draw, expected, chances = random.Random(seed), chances, list(chances)
    order = sorted((i for i, p in enumerate(chances) if SURE < p < 1 - SURE), key=lambda i: (-sizes[i], i))
    if held and not last:
        shorter = order[len(order) // 2:]
        kept = set(shorter[::-(-len(shorter) // held) or 1])
        order = [i for i in order if i not in kept]
    active: list[int] = []
    for i in [*order, None]:
        if i is not None:
            active.append(i)
        while len(active) == 3 or i is None and len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            s = [sizes[k] for k in active]
            way = [s[2] - s[1], s[0] - s[2], s[1] - s[0]] if len(s) == 3 else [0.0, 0.0]
            if not any(way):
                way = [1.0, -1.0, 0.0][:len(s)]
            room = lambda sign: min((1 - chances[k] if sign * w > 0 else chances[k]) / abs(w) for k, w in zip(active, way) if w)
            up, down = room(1), room(-1)
            step = up if draw.random() * (up + down) < down else -down
            for k, w in zip(active, way):
                p = chances[k] + step * w
                chances[k] = 0.0 if p < SURE else 1.0 if p > 1 - SURE else p
            active = [k for k in active if 0 < chances[k] < 1]
    return land(sizes, expected, chances) if last else chances


def decide_block(held: int):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "tie"], ascending=[False, True], kind="stable")
        seed = int(rows["tie"].iloc[0]) ^ len(rows)
        last = rows["blocks"].iloc[0] == 1
        return rows.assign(chance=move_chances(rows["size"].tolist(), rows["chance"].tolist(), seed, last, held))

    return decide


def mix_sources(docs: DataFrame, ids: list[str]) -> DataFrame:
    """Per row of ``docs`` (source, text and the columns ``ids``): size, source_size, target and copies.

    ``copies`` is how often the mix takes the row, 0 to 3. A null text has size 0; a null source is a
    source of its own. Repeated rows are decided one by one. The same rows give the same mix.
    """
    sized = docs.select(*ids, "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    # Every row has a number of its own, so rows that share their id or everything still spread over all blocks.
    own = F.xxhash64(*ids, "text_hash", "copy").alias("tie")
    sized = number_copies(sized, "copy").select(*ids, "source", "size", own).checkpoint()
    targets = source_targets(sized).checkpoint()
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # One row per source: the join only ships the table of sources, or splits hot ones if it is large.
    rated = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        *ids, "size", "tie", "place", "source_size", "target", "source_rows", F.floor(rate + SURE).alias("whole"),
        F.greatest(rate - F.floor(rate + SURE), F.lit(0.0)).alias("chance"))
    blocks = F.ceil(F.col("source_rows") / BLOCK_ROWS)
    most = targets.agg(F.max("source_rows")).first()[0] or 0
    most_blocks, held = -(-most // BLOCK_ROWS), BLOCK_ROWS // 32
    decided, pending = [], rated.withColumn("blocks", blocks)
    while True:
        keyed = pending.withColumn("block", F.pmod(F.xxhash64("tie", F.lit("block")), F.col("blocks")))
        done = keyed.groupBy("place", "block").applyInPandas(decide_block(held), keyed.schema).checkpoint()
        open_row = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(done.where(~open_row))
        # A source in one block is decided wholly.
        if most_blocks <= 1:
            break
        # Every other block leaves two documents open at most, besides those held back.
        most_blocks = -(-most_blocks * (2 + held) // BLOCK_ROWS)
        pending = done.where(open_row).drop("block").withColumn("blocks", F.ceil(F.col("blocks") * (2 + held) / BLOCK_ROWS))
    every = decided[0]
    for more in decided[1:]:
        every = every.unionByName(more)
    return every.select(*ids, "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))

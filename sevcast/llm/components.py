"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``u``, the lowest node among itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root (the lowest node of its component), for every node that has a link.

    ``links`` has columns u and v of one orderable type; direction, repeats and self-links don't
    matter, rows with a null are left out. Alternating large-star and small-star steps hang
    every node below the lowest node it can see until nothing changes. Hot nodes are pre-aggregated
    before each shuffle, and each step is written to the checkpoint folder, so a lost executor costs
    one step at most.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        # Large star: higher neighbours of a node go to its lowest neighbour.
        large = (both.join(_lowest_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        # Small star: a node and its lower neighbours go to the lowest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)

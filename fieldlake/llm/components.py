"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and its ``component`` (smallest node reachable) for every node
    of ``links`` (``a``, ``b``) that is not the smallest itself.

    Alternates two steps until every component is a star around its smallest
    node: larger neighbours move to the smallest neighbour, then a node and its
    smaller neighbours do.  Each step keeps one row per link, takes minima that
    combine before the shuffle, and never gathers a node's neighbours, so a
    node with very many links is no burden.  The number of rounds grows with
    the logarithm of the graph's width.
    """
    star = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    star, before, step = work.save(star, "links-0"), None, 0
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return star.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        step += 1
        star, before = work.save(small.union(least.select("u", F.col("m").alias("v"))).distinct(), f"links-{step}"), state
        work.drop(f"links-{step - 1}")

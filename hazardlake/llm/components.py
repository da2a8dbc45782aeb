"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import Workspace


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (u, v) the smallest of u and all v linked from it."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("m", "u"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    stars = _with_smallest(links)
    moved = stars.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(stars.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame, space: Workspace, name: str = "links") -> DataFrame:
    """Smallest node reachable from every linked node: columns node and component.

    ``links`` has columns a and b of one orderable type; direction, repeats and self-links
    don't matter. Each round points nodes at smaller neighbours (first the larger ones,
    then the smaller ones) until every component is a star, after a number of rounds that
    grows with the logarithm of its size. Each round is written, so lineage stays short.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, seen, turn = space.save(now, f"{name}_0"), None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        now = space.save(_small_star(_large_star(now)), f"{name}_{turn}")
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

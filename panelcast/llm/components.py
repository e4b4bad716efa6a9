"""Connected components of an undirected graph given as links, in a few joins over shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link to another.

    Each round points the neighbours of a node at the smallest of them, first upwards and then downwards, which
    at least halves paths; it ends when no link changes. Links are written to the shared folder in every
    round. A hub's links are grouped only by aggregates that combine before the shuffle, never in one task.
    """
    links = cut_lineage(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                        .where("a < b").distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours move to the smallest node seen from here.
        up = (both.where("b > a").join(root, "a").select(F.col("root").alias("a"), "b"))
        lower = up.groupBy("b").agg(F.min("a").alias("root"))
        # Smaller neighbours, and the node itself, move to the smallest of them.
        down = up.join(lower, "b").select(F.col("root").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        after = cut_lineage(down.where("a < b").distinct())
        same = links.count() == after.count() and after.join(links, ["a", "b"], "left_anti").isEmpty()
        links = after
        if same:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())

"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import stored


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """Links each node's neighbours to the least node among them and itself.
    ``both``: looks at all neighbours and moves the greater ones; otherwise it
    looks at the lesser ones only and moves these and the node."""
    near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both:
        near = near.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    moved = near.join(least, "u")
    if both:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("v").alias("a"), F.col("least").alias("b"))
                 .union(least.select(F.col("u").alias("a"), F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the least
    node that it is connected with. Nulls and links of a node to itself are left
    out. Works by alternating large and small stars, whose number of rounds
    grows with the logarithm of the longest path."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = links.agg(mark).first()[0]
    while before is not None:
        links = stored(_stars(_stars(links, both=True), both=False), "links")
        after = links.agg(mark).first()[0]
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())

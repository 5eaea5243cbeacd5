"""Influence of users in networks of who comments on whom.

A user is influential if influential users comment on them (PageRank with a
damping of 0.85). Up to a factor, a user's influence is what arrives over all
ways of following links from everybody, where each step passes on 85%. Every round
follows the links one step further and adds what arrives; the sum over a network is
then scaled to 1, which also accounts for users who comment on nobody.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import stored

DAMPING = 0.85
#: Largest relative error of any user's influence.
PRECISION = 1e-5


def rank_users(links: DataFrame) -> DataFrame:
    """``(network, user, comments, commenters, influence)`` from ``links (network,
    source, target)``, one row for each comment. Influences of a network sum to 1."""
    counted = stored(links.groupBy("network", "source", "target").agg(F.count(F.lit(1)).alias("n")), "user-links")
    given = counted.groupBy("network", "source").agg(F.sum("n").alias("given"))
    edges = stored(counted.join(given, ["network", "source"]).select("network", "source", "target", (F.col("n") / F.col("given")).alias("part")), "link-parts")
    received = counted.groupBy("network", F.col("target").alias("user")).agg(F.sum("n").alias("comments"), F.count(F.lit(1)).alias("commenters"))
    zero = F.lit(0).cast("bigint")
    users = stored(counted.select("network", F.col("source").alias("user")).distinct().join(received, ["network", "user"], "full")
                   .select("network", "user", F.coalesce("comments", zero).alias("comments"), F.coalesce("commenters", zero).alias("commenters")), "linked-users")

    arrived = [users.select("network", "user", F.lit(1.0).alias("amount"))]
    left = users.count()
    while left * DAMPING / (1 - DAMPING) > PRECISION:  # all that can still arrive; everybody has at least 1
        sent = arrived[-1].withColumnRenamed("user", "source")
        step = edges.join(sent, ["network", "source"]).groupBy("network", F.col("target").alias("user")).agg(
            F.sum(F.lit(DAMPING) * F.col("part") * F.col("amount")).alias("amount"))
        arrived.append(stored(step, "arrived-influence"))
        left = arrived[-1].agg(F.sum("amount")).first()[0] or 0.0
    amounts = stored(reduce(DataFrame.union, arrived).groupBy("network", "user").agg(F.sum("amount").alias("amount")), "influence")
    whole = amounts.groupBy("network").agg(F.sum("amount").alias("whole"))
    return (users.join(amounts, ["network", "user"]).join(whole, "network")
            .select("network", "user", "comments", "commenters", (F.col("amount") / F.col("whole")).alias("influence")))

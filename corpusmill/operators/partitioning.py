"""Dealing rows out before CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` into a fixed number of partitions that
    adaptive execution leaves as they are. Later joins and aggregates on the
    same keys need no further shuffle, and work after them stays spread."""
    return df.repartition(_parallelism(df), *keys)


def spread(scan: DataFrame, key: str) -> DataFrame:
    """A table scan, dealt out by ``key`` only if it has fewer splits than the
    cluster has cores; a large table passes through. For scans with row-local
    steps only: counting the partitions of a plan with a shuffle would run it."""
    if scan.rdd.getNumPartitions() >= scan.sparkSession.sparkContext.defaultParallelism:
        return scan
    return partitioned(scan, key)


def dealt_by_size(df: DataFrame, size: Column, at_most: int, *keys: str) -> DataFrame:
    """``df`` dealt out, by ``keys`` if given, so that the ``size`` of the rows of a
    partition adds up to about ``at_most``: a larger table gets more partitions, not
    larger ones. Runs ``df`` once for the sum, so it should be stored."""
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    return df.repartition(max(_parallelism(df), -(-total // at_most)), *keys)

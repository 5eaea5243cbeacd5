"""Staging exports of crawled microblog and forum threads.

A staged document is ``_id, collection, key, value, tokens, staged_at`` where
``value`` nests the post and its comment list. ``tokens`` null means the row
still waits for enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT = T.StructType([
    T.StructField("comment", T.StringType()),
    T.StructField("user", T.StringType()),
])

POST_VALUE = T.StructType([
    T.StructField("mid", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("retweet_num", T.LongType()),
    T.StructField("comment_comment", T.ArrayType(COMMENT)),
])

STAGED_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", POST_VALUE),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("staged_at", T.TimestampType()),
])

MICROBLOG_STAGING = "weibo_data"
FORUM_STAGING = "bbs_data"


def read_staged_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a staging export (Parquet or JSON lines) with the declared nested schema."""
    return spark.read.schema(STAGED_SCHEMA).format(fmt).load(path)


def scan_staged_posts(staged: DataFrame) -> DataFrame:
    """One row per staged document: an exactly repeated ``_id`` counts once.
    Copies are combined map-side before the shuffle."""
    return staged.dropDuplicates(["_id"])


def filter_untokenized(staged: DataFrame) -> DataFrame:
    """Rows still waiting for enrichment: no token list at all. An empty list
    means done. A table without a ``tokens`` column is entirely pending."""
    if "tokens" not in staged.columns:
        return staged
    return staged.where(F.col("tokens").isNull())

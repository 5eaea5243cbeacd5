"""Stoplist and user lexicon, read from their raw text lines.

Both files are small configuration. The operators that use them read them
through :func:`collect_bounded`, which refuses a table over a size limit
instead of silently shipping an unbounded table to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import UNICODE_SPACE, strip_unicode


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 text file as one ``line`` per row, in file order."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def load_stopwords(lines: DataFrame) -> DataFrame:
    """The distinct non-empty lines, stripped of Unicode whitespace. Case is
    kept, and a byte-order mark stays part of its word."""
    return (lines.select(strip_unicode(F.col("line")).alias("word"))
            .where(F.col("word") != "")
            .distinct())


def load_lexicon(lines: DataFrame) -> DataFrame:
    """``word [freq [tag]]`` lines to one row per word with its frequency.

    Blank lines are ignored, a missing or non-integer frequency is null, and a
    word given on several lines takes the values of its last line in row order.
    """
    numbered = lines.withColumn("_row", F.monotonically_increasing_id())
    fields = F.split(strip_unicode(F.col("line")), f"{UNICODE_SPACE}+")
    parsed = (numbered
              .select("_row", fields.alias("fields"))
              .where(F.get(F.col("fields"), 0) != "")
              .select("_row",
                      F.get(F.col("fields"), 0).alias("word"),
                      F.get(F.col("fields"), 1).try_cast("bigint").alias("freq")))
    return (parsed.groupBy("word")
            .agg(F.max_by(F.struct("freq"), "_row")["freq"].alias("freq")))


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Rows of a configuration table, refusing more than ``limit`` of them."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is expected to be a small dictionary")
    return rows

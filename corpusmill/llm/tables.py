"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``used`` ones renamed, so that no column
    added on the way can meet one of the same name, and the function that brings
    back the columns of ``docs`` under their names, and no others."""
    inner = [c if c in used else f"aside_{i}" for i, c in enumerate(docs.columns)]
    names = docs.columns
    return docs.toDF(*inner), lambda df: df.select(*[F.col(i).alias(c) for i, c in zip(inner, names)])

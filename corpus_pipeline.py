"""Cleans a document table for language-model training and tokenizes it.

Toxic documents go, then all but one document of each group of near duplicates,
then documents that share passages with the benchmark. Secrets in the rest are
masked. The last stage adds token ids. Each stage reads the Parquet files that
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.llm.bpe import add_tokens, read_vocabulary
from corpusmill.llm.decontaminate import remove_contaminated
from corpusmill.llm.near_duplicates import drop_near_duplicates
from corpusmill.llm.secrets import mask_secrets
from corpusmill.llm.secrets import train as train_secret_models
from corpusmill.llm.tables import read_table
from corpusmill.llm.toxicity import drop_toxic, trained_on
from corpusmill.session import stored


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return drop_toxic(docs, trained_on(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and other random strings in the texts."""
    return mask_secrets(docs, train_secret_models(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return add_tokens(docs, read_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Input tables of a crawl-to-corpus run and the derived frames jobs share.

A run reads one folder holding Parquet tables: ``crawl_files`` (the crawl
tree listing), ``staged_posts``, ``stored_docs`` (the document table of earlier
loads), ``routes``, ``stopwords`` and ``lexicon``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.routing import add_route
from corpusmill.operators.segment import Tokenizer
from corpusmill.sources.crawl import (
    POST_KIND,
    distinct_versions,
    has_txt_extension,
    parse_crawl_records,
    read_crawl_listing,
)
from corpusmill.sources.dictionaries import load_lexicon, load_stopwords
from corpusmill.sources.staging import read_staged_posts

DOC_COLUMNS = ["src_file", "kind", "source_url", "timestamp", "domain", "text", "tokens",
               "new_attr", "stored_at"]


class Inputs:
    """Lazily read tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def crawl_files(self) -> DataFrame:
        return read_crawl_listing(self.spark, f"{self.data_dir}/crawl_files.parquet")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def stored_docs(self) -> DataFrame:
        return self.table("stored_docs").select(*DOC_COLUMNS)

    @property
    def staged_posts(self) -> DataFrame:
        return read_staged_posts(self.spark, f"{self.data_dir}/staged_posts.parquet")

    @property
    def stopwords(self) -> DataFrame:
        return load_stopwords(self.table("stopwords"))

    @property
    def lexicon(self) -> DataFrame:
        return load_lexicon(self.table("lexicon"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self.spark, self.lexicon, self.stopwords)

    def routed_files(self, keep_unrouted: bool = True) -> DataFrame:
        """Crawl file rows with ``kind`` (null when unrouted); content untouched."""
        return add_route(self.crawl_files, self.routes, keep_unrouted=keep_unrouted)

    def page_versions(self, paths: DataFrame | None = None) -> DataFrame:
        """Distinct ``.txt`` versions that are not post files (unrouted included),
        of all paths or of ``paths`` (a ``src_file`` column)."""
        files = self.routed_files().where(has_txt_extension(F.col("src_file")))
        files = files.where(F.col("kind").isNull() | (F.col("kind") != POST_KIND))
        if paths is not None:
            files = files.join(paths, "src_file", "left_semi")
        return distinct_versions(files)

    def page_records(self) -> DataFrame:
        """parse_crawl_records over the page versions (``ok`` false included)."""
        return parse_crawl_records(self.page_versions())

    def parsed_pages(self) -> DataFrame:
        """Page records that parsed: one row per (src_file, modified)."""
        return self.page_records().where(F.col("ok"))

    def post_versions(self) -> DataFrame:
        """Distinct ``.txt`` versions routed to the post kind."""
        files = self.routed_files(keep_unrouted=False)
        files = files.where(has_txt_extension(F.col("src_file")) & (F.col("kind") == POST_KIND))
        return distinct_versions(files)

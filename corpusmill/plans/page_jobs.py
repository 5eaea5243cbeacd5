"""Jobs over parsed page records: markup cleaning, line density, article
text, and per-page document fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text as markup
from corpusmill.functions.times import utc_day, with_crawl_time
from corpusmill.functions.urls import url_domain
from corpusmill.operators import density
from corpusmill.operators.articles import with_article_text
from corpusmill.plans.inputs import Inputs
from corpusmill.sources.crawl import PAGE_KINDS

KEYS = ["src_file", "modified"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).parsed_pages().select(*KEYS, "source_url", "raw_time", "html", "kind")


def strip_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML without scripts, styles, comments, meta tags and ad slots."""
    return _pages(spark, data_dir).select(*KEYS, markup.strip_noise(F.col("html")).alias("clean"))


def collapse_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML with whitespace-only lines emptied and newline runs collapsed."""
    return _pages(spark, data_dir).select(*KEYS, markup.collapse_blank_lines(F.col("html")).alias("collapsed"))


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML with every tag deleted, entities left encoded."""
    return _pages(spark, data_dir).select(*KEYS, markup.strip_tags(F.col("html")).alias("text"))


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All text outside tags, scripts and styles removed, entities decoded."""
    return _pages(spark, data_dir).select(*KEYS, markup.visible_text(F.col("html")).alias("text"))


def reflow_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML with a line break before each block tag."""
    return _pages(spark, data_dir).select(*KEYS, markup.reflow(F.col("html")).alias("reflowed"))


def link_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned line: anchor text length and tag-free text length."""
    return density.link_text_stats(_pages(spark, data_dir), KEYS)


def weight_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned line: media-weighted scoring copy and media counts."""
    return density.weight_media_lines(_pages(spark, data_dir), KEYS)


def score_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned line: its density score."""
    return density.score_line_blocks(_pages(spark, data_dir), KEYS)


def best_span_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's dense span by the classic search."""
    return density.best_span(_pages(spark, data_dir), KEYS, mode="compat")


def best_span_optimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's maximum-sum span of lines."""
    return density.best_span(_pages(spark, data_dir), KEYS, mode="optimal")


def span_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compat span with character offsets in the cleaned content."""
    return density.span_offsets(_pages(spark, data_dir), KEYS)


def extract_dense_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning run of lines of each page, with markup."""
    return density.extract_dense_region(_pages(spark, data_dir), KEYS)


def extract_dense_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text first, then its densest run of lines."""
    return density.extract_dense_text(_pages(spark, data_dir), KEYS)


def page_link_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: link and text characters, media counts and link density."""
    pages = _pages(spark, data_dir).select(*KEYS, url_domain(F.col("source_url")).alias("domain"), "html")
    return density.page_link_density(pages, KEYS).select(
        *KEYS, "domain", F.col("lines").cast("int").alias("lines"), "link_chars", "text_chars",
        "images", "embeds", "density")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main article body of each page as plain text."""
    pages = _pages(spark, data_dir).select(*KEYS, url_domain(F.col("source_url")).alias("domain"), "html")
    return with_article_text(pages).select(*KEYS, "domain", "text")


def page_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crawled page: domain, article text and its number of tokens."""
    i = Inputs(spark, data_dir)
    pages = i.parsed_pages().select(*KEYS, url_domain(F.col("source_url")).alias("domain"), "html")
    articles = with_article_text(pages).withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    tokenized = i.tokenizer.add_tokens(articles, "text", "_tokens")
    return tokenized.select(*KEYS, "domain", "text", F.size("_tokens").cast("int").alias("n_tokens"))


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed page records of page kinds in the stored document layout (no HTML)."""
    pages = Inputs(spark, data_dir).parsed_pages().where(F.col("kind").isin(*PAGE_KINDS))
    timed = with_crawl_time(pages.select("kind", *KEYS, "source_url", "raw_time"))
    return (timed.where(~F.col("rejected"))
            .select("kind", *KEYS, "source_url", "timestamp",
                    url_domain(F.col("source_url")).alias("domain"),
                    F.lit(1).cast("int").alias("new_attr")))


def documents_per_domain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per domain and UTC crawl day, counting each path's earliest
    version once, with the kinds seen."""
    docs = project_documents(spark, data_dir)
    earliest = (docs.groupBy("kind", "src_file")
                .agg(F.min_by(F.struct("domain", "timestamp"), F.col("modified")).alias("_row"))
                .select("kind", "src_file", "_row.*"))
    day = utc_day(F.col("timestamp"))
    return earliest.groupBy("domain", day.alias("day")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.array_sort(F.collect_set("kind")).alias("kinds"))

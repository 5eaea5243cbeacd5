"""Jobs over the pages of crawled sites: what changed between crawls, and what a
site repeats on all its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import text_lines
from corpusmill.operators.revisions import revisions
from corpusmill.operators.templates import template_lines, without_templates
from corpusmill.plans.inputs import Inputs
from corpusmill.session import stored
from corpusmill.sources.crawl import parse_crawl_records


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines that each re-crawled page lost, gained and kept against the
    version before. Only files that arrived more than once are read and parsed."""
    i = Inputs(spark, data_dir)
    repeated = (i.crawl_files.select("src_file", "modified").groupBy("src_file")
                .agg((F.min("modified") < F.max("modified")).alias("again")).where("again"))
    pages = parse_crawl_records(i.page_versions(repeated.select("src_file"))).where("ok")
    texts = pages.select("src_file", "modified", text_lines(F.col("html")).alias("lines"))
    return revisions(stored(texts, "page-lines"))


def host_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's own text: without the lines that its host repeats across pages.
    The template lines of every host are written as a table."""
    pages = Inputs(spark, data_dir).parsed_pages()
    host = F.try_element_at(F.split("src_file", "/"), F.lit(5))
    versions = stored(pages.select("src_file", "modified", host.alias("host"), text_lines(F.col("html")).alias("lines")), "page-lines")
    latest = versions.groupBy(F.col("src_file").alias("path")).agg(F.max("modified").alias("last"))
    current = versions.join(latest, (F.col("src_file") == F.col("path")) & (F.col("modified") == F.col("last")), "left_semi")
    found = without_templates(current, stored(template_lines(current), "host-templates"))
    return found.select("src_file", "host", F.array_join("own_lines", "\n").alias("text"),
                        (F.size("lines") - F.size("own_lines")).cast("bigint").alias("template_lines"))

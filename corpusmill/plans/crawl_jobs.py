"""Jobs over the crawl tree listing: scans, routing, parsing, validation and
crawl-volume reports. Each takes a session and the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.times import with_crawl_time, yearless_post_time
from corpusmill.functions.urls import url_domain
from corpusmill.operators import routing
from corpusmill.operators.validation import validate_versions
from corpusmill.plans.inputs import Inputs
from corpusmill.session import run_dir, stored
from corpusmill.sources import crawl


def scan_crawl_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visible path with its current version's time and size."""
    return crawl.scan_crawl_tree(Inputs(spark, data_dir).crawl_files.drop("content"))


def filter_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose name ends exactly in ``.txt``."""
    files = Inputs(spark, data_dir).crawl_files.select("src_file", "modified")
    return crawl.filter_extension(files)


def route_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routed path with its source kind and winning fragment."""
    i = Inputs(spark, data_dir)
    return routing.route_sources(i.crawl_files.select("src_file"), i.routes)


def routing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths matched by fragments of several kinds, with the kind chosen."""
    i = Inputs(spark, data_dir)
    return routing.routing_conflicts(i.crawl_files.select("src_file"), i.routes)


def parse_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL, crawl time and HTML of each page file version."""
    return Inputs(spark, data_dir).page_records().select(
        "src_file", "modified", "source_url", "raw_time", "html", "ok")


def parse_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post file version parsed as one JSON object, or rejected with a reason."""
    posts = crawl.parse_post_files(Inputs(spark, data_dir).post_versions())
    return posts.select("src_file", "modified", "content", "date", "heat", "user", "source", "ok", "reason")


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-crawl summary per path."""
    return crawl.latest_file_versions(Inputs(spark, data_dir).crawl_files.drop("content"))


def stale_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents whose source file left the crawl tree (anti join on the path)."""
    i = Inputs(spark, data_dir)
    paths = i.crawl_files.select("src_file").distinct()
    stale = i.stored_docs.join(paths, "src_file", "left_anti")
    return stale.groupBy("kind", "src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("stored_at").alias("last_stored"))


def normalize_crawl_time(spark: SparkSession, data_dir: str, lenient: bool = False) -> DataFrame:
    """Crawl time strings of parsed pages to timestamps, or a rejection."""
    pages = Inputs(spark, data_dir).parsed_pages()
    timed = with_crawl_time(pages.select("src_file", "modified", "raw_time"), lenient=lenient)
    return timed.select("src_file", "modified", "raw_time", "timestamp", "rejected")


def normalize_crawl_time_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`normalize_crawl_time`, also accepting whole-second epochs and
    fractional seconds."""
    return normalize_crawl_time(spark, data_dir, lenient=True)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page versions that arrived more than a day after their crawl time."""
    times = normalize_crawl_time(spark, data_dir).where(F.col("timestamp").isNotNull())
    delay = F.floor((F.unix_micros("modified") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return (times.select("src_file", "modified", "timestamp", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > 86400))


def url_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network location of each parsed page's URL."""
    pages = Inputs(spark, data_dir).parsed_pages()
    return pages.select("src_file", "modified", "source_url", url_domain(F.col("source_url")).alias("domain"))


def yearless_post_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-file dates to timestamps in 2014."""
    posts = crawl.parse_post_files(Inputs(spark, data_dir).post_versions()).where(F.col("ok"))
    ts, rejected = yearless_post_time(F.col("date"))
    return posts.select("src_file", "modified", "date", ts.alias("timestamp"), rejected.alias("rejected"))


def validate_crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per crawl file version: skipped, rejected with a reason, or
    accepted. Outcomes are written once to the shared folder (rejected
    versions form the quarantine table) and read back from there."""
    i = Inputs(spark, data_dir)
    outcomes = validate_versions(i.routed_files()).select("src_file", "modified", "kind", "status", "reason")
    path = run_dir(spark, "crawl-outcomes")
    outcomes.write.partitionBy("status").parquet(path)
    written = spark.read.schema(outcomes.schema).parquet(path)
    return written.select("src_file", "modified", "kind", "status", "reason")


def quarantined_crawl_files(spark: SparkSession, path: str) -> DataFrame:
    """The rejected versions of a validation run written to ``path``."""
    return spark.read.parquet(path).where("status = 'rejected'")


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and bytes by kind, outcome and reason."""
    i = Inputs(spark, data_dir)
    outcomes = validate_versions(i.routed_files())
    return outcomes.groupBy("kind", "status", "reason").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def crawl_volume_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, paths, bytes and share of all routed versions per kind and
    host directory. The total for the share is one distributed sum over the
    grouped result, so no single task ever holds every host."""
    i = Inputs(spark, data_dir)
    files = i.crawl_files.drop("content")
    routed = routing.add_route(files, i.routes)
    versions = crawl.distinct_versions(routed)
    host = F.try_element_at(F.split("src_file", "/"), F.lit(5))
    grouped = stored(versions.groupBy("kind", host.alias("host")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("src_file").alias("paths"),
        F.sum("length").alias("bytes"),
    ), "host-volumes")
    total = grouped.agg(F.sum("files")).first()[0] or 0
    return grouped.withColumn("share", F.col("files") / F.lit(float(total)) if total else F.lit(None).cast("double"))

"""One outcome per crawl file version before extraction, and quarantine.

Checks, first failing wins: not a ``.txt`` name (skipped, ``extension``); no
route (skipped, ``unrouted``); bytes not UTF-8 (rejected, ``encoding``); for
page kinds fewer than two lines (``short``) or a rejected crawl time
(``bad_time``); for post files a malformed post (``bad_post``) or a date that
is not a month-day time (``bad_date``). Anything else is accepted.

Every file is read once. Its content goes to the parser of its kind; the other
parser gets none and has nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.times import with_crawl_time, yearless_post_time
from corpusmill.sources.crawl import (
    POST_KIND,
    distinct_versions,
    has_txt_extension,
    parse_crawl_records,
    parse_post_files,
)


def validate_versions(routed_files: DataFrame) -> DataFrame:
    """Outcome per distinct (src_file, modified) of routed crawl files (kind
    null when unrouted); ``length`` is kept for volume reports."""
    versions = distinct_versions(routed_files)
    txt, is_post = has_txt_extension(F.col("src_file")), F.col("kind") == POST_KIND
    skip = F.when(~txt, "extension").when(F.col("kind").isNull(), "unrouted")
    listed = versions.select("src_file", "modified", "length", "kind", skip.alias("_skip"), "content")
    files = listed.select("src_file", "modified", "length", "kind", "_skip",
                          F.when(F.col("_skip").isNull() & is_post, F.col("content")).alias("_post_content"),
                          F.when(F.col("_skip").isNull() & ~is_post, F.col("content")).alias("content"))
    utf8 = F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(False))
    pages = with_crawl_time(parse_crawl_records(files.withColumn("_utf8", utf8)), rejected="_bad_time")
    page_reason = F.when(~F.col("_utf8"), "encoding").when(~F.col("ok"), "short").when(F.col("_bad_time"), "bad_time")
    posts = parse_post_files(pages.select("src_file", "modified", "length", "kind", "_skip", page_reason.alias("_page_reason"),
                                          F.col("_post_content").alias("content")))
    _, bad_date = yearless_post_time(F.col("date"))
    post_reason = F.when(F.col("reason") == "encoding", "encoding").when(~F.col("ok"), "bad_post").when(bad_date, "bad_date")
    rejected = F.when(is_post, post_reason).otherwise(F.col("_page_reason"))
    return posts.select(
        "src_file", "modified", "length", "kind",
        F.when(F.col("_skip").isNotNull(), "skipped").when(rejected.isNotNull(), "rejected").otherwise("accepted").alias("status"),
        F.when(F.col("_skip").isNotNull(), F.col("_skip")).otherwise(rejected).alias("reason"))

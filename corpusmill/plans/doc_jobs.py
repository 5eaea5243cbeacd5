"""Jobs over the stored document table: key enforcement, loads into the
versioned table, re-tokenization, corpus export and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.urls import url_domain
from corpusmill.functions.times import with_crawl_time
from corpusmill.operators.segment import remove_stopwords_frame
from corpusmill.operators.segment import render_tokens as join_tokens
from corpusmill.operators.partitioning import partitioned, spread
from corpusmill.plans.inputs import DOC_COLUMNS, Inputs
from corpusmill.session import run_dir, stored
from corpusmill.sinks.tables import VersionedTable
from corpusmill.sources.crawl import PAGE_KINDS

DOC_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("new_attr", T.IntegerType()),
    T.StructField("stored_at", T.TimestampType()),
])
DOC_KEYS = ["kind", "src_file"]
# Kinds whose documents are unique per path; forum pages may repeat a path.
UNIQUE_PATH_KINDS = ("blog", "news", "magazines")


def document_table(spark: SparkSession, root: str) -> VersionedTable:
    """The document table: one partition per source kind."""
    return VersionedTable(spark, root, DOC_SCHEMA, partition_by=["kind"])


def seeded_document_table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """A fresh document table in the shared folder, loaded with the stored documents."""
    table = document_table(spark, run_dir(spark, name))
    table.write_version(Inputs(spark, data_dir).stored_docs)
    return table


def page_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch of page documents built from the crawl tree without extraction.

    One document per (kind, src_file) of the page kinds: the earliest version
    that parses and whose crawl time is not rejected. ``text`` is the HTML,
    ``tokens`` empty and ``stored_at`` the arrival time of the version.
    """
    pages = Inputs(spark, data_dir).parsed_pages().where(F.col("kind").isin(*PAGE_KINDS))
    # stored, as a filter on the time would otherwise parse each page anew for every use of its fields
    timed = stored(with_crawl_time(pages), "page-batch").where(~F.col("rejected"))
    first = timed.groupBy(*DOC_KEYS).agg(F.min("modified").alias("modified"))
    earliest = timed.join(first, [*DOC_KEYS, "modified"], "left_semi")
    return earliest.select(
        "src_file", "kind", "source_url", "timestamp",
        url_domain(F.col("source_url")).alias("domain"),
        F.col("html").alias("text"),
        F.array().cast("array<string>").alias("tokens"),
        F.lit(1).cast("int").alias("new_attr"),
        F.col("modified").alias("stored_at"),
    )


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after appending a page batch without key checks."""
    table = seeded_document_table(spark, data_dir, "append-documents")
    table.append(page_batch(spark, data_dir))
    return table.read()


def insert_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after storing only batch documents with unseen paths
    (the first write wins; replaying the batch adds nothing)."""
    table = seeded_document_table(spark, data_dir, "insert-new-documents")
    table.insert_new(page_batch(spark, data_dir), DOC_KEYS)
    return table.read()


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after replacing stored paths with a page batch."""
    table = seeded_document_table(spark, data_dir, "replace-documents")
    table.replace(page_batch(spark, data_dir), DOC_KEYS)
    return table.read()


def reset_sources(spark: SparkSession, data_dir: str,
                  kinds: tuple[str, ...] = ("blog", "news", "magazines", "bbs")) -> DataFrame:
    """The document table after emptying the given kinds, as a new version."""
    table = seeded_document_table(spark, data_dir, "reset-sources")
    table.drop_where(F.coalesce(F.col("kind").isin(*kinds), F.lit(False)))
    return table.read()


def write_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents written with one partition per kind, read back."""
    path = run_dir(spark, "documents-by-kind")
    Inputs(spark, data_dir).stored_docs.write.partitionBy("kind").parquet(path)
    return spark.read.schema(DOC_SCHEMA).parquet(path).select(*DOC_COLUMNS)


def unseen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed page files of page kinds not yet stored under their kind."""
    from corpusmill.sources.crawl import has_txt_extension

    i = Inputs(spark, data_dir)
    files = i.routed_files(keep_unrouted=False).select("src_file", "kind")
    candidates = files.where(has_txt_extension(F.col("src_file")) & F.col("kind").isin(*PAGE_KINDS)).distinct()
    stored = i.stored_docs.select(*DOC_KEYS).distinct()
    return candidates.join(stored, DOC_KEYS, "left_anti").select("kind", "src_file")


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored document per path in blog, news and magazines (the first
    stored, then the smallest text); forum rows all stay."""
    docs = Inputs(spark, data_dir).stored_docs
    unique = docs.where(F.col("kind").isin(*UNIQUE_PATH_KINDS))
    first = (unique.groupBy(*DOC_KEYS)
             .agg(F.min_by(F.struct(*DOC_COLUMNS), F.struct("stored_at", "text")).alias("_row"))
             .select("_row.*"))
    return first.unionByName(docs.where(~F.col("kind").isin(*UNIQUE_PATH_KINDS)))


def filter_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents with at least one token."""
    docs = Inputs(spark, data_dir).stored_docs
    return docs.where(F.coalesce(F.size("tokens") > 0, F.lit(False)))


def retokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document row re-tokenized from its text."""
    i = Inputs(spark, data_dir)
    return i.tokenizer.add_tokens(spread(i.stored_docs, "src_file"), "text", "tokens")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list of each stored document's text."""
    return retokenized(spark, data_dir).select("kind", "src_file", "stored_at", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored token lists without stopwords and blank tokens."""
    i = Inputs(spark, data_dir)
    docs = i.stored_docs.select("kind", "src_file", "stored_at", "tokens")
    return remove_stopwords_frame(docs, "tokens", "tokens", i.stopwords)


def render_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tokens as one slash-joined string per document."""
    docs = Inputs(spark, data_dir).stored_docs
    return docs.select("kind", "src_file", "stored_at", join_tokens(F.col("tokens")).alias("rendered"))


def export_segmented_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write re-tokenized documents as slash-joined UTF-8 lines, one folder per
    kind, and read the files back."""
    path = run_dir(spark, "segmented-corpus")
    docs = retokenized(spark, data_dir).where(F.size("tokens") > 0)
    docs.select("kind", join_tokens(F.col("tokens")).alias("value")).write.partitionBy("kind").text(path)
    return spark.read.schema("value string, kind string").text(path).select("kind", F.col("value").alias("line"))


def _token_rows(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """One row per token occurrence with its group and a per-document id."""
    docs = retokenized(spark, data_dir).withColumn("_doc", F.monotonically_increasing_id())
    return docs.select(group, "_doc", F.explode("tokens").alias("token"))


def token_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and document counts of each token per kind, in one aggregate
    that combines map-side: a document gives one row for each occurrence and one
    for each of its distinct tokens."""
    counted = lambda tokens, once: F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(once).alias("once")))
    rows = retokenized(spark, data_dir).select(
        "kind", F.explode(F.concat(counted("tokens", False), counted(F.array_distinct("tokens"), True))).alias("t"))
    return rows.groupBy("kind", F.col("t.token").alias("token")).agg(
        F.count_if(~F.col("t.once")).alias("occurrences"), F.count_if(F.col("t.once")).alias("docs"))


def top_tokens_by_domain(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each domain (ties by token).

    Ranking is two-level: a top-k inside each of 16 token-hash buckets of a
    domain, then a top-k over those candidates, so a domain with a huge
    vocabulary is never sorted in one task. It is exact, since each
    (domain, token) count lands in exactly one bucket.
    """
    rows = _token_rows(spark, data_dir, "domain")
    counts = rows.groupBy("domain", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    bucket = F.pmod(F.xxhash64("token"), F.lit(16))
    local = (counts.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("domain", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("domain").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "domain", F.col("rank").cast("int").alias("rank"), "token", "occurrences")


def approx_distinct_tokens_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size per domain (HyperLogLog++, 1% relative error)."""
    rows = _token_rows(spark, data_dir, "domain")
    return rows.groupBy("domain").agg(F.approx_count_distinct("token", rsd=0.01).alias("distinct_tokens"))


def heavy_tokens_approx(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with counts.

    Counts are exact (partial aggregation keeps hot tokens cheap); the total is
    one scalar aggregate."""
    rows = _token_rows(spark, data_dir, "kind")
    counts = stored(rows.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")), "token-counts")
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") >= F.lit(share * total))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts stored under two or more paths. Rows are grouped by a SHA-256
    digest and length of the text, so only digests and paths are shuffled."""
    docs = Inputs(spark, data_dir).stored_docs.where(F.col("text") != "")
    keyed = docs.select(F.sha2("text", 256).alias("_digest"), F.length("text").alias("text_chars"), "src_file")
    groups = keyed.groupBy("_digest", "text_chars").agg(
        F.count_distinct("src_file").alias("paths"), F.min("src_file").alias("first_src_file"))
    return groups.where(F.col("paths") >= 2).select("first_src_file", "paths", F.col("text_chars").cast("int"))


# -- page ingest --------------------------------------------------------------

def _run_ingest(spark: SparkSession, data_dir: str, name: str, replace: bool = False):
    from corpusmill.plans.ingest import ingest_pages as run

    i = Inputs(spark, data_dir)
    table = seeded_document_table(spark, data_dir, name)
    added, report = run(spark, i.crawl_files, i.routes, table, i.tokenizer,
                        run_dir(spark, f"{name}-run"), replace=replace)
    return table, added, report


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents added by one page ingest over the crawl tree: routed page
    files not stored before, parsed, time-checked, extracted and tokenized.
    A second run on the updated table adds nothing."""
    _, added, _ = _run_ingest(spark, data_dir, "ingest-pages")
    return added


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one page-ingest run: seen, skipped, existing, rejected, added."""
    from corpusmill.plans.ingest import report_frame

    _, _, report = _run_ingest(spark, data_dir, "ingest-report")
    return report_frame(spark, report)


def reingest_pages_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after re-ingesting every routed page from its latest
    version and replacing stored rows of accepted paths."""
    from corpusmill.plans.ingest import ADDED_COLUMNS

    table, _, _ = _run_ingest(spark, data_dir, "reingest-replace", replace=True)
    return table.read().select(*ADDED_COLUMNS)


def discover_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate new words from the unknown-character runs of all stored
    document texts and staged post bodies, segmented with the user lexicon."""
    from corpusmill.operators.newwords import discover_new_words as discover

    i = Inputs(spark, data_dir)
    texts = (spread(i.stored_docs, "src_file").select(F.col("text"))
             .unionByName(partitioned(i.staged_posts, "_id").dropDuplicates(["_id"]).select(F.col("value.content").alias("text")))
             .where(F.col("text").isNotNull()))
    segmented = i.tokenizer.add_tokens(texts, "text", "tokens", stopwords=False).select("tokens")
    return discover(segmented, i.lexicon)


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stoplist: distinct non-empty stripped lines of the stopword file."""
    return Inputs(spark, data_dir).stopwords


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user lexicon: one row per word with the frequency of its last line."""
    return Inputs(spark, data_dir).lexicon

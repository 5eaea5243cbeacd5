"""Jobs over staged threads and post files: enrichment with text, tokens and
time, upserts into post tables, and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.times import epoch_text_to_timestamp, utc_day, yearless_post_time
from corpusmill.functions.urls import last_repost_count, path_keywords
from corpusmill.operators.influence import rank_users
from corpusmill.operators.partitioning import partitioned
from corpusmill.operators.segment import Tokenizer
from corpusmill.operators.threads import enrich_rows, reject_reason, thread_text
from corpusmill.operators.wordtags import join_unknown_words
from corpusmill.plans.inputs import Inputs
from corpusmill.session import run_dir, stored
from corpusmill.sinks.tables import VersionedTable
from corpusmill.sources import crawl
from corpusmill.sources.staging import (
    FORUM_STAGING,
    MICROBLOG_STAGING,
    POST_VALUE,
    filter_untokenized as pending_rows,
    scan_staged_posts as distinct_staged,
)

# Upsert order: the latest staging wins, then the larger staging id.
LATEST = ["staged_at", "staged_id"]

POST_TABLE_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", POST_VALUE),
    T.StructField("text", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("staged_at", T.TimestampType()),
    # The staging id is not part of a post; it is kept only to order two
    # stagings of one key that arrived at the same instant.
    T.StructField("staged_id", T.StringType()),
])

POST_FILE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("heat", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("retweet", T.LongType()),
])


def post_table(spark: SparkSession, root: str) -> VersionedTable:
    """Enriched posts, one row per (collection, key), partitioned by collection."""
    return VersionedTable(spark, root, POST_TABLE_SCHEMA, partition_by=["collection"])


def scan_staged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging export read with its nested schema, one row per ``_id``."""
    return distinct_staged(Inputs(spark, data_dir).staged_posts)


def filter_untokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows still waiting for enrichment."""
    staged = distinct_staged(Inputs(spark, data_dir).staged_posts)
    return pending_rows(staged).select("_id", "collection", "key")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of staged posts as an instant, or a rejection."""
    staged = distinct_staged(Inputs(spark, data_dir).staged_posts).where(F.col("value").isNotNull())
    ts, rejected = epoch_text_to_timestamp(F.col("value.created_at"))
    return staged.select("_id", F.col("value.created_at").alias("created_at"),
                         ts.alias("timestamp"), rejected.alias("rejected"))


def assemble_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged thread as one newline-joined text, or a rejection."""
    staged = distinct_staged(Inputs(spark, data_dir).staged_posts)
    text = thread_text(F.col("value"))
    return staged.withColumn("text", text).select("_id", "text", F.col("text").isNull().alias("rejected"))


def post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending staged rows that enrichment rejects, with the first reason;
    also written to a quarantine table in the shared folder."""
    staged = pending_rows(distinct_staged(Inputs(spark, data_dir).staged_posts))
    rejects = (staged.select("_id", "collection", "key", reject_reason(F.col("value")).alias("reason"))
               .where(F.col("reason").isNotNull()))
    path = run_dir(spark, "post-quarantine")
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows upserted by (collection, key) into a post table, latest
    staging winning; the staging id is dropped. Applied twice, it is stable."""
    staged = distinct_staged(Inputs(spark, data_dir).staged_posts)
    table = post_table(spark, run_dir(spark, "upsert-posts"))
    rows = staged.select("collection", "key", "value", F.lit(None).cast("string").alias("text"),
                         "tokens", F.lit(None).cast("timestamp").alias("timestamp"), "staged_at",
                         F.col("_id").alias("staged_id"))
    table.upsert(rows, ["collection", "key"], LATEST)
    return table.read().select("collection", "key", "value", "tokens", "staged_at")


def enriched_pending(spark: SparkSession, data_dir: str, collections: list[str]) -> DataFrame:
    """Pending rows of the collections with reason, text, timestamp and tokens."""
    i = Inputs(spark, data_dir)
    staged = pending_rows(distinct_staged(partitioned(i.staged_posts, "_id"))).where(F.col("collection").isin(*collections))
    return enrich_rows(staged, i.tokenizer)


def enrich_collection(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    """Enrich pending rows of one staging collection and upsert them by key
    into a post table (idempotent: a second run changes nothing)."""
    rows = enriched_pending(spark, data_dir, [collection])
    quarantine = run_dir(spark, f"{collection}-quarantine")
    rows.where(F.col("reason").isNotNull()).select("_id", "collection", "key", "reason").write.parquet(quarantine)
    accepted = rows.where(F.col("reason").isNull()).select(
        "collection", "key", "value", "text", "tokens", "timestamp", "staged_at",
        F.col("_id").alias("staged_id"))
    table = post_table(spark, run_dir(spark, f"{collection}-posts"))
    table.upsert(accepted, ["collection", "key"], LATEST)
    return table.read().select("key", "value", "text", "tokens", "timestamp")


def enrich_weibo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending microblog threads to text, tokens and time, upserted by key."""
    return enrich_collection(spark, data_dir, MICROBLOG_STAGING)


def enrich_bbs_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending forum threads to text, tokens and time, upserted by key into the
    forum posts (kept apart from forum web documents)."""
    return enrich_collection(spark, data_dir, FORUM_STAGING)


def thread_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads, comments and characters per author and collection, over the
    latest staging of each thread."""
    staged = distinct_staged(Inputs(spark, data_dir).staged_posts)
    latest = (staged.groupBy("collection", "key")
              .agg(F.max_by("value", F.struct("staged_at", "_id")).alias("value"))
              .where(F.col("value").isNotNull()))
    return latest.groupBy(F.col("value.user").alias("user"), "collection").agg(
        F.count(F.lit(1)).alias("threads"),
        F.sum(F.when(F.col("value.comment_comment").isNull(), F.lit(0))
              .otherwise(F.size("value.comment_comment"))).cast("bigint").alias("comments"),
        F.sum(F.coalesce(F.length("value.content"), F.lit(0))).cast("bigint").alias("chars"),
    )


def influential_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential each user of a staged collection is: who draws comments from
    users who draw comments themselves. Comments on one's own threads don't count."""
    threads = upsert_posts(spark, data_dir).where(F.col("value").isNotNull())
    links = threads.select(F.col("collection").alias("network"), F.col("value.user").alias("target"), F.explode("value.comment_comment").alias("comment"))
    links = links.select("network", F.col("comment.user").alias("source"), "target").where(F.col("source") != F.col("target"))
    return rank_users(links).withColumnRenamed("network", "collection")


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged post bodies segmented with the user lexicon (no stopword removal)."""
    return _segmented_bodies(Inputs(spark, data_dir)).select("_id", "tokens")


def _segmented_bodies(i: Inputs) -> DataFrame:
    staged = distinct_staged(partitioned(i.staged_posts, "_id")).where(F.col("value.content").isNotNull())
    bodies = staged.select("_id", F.col("value.content").alias("content"))
    return Tokenizer(i.spark, i.lexicon).add_tokens(bodies, "content", "tokens", stopwords=False)


def tag_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged post bodies in words, also those that the lexicon lacks, which are listed as ``new_words``."""
    return join_unknown_words(_segmented_bodies(Inputs(spark, data_dir)), "content").select("_id", "tokens", "new_words")


# -- post files ---------------------------------------------------------------

def _post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.parse_post_files(Inputs(spark, data_dir).post_versions())


def path_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords of each post file from its directory name."""
    files = Inputs(spark, data_dir).post_versions().select("src_file").distinct()
    return files.select("src_file", path_keywords(F.col("src_file")).alias("keywords"))


def repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost count of each parsed post file from its heat text."""
    posts = _post_files(spark, data_dir).where(F.col("ok"))
    return posts.select("src_file", "modified", F.regexp_replace("heat", "\n", "").alias("heat_clean"),
                        last_repost_count(F.col("heat")).alias("retweet"))


def post_file_rows(files: DataFrame, tokenizer) -> DataFrame:
    """Post-file versions to posts with ``reason`` (null when accepted).

    Per path the earliest version; malformed posts and dates that are not a
    month-day time are rejected."""
    parsed = crawl.parse_post_files(crawl.one_version_per_path(files))
    ts, bad_date = yearless_post_time(F.col("date"))
    dated = parsed.withColumn("timestamp", F.when(F.col("ok"), ts)).withColumn(
        "reason", F.when(~F.col("ok"), F.col("reason")).when(F.col("timestamp").isNull(), "bad_date"))
    dated = tokenizer.add_tokens(dated, "content", "_tokens")
    ok = F.col("reason").isNull()
    return dated.select(
        "src_file", "modified", "reason", "user", "source", "content", "date",
        F.when(ok, F.regexp_replace("heat", "\n", "")).alias("heat"),
        F.when(ok, path_keywords(F.col("src_file"))).alias("keywords"),
        F.when(ok, F.col("_tokens")).alias("tokens"),
        "timestamp",
        F.when(ok, last_repost_count(F.col("heat"))).alias("retweet"),
    )


def post_file_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, POST_FILE_SCHEMA)


def ingest_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post files of the crawl tree into a post table: quarantine rejects,
    insert only unseen paths; a second run adds nothing."""
    i = Inputs(spark, data_dir)
    rows = stored(post_file_rows(i.post_versions(), i.tokenizer), "post-file-outcomes")
    rows.where(F.col("reason").isNotNull()).select("src_file", "modified", "reason").write.parquet(
        run_dir(spark, "post-file-quarantine"))
    accepted = rows.where(F.col("reason").isNull()).select(*[f.name for f in POST_FILE_SCHEMA.fields])
    table = post_file_table(spark, run_dir(spark, "post-files"))
    table.insert_new(accepted, ["src_file"])
    return table.read()


def posts_per_keyword_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested posts and their reposts per search keyword and UTC day."""
    posts = ingest_post_files(spark, data_dir)
    per_keyword = posts.select(F.explode(F.array_distinct("keywords")).alias("keyword"),
                               utc_day(F.col("timestamp")).alias("day"), "retweet")
    return per_keyword.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("retweet").cast("bigint").alias("retweets"))

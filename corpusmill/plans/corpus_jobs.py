"""Jobs over the finished corpus: keywords of documents, a feed of all posts,
trends of lexicon terms, documents for tracked searches, extraction accuracy."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.functions.text import decode_entities, strip_noise
from corpusmill.functions.times import epoch_text_to_timestamp, utc_day
from corpusmill.operators.articles import with_article_text
from corpusmill.operators.bursts import find_bursts
from corpusmill.operators.linking import link_earlier
from corpusmill.operators.newwords import discover_new_words as discover
from corpusmill.operators.partitioning import dealt_by_size, partitioned, spread
from corpusmill.operators.segment import Tokenizer
from corpusmill.operators.threads import thread_text
from corpusmill.plans.doc_jobs import UNIQUE_PATH_KINDS, dedupe_by_key, retokenized
from corpusmill.plans.inputs import Inputs
from corpusmill.plans.post_jobs import ingest_post_files, path_keywords_job
from corpusmill.session import run_dir, stored
from corpusmill.sources.staging import scan_staged_posts

DOC_KEY = ["kind", "src_file", "stored_at"]
#: Zone of wall-clock times that crawlers wrote.
CRAWLER_ZONE = "+08:00"
#: Keywords that one pass over the documents looks for.
KEYWORDS_PER_PASS = 100_000
#: Words of pages that one task counts.
WORDS_PER_TASK = 2_000_000


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each stored document that are most characteristic of it:
    frequent in it, rare in others (``f * ln(N / n)``)."""
    docs = retokenized(spark, data_dir).where(F.size("tokens") > 0).select(*DOC_KEY, "tokens")
    docs = stored(docs, "tokenized")
    total = docs.count()
    counts = docs.select(*DOC_KEY, F.explode("tokens").alias("token")).groupBy(*DOC_KEY, "token").agg(F.count(F.lit(1)).alias("occurrences"))
    holding = docs.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(holding, "token").withColumn("score", F.round(F.col("occurrences") * F.log(F.lit(total) / F.col("n")), 6))
    order = Window.partitionBy(*DOC_KEY).orderBy(F.desc("score"), "token")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*DOC_KEY, "rank", "token", "occurrences", "score"))


def _wall_clock(text):
    """``YYYY-MM-DD HH:MM:SS`` in the crawlers' zone as an instant, else null."""
    form = r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\s*\z"
    y, mo, d, h, mi, s = [F.regexp_extract(text, form, i).try_cast("int") for i in range(1, 7)]
    valid = y.between(1, 9999) & mo.between(1, 12) & d.between(1, 31) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return F.when(valid, F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(16,6)"), F.lit(CRAWLER_ZONE)))


def build_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged threads and post files in one table of posts, newest staging of each
    thread. A thread without a comment list counts as one without comments."""
    i = Inputs(spark, data_dir)
    staged = scan_staged_posts(partitioned(i.staged_posts, "_id"))
    comments = F.coalesce(F.col("value.comment_comment"), F.expr("slice(array(named_struct('comment', '', 'user', '')), 1, 0)"))
    value = F.when(F.col("value").isNotNull(), F.col("value").withField("comment_comment", comments))
    epoch, _ = epoch_text_to_timestamp(F.col("value.created_at"))
    threads = staged.withColumns({"text": thread_text(value), "at": F.coalesce(epoch, _wall_clock(F.col("value.created_at")))})
    reason = F.when(F.col("text").isNull(), "no_text").when(F.col("at").isNull(), "bad_time")
    (threads.select("_id", "collection", "key", reason.alias("reason")).where("reason IS NOT NULL")
     .write.parquet(run_dir(spark, "feed-quarantine")))  # post files are quarantined by their own ingest
    rows = threads.where(F.col("text").isNotNull() & F.col("at").isNotNull())
    last = (rows.groupBy("collection", "key").agg(F.max_by(F.struct("value", "text", "at"), F.struct("staged_at", "_id")).alias("r"))
            .select(F.col("collection").alias("origin"), F.col("key").alias("post_id"), "r.value.source", "r.value.user", "r.value.content",
                    F.col("r.at").alias("at"), "r.value.keywords", "r.value.retweet_num", "r.text"))
    threads = i.tokenizer.add_tokens(partitioned(last, "post_id"), "text", "tokens")
    files = ingest_post_files(spark, data_dir).select(
        F.lit("post_files").alias("origin"), F.col("src_file").alias("post_id"), "source", "user", "content",
        (F.col("timestamp") - F.expr("INTERVAL 8 HOURS")).alias("at"), "keywords", F.col("retweet").alias("retweet_num"),
        F.col("content").alias("text"), "tokens")
    feed = threads.unionByName(files).withColumn("created_at", F.unix_micros("at") / F.lit(1e6))
    return stored(feed.select("origin", "post_id", "source", "user", "content", "created_at", "keywords", "retweet_num", "text", "tokens"), "post-feed")


def _dated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, post, text_id, tokens)``: web documents, once for each day and row, and posts."""
    docs = (retokenized(spark, data_dir).where(F.col("timestamp").isNotNull())
            .select(utc_day(F.col("timestamp")).alias("day"), F.lit(0).alias("post"), F.struct("kind", "src_file").alias("text_id"), "tokens"))
    posts = build_post_feed(spark, data_dir).select(
        utc_day(F.timestamp_micros(F.round(F.col("created_at") * 1e6).cast("bigint"))).alias("day"), F.lit(1).alias("post"),
        F.struct(F.col("origin").alias("kind"), F.col("post_id").alias("src_file")).alias("text_id"), "tokens")
    return docs.union(posts)


def _daily_mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many web documents and posts each term is on each day; repeats within one count once."""
    found = texts.select("day", "post", "text_id", F.explode(F.array_distinct("tokens")).alias("term")).join(terms, "term", "left_semi").distinct()
    daily = found.groupBy("term", "day").agg(F.count_if(F.col("post") == 0).alias("web_docs"), F.count_if(F.col("post") == 1).alias("posts"))
    return daily.withColumn("mentions", F.col("web_docs") + F.col("posts"))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).lexicon.select(F.col("word").alias("term")).distinct()


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web documents and posts that mention each lexicon term per UTC day, and how
    that compares with the seven days before."""
    daily = _daily_mentions(_dated_texts(spark, data_dir), _terms(spark, data_dir))
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    daily = daily.withColumn("week_before", F.coalesce(F.sum("mentions").over(week), F.lit(0).cast("bigint")))
    return daily.withColumn("growth", F.when(F.col("week_before") > 0, 7 * F.col("mentions") / F.col("week_before")))


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a lexicon term is mentioned in unusually many of the
    web documents and posts, with how strongly they stand out."""
    texts = stored(_dated_texts(spark, data_dir), "dated-texts")
    totals = texts.select("day", "post", "text_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("texts"))
    return find_bursts(_daily_mentions(texts, _terms(spark, data_dir)), totals)


def link_posts_to_articles(spark: SparkSession, data_dir: str, hours: int = 72, k: int = 3) -> DataFrame:
    """The web articles of the last ``hours`` that each post most likely talks about,
    by the rare words that they share."""
    posts = build_post_feed(spark, data_dir).select("origin", "post_id", F.round(F.col("created_at") * 1e6).cast("bigint").alias("at"), "tokens")
    articles = dedupe_by_key(spark, data_dir).where(F.col("kind").isin(*UNIQUE_PATH_KINDS) & F.col("timestamp").isNotNull())
    articles = Inputs(spark, data_dir).tokenizer.add_tokens(partitioned(articles, "kind", "src_file"), "text", "tokens")
    return link_earlier(posts, articles.select("kind", "src_file", F.unix_micros("timestamp").alias("at"), "tokens"), hours, k)


def _keyword_counts(docs: DataFrame, keywords: list[str]) -> DataFrame:
    """``docs (kind, src_file, stored_at, text)`` to one row for each keyword that a
    text holds, with the number of places where it starts. ASCII case is ignored."""
    lower = {c: c + 32 for c in range(65, 91)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        words = ahocorasick.Automaton()
        for keyword in keywords:
            words.add_word(keyword.translate(lower), keyword.translate(lower))
        words.make_automaton()
        for batch in batches:
            row, found, times = [], [], []
            for i, text in enumerate(batch.column(3).to_pylist()):
                for keyword, n in Counter(k for _, k in words.iter(text.translate(lower))).items():
                    row.append(i), found.append(keyword), times.append(n)
            at = pa.array(row, pa.int64())
            lengths = pa.compute.utf8_length(batch.column(3)).take(at).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns[:3]), pa.array(found, pa.string()), pa.array(times, pa.int64()), lengths],
                                             names=[*DOC_KEY, "keyword", "f", "length"])

    return docs.mapInArrow(count, "kind string, src_file string, stored_at timestamp, keyword string, f long, length long")


def articles_for_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The stored documents that best cover each search of the microblog crawler,
    by BM25 relevance with keywords matched anywhere in the text."""
    i = Inputs(spark, data_dir)
    items = F.array_sort(F.array_distinct(F.filter("keywords", lambda w: w != "")))
    searches = (path_keywords_job(spark, data_dir).select(items.alias("words")).where(F.size("words") > 0)
                .select(F.array_join("words", " ").alias("search"), "words").dropDuplicates(["search"]))
    # a keyword is matched without case, but counts once for each way a search spells it
    asked = stored(searches.select("search", F.explode("words").alias("word"))
                  .withColumn("keyword", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), "searches")
    docs = spread(i.stored_docs, "src_file").where(F.col("text") != "").select(*DOC_KEY, "text")
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.length("text")).alias("mean")).first()
    distinct = asked.select("keyword").distinct()
    passes = max(1, -(-distinct.count() // KEYWORDS_PER_PASS))
    found = None
    for part in range(passes):
        words = [r["keyword"] for r in distinct.where(F.pmod(F.xxhash64("keyword"), F.lit(passes)) == part).collect()]
        own = _keyword_counts(docs, words) if words else None
        found = own if found is None else found if own is None else found.union(own)
    if found is None:
        found = docs.limit(0).select(*DOC_KEY, F.lit("").alias("keyword"), F.lit(0).cast("bigint").alias("f"), F.lit(0).cast("bigint").alias("length"))
    found = stored(found, "keyword-places")
    rare = found.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    f, n = F.col("f"), F.col("n")
    weight = F.log(1 + (total["n"] - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(total["mean"] or 1.0))
    scored = (found.join(rare, "keyword").withColumn("weight", weight).join(asked, "keyword").groupBy("search", *DOC_KEY)
              .agg(F.count(F.lit(1)).cast("int").alias("matched"), F.round(F.sum("weight"), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), *DOC_KEY)
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("search", "rank", *DOC_KEY, "matched", "score"))


def _within_articles(parts: Column) -> Column:
    """What lies in article elements, also in nested ones and after them, of a page cut before each of their tags."""
    closes, opens = lambda p: p.startswith("</"), lambda p: p.rlike("(?i)^<article(?=[\\s/>])")
    depth = lambda i: F.aggregate(F.slice(parts, 1, i + 1), F.lit(0), lambda d, p: F.when(opens(p), d + 1).when(closes(p), F.greatest(d - 1, F.lit(0))).otherwise(d))
    return F.array_join(F.filter(parts, lambda p, i: depth(i) > 0), " ")


def article_extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the article extractor's words against the article
    element of each page, which is hidden from the extractor."""
    pages = spread(Inputs(spark, data_dir).table("pages"), "page_id").select("page_id", "html", strip_noise(F.col("html")).alias("clean"))
    pages = pages.where(F.col("clean").rlike(r"(?i)<article(?=[\s/>])"))
    truth = decode_entities(F.regexp_replace(_within_articles(F.split("clean", r"(?i)(?=</?article(?=[\s/>]))")), r"<[A-Za-z/!?][^>]*>", " "))
    hidden = F.regexp_replace(F.regexp_replace("html", r"(?i)<article(?=[\s/>])[^>]*>", "<div>"), r"(?i)</article(?=[\s/>])[^>]*>", "</div>")
    read = with_article_text(pages.select("page_id", truth.alias("truth"), hidden.alias("html"))).select("page_id", "truth", "text")
    words = lambda c: F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    read = stored(read.select("page_id", words(F.col("truth")).alias("truth"), words(F.col("text")).alias("found")), "article-words")
    # Dealt out by page, so that both counts of a page are made in one task of bounded size.
    dealt = dealt_by_size(read, F.size("truth") + F.size("found"), WORDS_PER_TASK, "page_id")
    tagged = lambda side: F.transform(side, lambda w: F.struct(w.alias("word"), F.lit(side).alias("side")))
    common = (dealt.select("page_id", F.explode(F.concat(tagged("truth"), tagged("found"))).alias("w")).groupBy("page_id", "w.word")
              .agg(F.least(F.count_if(F.col("w.side") == "truth"), F.count_if(F.col("w.side") == "found")).alias("n"))
              .groupBy("page_id").agg(F.sum("n").alias("common_tokens")))
    sized = read.select("page_id", F.size("truth").cast("bigint").alias("truth_tokens"), F.size("found").cast("bigint").alias("extracted_tokens"))
    out = sized.join(common, "page_id", "left").withColumn("common_tokens", F.coalesce("common_tokens", F.lit(0).cast("bigint")))
    share = lambda whole: F.when(F.col(whole) > 0, F.col("common_tokens") / F.col(whole))
    return out.withColumns({"precision": share("extracted_tokens"), "recall": share("truth_tokens")})


def held_out_words(words: list[str]) -> list[str]:
    """Every fifth, in code-point order, of the Han words of two or more characters
    that contain no other word of two or more characters."""
    known = {w for w in words if len(w) > 1}
    inner = lambda w: {w[i:j] for i in range(len(w)) for j in range(i + 2, len(w) + 1)} - {w}
    return sorted(w for w in known if regex.fullmatch(r"\p{Han}+", w) and not inner(w) & known)[4::5]


def new_word_candidates_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new-word discovery gives back words that are taken out of the
    lexicon: how often each occurs, and its rank among all proposals, surest first
    (by cohesion times the logarithm of the count)."""
    i = Inputs(spark, data_dir)
    held = held_out_words([r["word"] for r in i.lexicon.select("word").collect()])  # the tokenizer ships the lexicon too
    rest = i.lexicon.where(~F.col("word").isin(held))
    texts = (spread(i.stored_docs, "src_file").select(*DOC_KEY, "text")
             .union(partitioned(i.staged_posts, "_id").dropDuplicates(["_id"]).select("collection", "_id", "staged_at", "value.content"))
             .where(F.col("text").isNotNull()))
    segmented = Tokenizer(spark, rest).add_tokens(texts, "text", "tokens", stopwords=False).select("tokens")
    order = F.struct((-F.col("cohesion") * F.log("occurrences")).alias("score"), F.col("word").alias("word"))
    proposed = stored(discover(segmented, rest).select("word", order.alias("place")), "proposals")
    places = sorted(tuple(r["place"]) for r in proposed.where(F.col("word").isin(held)).select("place").collect())
    # proposals are counted by how many held-out words are surer, so no task ranks them all
    surer = F.size(F.filter(F.array(*[F.struct(F.lit(s).alias("score"), F.lit(w).alias("word")) for s, w in places]), lambda p: p < F.col("place")))
    counts = {r["n"]: r["count"] for r in proposed.groupBy(surer.alias("n")).count().collect()} if places else {}
    ranks = {word: sum(counts.get(k, 0) for k in range(j + 1)) for j, (_, word) in enumerate(places)}
    words = spark.createDataFrame([(w, ranks.get(w)) for w in held], "word string, rank bigint")
    found = _keyword_counts(texts, held).groupBy(F.col("keyword").alias("word")).agg(F.sum("f").alias("occurrences"))
    return words.join(found, "word", "left").select("word", F.coalesce("occurrences", F.lit(0).cast("bigint")).alias("occurrences"), "rank",
                                                    F.col("rank").isNotNull().alias("found"))

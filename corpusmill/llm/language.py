"""The language of web pages by Bayesian fusion of evidence.

The likelihood of a page's words under each language meets what the page declares
in its markup, the suffix of its address, and what its host usually serves. Word
statistics come from documents of known language. How far declarations can be
trusted, and the priors of suffixes and hosts, come from all pages by grouped
sums of their text posteriors. A host's prior leans on that of its suffix, and a
suffix's on that of all pages, the more the fewer pages there are.

A page without words, null ones included, is judged by the other evidence. Without
any document of known language there is nothing to tell, and the language is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table, text_or_empty
from corpusmill.llm.words import WordHasher
from corpusmill.session import stored

#: Documents of each language that the word statistics are taken from, drawn by a hash.
MAX_SAMPLE = 5_000
BUCKETS = 1 << 14
#: Words of a text are not independent; so many count as much as they would if they were.
FULL_WORDS = 30
#: Pages that a prior is worth beside those of a host or suffix.
HOST_WEIGHT, SUFFIX_WEIGHT = 5.0, 20.0


def learn_words(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each word bucket in each, from
    ``docs (text, lang)``. Every language of the documents counts, however rare; of
    one with more than ``max_sample`` documents, about so many are read."""
    known = docs.where("lang is not null and lang <> ''").select("lang", text_or_empty().alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    shares = docs.sparkSession.createDataFrame([(x, max_sample / n) for x, n in sizes.items()], "lang string, share double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
    known = known.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")
    place = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(len(place) * BUCKETS, np.int64)
        for batch in batches:
            own = np.array([place.get(x, -1) for x in batch.column(0).to_pylist()])
            for block in hasher.blocks(batch.column(1)):
                language = own[block.first + block.rows()]
                counts += np.bincount((language * BUCKETS + (block.hashes % BUCKETS).astype(np.int64))[language >= 0], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "n"])

    table = known.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(languages) * BUCKETS, 0.1)
    counts[table["bucket"].to_numpy()] += table["n"].to_numpy()
    counts = counts.reshape(-1, BUCKETS)
    return languages, np.log(counts / counts.sum(1, keepdims=True)) if languages else counts


def _text_evidence(pages: DataFrame, logs: np.ndarray) -> DataFrame:
    """``(page_id, url, declared, text_odds)``; the last is the log-likelihood by language."""
    visible = F.regexp_replace(F.regexp_replace(text_or_empty("html"), r"(?is)<(script|style)\b.*?(?:</\1|\z)", " "), r"<[^<>]*+>?", " ")
    declared = F.lower(F.regexp_extract(text_or_empty("html"), r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    shipped = pages.sparkSession.sparkContext.broadcast(logs)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, logs = WordHasher(), shipped.value
        for batch in batches:
            odds = np.zeros((len(batch), len(logs)))
            for block in hasher.blocks(batch.column(3)):
                rows, buckets = block.rows(), (block.hashes % BUCKETS).astype(np.int64)
                scale = np.minimum(1, FULL_WORDS / np.maximum(block.counts, 1))
                for i, own in enumerate(logs):
                    odds[block.first: block.first + len(block.counts), i] = np.bincount(rows, own[buckets], len(block.counts)) * scale
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(logs), pa.int32()), pa.array(odds.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], names=["page_id", "url", "declared", "text_odds"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", declared.alias("declared"), visible.alias("text"))
            .mapInArrow(weigh, f"page_id {kind}, url string, declared string, text_odds array<double>"))


def _posterior(odds: Column) -> Column:
    """Probabilities from log-odds, both as arrays."""
    shifted = F.transform(odds, lambda x: F.exp(x - F.array_max(odds)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """``(page_id, url, lang, probability, declared)`` for each row of ``pages (page_id, url, html)``."""
    if not languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit("").alias("declared"))
    seen = _text_evidence(pages, logs)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    seen = seen.withColumn("host", host).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    seen = stored(seen.withColumn("from_text", _posterior(F.col("text_odds"))), "language-evidence")

    each = range(len(languages))
    sums = lambda by: seen.groupBy(by).agg(*[F.sum(F.get("from_text", F.lit(i))).alias(f"s{i}") for i in each])
    listed = F.array(*[F.col(f"s{i}") for i in each])
    first = seen.agg(*[F.coalesce(F.sum(F.get("from_text", F.lit(i))), F.lit(0.0)) for i in each]).first()
    shares = [(x + 1) / (sum(first) + len(languages)) for x in first]
    everywhere = F.array(*map(F.lit, shares))
    blend = lambda own, prior, weight: F.zip_with(own, prior, lambda a, b: (a + weight * b) / (F.aggregate(own, F.lit(0.0), lambda x, y: x + y) + weight))
    suffixes = sums("suffix").select("suffix", blend(listed, everywhere, SUFFIX_WEIGHT).alias("suffix_prior"))
    hosts = (sums("host").select("host", listed.alias("own")).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)).join(suffixes, "suffix")
             .select("host", blend(F.col("own"), F.col("suffix_prior"), HOST_WEIGHT).alias("prior")))
    # of pages in each language, the share that declares this one
    totals = F.array(*[F.lit(x + 1.0) for x in first])
    declared = sums("declared").select("declared", F.zip_with(listed, totals, lambda a, b: (a + 0.5) / (b + 0.5)).alias("trust"))
    odds = F.zip_with(F.zip_with("text_odds", "prior", lambda a, b: a + F.log(b)), "trust", lambda a, b: a + F.log(b))
    fused = seen.join(hosts, "host").join(declared, "declared").withColumn("_odds", odds).withColumn("_posterior", _posterior(F.col("_odds")))
    best = F.array_max("_posterior")
    return fused.select("page_id", "url", F.get(F.array(*map(F.lit, languages)), F.array_position("_posterior", best).cast("int") - 1).alias("lang"), best.alias("probability"), "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with its probability and the one that the page declares."""
    languages, logs = learn_words(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), languages, logs)

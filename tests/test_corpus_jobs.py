"""Corpus jobs against plain Python on the smallest tables, and on dirty ones."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusmill.operators.linking import link_earlier, products
from corpusmill.plans import corpus_jobs
from corpusmill.plans.doc_jobs import dedupe_by_key, tokenize_documents
from corpusmill.plans.inputs import Inputs
from corpusmill.plans.post_jobs import path_keywords_job


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_document_keywords_equal_a_count_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {(r["kind"], r["src_file"], r["stored_at"]): Counter(r["tokens"]) for r in tokenize_documents(spark, folder).collect() if r["tokens"]}
    holding = Counter(t for tokens in docs.values() for t in tokens)
    expected = set()
    for key, tokens in docs.items():
        scored = sorted((-round(f * math.log(len(docs) / holding[t]), 6), t, f) for t, f in tokens.items())[:10]
        expected |= {(*key, i + 1, t, f) for i, (_, t, f) in enumerate(scored)}
    assert {tuple(r)[:-1] for r in corpus_jobs.document_keywords(spark, folder).collect()} == expected


def test_articles_for_keywords_equal_a_search_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.001"
    searches = {" ".join(words) for r in path_keywords_job(spark, folder).collect() if (words := sorted({w for w in r["keywords"] if w}))}
    docs = [r for r in Inputs(spark, folder).stored_docs.collect() if r["text"]]
    mean = sum(len(d["text"]) for d in docs) / len(docs)
    places = lambda word, text: sum(lowered(text).startswith(lowered(word), i) for i in range(len(text)))
    expected = {}
    for search in searches:
        words = search.split(" ")
        counts = {w: [places(w, d["text"]) for d in docs] for w in words}
        found = []
        for i, d in enumerate(docs):
            own = [(counts[w][i], sum(c > 0 for c in counts[w])) for w in words if counts[w][i]]
            score = sum(math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(d["text"]) / mean) for f, n in own)
            if own:
                found.append((-round(score, 6), d["kind"], d["src_file"], d["stored_at"], len(own)))
        expected |= {(search, rank + 1): x[1:] for rank, x in enumerate(sorted(found)[:10])}
    rows = corpus_jobs.articles_for_keywords(spark, folder).collect()
    assert {(r["search"], r["rank"]): (r["kind"], r["src_file"], r["stored_at"], r["matched"]) for r in rows} == expected


def links_by_hand(texts, others, hours, k):
    """``{text key: [(other key, similarity)]}`` from ``(key, microseconds, tokens)`` rows."""
    holding = Counter(t for _, _, tokens in others for t in set(tokens))
    weigh = lambda tokens: {t: f * math.log(len(others) / holding[t]) for t, f in Counter(tokens).items() if holding[t]}
    norm = lambda weights: math.sqrt(sum(w * w for w in weights.values()))
    weighted, found = [(key, at, weigh(tokens)) for key, at, tokens in others], {}
    for key, at, tokens in texts:
        own = weigh(tokens)
        near = [(other, sum(w * own.get(t, 0) for t, w in weights.items()) / (norm(weights) * norm(own)))
                for other, then, weights in weighted if at - hours * 3_600_000_000 <= then <= at and norm(weights) * norm(own) > 0]
        best = sorted((-round(s, 6), other) for other, s in near if round(s, 6) > 0)[:k]
        if best:
            found[key] = [(other, -s) for s, other in best]
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_posts_are_linked_to_articles_as_by_hand(spark, data_root, name):
    folder = f"{data_root}/{name}"
    posts = [((r["origin"], r["post_id"]), round(r["created_at"] * 1e6), r["tokens"]) for r in corpus_jobs.build_post_feed(spark, folder).collect()]
    tokens = {tuple(r)[:3]: r["tokens"] for r in tokenize_documents(spark, folder).collect()}
    stored = dedupe_by_key(spark, folder).where("kind != 'bbs' AND timestamp IS NOT NULL")
    articles = [((r["kind"], r["src_file"]), r["at"], tokens[r["kind"], r["src_file"], r["stored_at"]])
                for r in stored.selectExpr("kind", "src_file", "stored_at", "unix_micros(timestamp) AS at").collect()]
    found = {}
    for r in corpus_jobs.link_posts_to_articles(spark, folder).orderBy("origin", "post_id", "rank").collect():
        found.setdefault((r["origin"], r["post_id"]), []).append(((r["kind"], r["src_file"]), r["similarity"]))
        assert r["rank"] == len(found[r["origin"], r["post_id"]])
    assert found == links_by_hand(posts, articles, 72, 3)


def test_links_within_and_across_parts_of_a_day(spark):
    hour = 3_600_000_000
    words = ["a", "b", "c", "d", "e"]
    others = [(i, (i % 40) * hour, [words[i % 5], words[i % 3], "all"]) for i in range(120)]
    texts = [(i, 20 * hour + i * hour, [words[i % 4], words[i % 5], "all", "unknown"]) for i in range(60)] + [(60, 30 * hour, []), (61, 30 * hour, ["all"])]
    frames = [spark.createDataFrame(rows, f"{key} long, at long, tokens array<string>") for rows, key in ((texts, "text"), (others, "other"))]
    expected = links_by_hand(texts, others, 24, 4)
    assert 0 < len(expected) < 60
    for size in (10, 10**6):
        found = {}
        for r in link_earlier(*frames, hours=24, k=4, part_words=size).orderBy("text", "rank").collect():
            found.setdefault(r["text"], []).append((r["other"], r["similarity"]))
        assert found == expected


def test_products_of_frequent_and_rare_words():
    rng = np.random.default_rng(1)
    sides = [np.where(rng.random((rows, 300)) < np.where(np.arange(300) < 20, 0.7, 0.02), rng.random((rows, 300)), 0) for rows in (70, 90)]
    sides[1][:, 250:] = 0  # words of one side alone
    lists = [(np.append(0, np.cumsum((side > 0).sum(axis=1))), np.nonzero(side)[1], side[side > 0]) for side in sides]
    for cells in (90, 2_000, 10**6):
        parts = list(products(*lists, cells))
        assert [start for start, _ in parts] == [*np.cumsum([0, *(len(dots) for _, dots in parts)])[:-1]]
        assert max(dots.size for _, dots in parts) <= cells
        assert np.allclose(np.concatenate([dots for _, dots in parts]), sides[0] @ sides[1].T)


def test_trends_add_up(spark, data_root):
    rows = corpus_jobs.term_trends(spark, f"{data_root}/sf0.001").collect()
    mentions = {(r["term"], r["day"].toordinal()): r["web_docs"] + r["posts"] for r in rows}
    for r in rows:
        before = sum(mentions.get((r["term"], r["day"].toordinal() - k), 0) for k in range(1, 8))
        assert (r["mentions"], r["week_before"]) == (r["web_docs"] + r["posts"], before) and r["mentions"] > 0
        assert r["growth"] == (7 * r["mentions"] / before if before else None)


def test_text_within_nested_articles(spark):
    page = "</article>a<ARTICLE class=x>b<p>c<article>d</article>e<articles>f</article>g<article>h"
    parts = F.split(F.lit(page), r"(?i)(?=</?article(?=[\s/>]))")
    found = spark.range(1).select(corpus_jobs._within_articles(parts).alias("t")).first()["t"]
    assert re.findall("[a-z]", re.sub("<[^>]*>", "", found)) == list("bcdefh")


def test_accuracy_of_extraction(spark, data_root):
    rows = [r for r in corpus_jobs.article_extraction_accuracy(spark, f"{data_root}/sf0.01").collect() if r["truth_tokens"]]
    assert sum(r["precision"] or 0 for r in rows) / len(rows) >= 0.85
    assert sum(r["recall"] for r in rows) / len(rows) >= 0.85


def test_held_out_words_are_found_again(spark, data_root):
    assert corpus_jobs.held_out_words(["一二", "一二三", "三四", "四五", "五六", "六七", "a八", "九", "七八"]) == ["六七"]
    rows = corpus_jobs.new_word_candidates_accuracy(spark, f"{data_root}/sf0.01").collect()
    common = [r for r in rows if r["occurrences"] >= 20]
    assert len(common) >= 10
    assert sum((r["rank"] or 10**9) <= 20 * len(rows) for r in common) >= 0.7 * len(common)
    ranks = [r["rank"] for r in rows if r["found"]]
    assert len(set(ranks)) == len(ranks) and min(ranks) >= 1

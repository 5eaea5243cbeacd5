"""Report jobs against counts in plain Python over the rows that they sum up."""

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from corpusmill.plans import crawl_jobs, doc_jobs, page_jobs, post_jobs
from corpusmill.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tokens_by_domain(spark, folder):
    """Each stored row's domain with its tokens."""
    domains = Inputs(spark, folder).stored_docs.select("kind", "src_file", "stored_at", "domain").collect()
    tokens = {tuple(r)[:3]: r["tokens"] for r in doc_jobs.tokenize_documents(spark, folder).collect()}
    return [(r["domain"], tokens[tuple(r)[:3]]) for r in domains]


def test_token_reports(spark, folder, tokens_by_domain):
    counts, whole = defaultdict(Counter), Counter()
    for domain, tokens in tokens_by_domain:
        counts[domain].update(tokens)
        whole.update(tokens)
    top = {(domain, i + 1, token, n) for domain, own in counts.items() for i, (token, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:10])}
    assert {tuple(r) for r in doc_jobs.top_tokens_by_domain(spark, folder).collect()} == top
    heavy = {t: n for t, n in whole.items() if n >= 0.005 * whole.total()}
    found = {r["token"]: r["occurrences"] for r in doc_jobs.heavy_tokens_approx(spark, folder).collect()}
    assert found == heavy
    for r in doc_jobs.approx_distinct_tokens_by_domain(spark, folder).collect():
        assert math.isclose(r["distinct_tokens"], len(counts[r["domain"]]), rel_tol=0.05, abs_tol=1)


def test_crawl_reports(spark, folder):
    outcomes = Counter((r["kind"], r["status"], r["reason"]) for r in crawl_jobs.validate_crawl_files(spark, folder).collect())
    assert {(r["kind"], r["status"], r["reason"]): r["files"] for r in crawl_jobs.reject_reasons_summary(spark, folder).collect()} == outcomes
    late = {(r["src_file"], r["modified"]): r["modified"] - r["timestamp"] for r in crawl_jobs.normalize_crawl_time(spark, folder).collect() if r["timestamp"]}
    found = {(r["src_file"], r["modified"]): r["delay_seconds"] for r in crawl_jobs.late_arrivals(spark, folder).collect()}
    assert found == {key: delay // timedelta(seconds=1) for key, delay in late.items() if delay >= timedelta(days=1, seconds=1)}


def test_documents_per_domain_day(spark, folder):
    earliest = {}
    for r in page_jobs.project_documents(spark, folder).selectExpr("kind", "src_file", "modified", "domain", "date(timestamp) day").collect():
        key = r["kind"], r["src_file"]
        if key not in earliest or r["modified"] < earliest[key]["modified"]:
            earliest[key] = r
    docs, kinds = Counter(), defaultdict(set)
    for r in earliest.values():
        docs[r["domain"], r["day"]] += 1
        kinds[r["domain"], r["day"]].add(r["kind"])
    found = {(r["domain"], r["day"]): (r["docs"], r["kinds"]) for r in page_jobs.documents_per_domain_day(spark, folder).collect()}
    assert found == {key: (n, sorted(kinds[key])) for key, n in docs.items()}


def test_posts_per_keyword_day(spark, folder):
    posts, reposts = Counter(), Counter()
    for r in post_jobs.ingest_post_files(spark, folder).selectExpr("keywords", "date(timestamp) day", "retweet").collect():
        for keyword in set(r["keywords"]):
            posts[keyword, r["day"]] += 1
            reposts[keyword, r["day"]] += r["retweet"]
    found = {(r["keyword"], r["day"]): (r["posts"], r["retweets"]) for r in post_jobs.posts_per_keyword_day(spark, folder).collect()}
    assert found == {key: (n, reposts[key]) for key, n in posts.items()} and found


def test_influential_users(spark, folder):
    links = defaultdict(Counter)
    for r in post_jobs.upsert_posts(spark, folder).collect():
        for c in (r["value"] and r["value"]["comment_comment"]) or []:
            if c and c["user"] is not None and r["value"]["user"] is not None and c["user"] != r["value"]["user"]:
                links[r["collection"]][c["user"], r["value"]["user"]] += 1
    expected = {}
    for collection, own in links.items():
        users, given = {u for pair in own for u in pair}, Counter()
        for (source, _), n in own.items():
            given[source] += n
        influence = dict.fromkeys(users, 1 / len(users))
        for _ in range(200):
            idle = sum(influence[u] for u in users if not given[u])
            new = dict.fromkeys(users, 0.15 / len(users) + 0.85 * idle / len(users))
            for (source, target), n in own.items():
                new[target] += 0.85 * influence[source] * n / given[source]
            influence = new
        for u in users:
            own_links = [n for (_, target), n in own.items() if target == u]
            expected[collection, u] = (sum(own_links), len(own_links), influence[u])
    rows = post_jobs.influential_users(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        comments, commenters, influence = expected[r["collection"], r["user"]]
        assert (r["comments"], r["commenters"]) == (comments, commenters)
        assert math.isclose(r["influence"], influence, rel_tol=1e-4)

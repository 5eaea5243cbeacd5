"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import Row

from corpusmill.plans import crawl_jobs, doc_jobs, post_jobs
from corpusmill.plans.reference_sql import reference_sql

JOBS = {
    "filter_extension": crawl_jobs.filter_extension,
    "scan_crawl_tree": crawl_jobs.scan_crawl_tree,
    "latest_file_versions": crawl_jobs.latest_file_versions,
    "route_sources": crawl_jobs.route_sources,
    "routing_conflicts": crawl_jobs.routing_conflicts,
    "path_keywords": post_jobs.path_keywords_job,
    "remove_stopwords": doc_jobs.remove_stopwords,
    "load_stopwords": doc_jobs.load_stopwords,
    "crawl_volume_by_host": crawl_jobs.crawl_volume_by_host,
    "stale_stored_documents": crawl_jobs.stale_stored_documents,
    "unseen_files": doc_jobs.unseen_files,
    "dedupe_by_key": doc_jobs.dedupe_by_key,
    "filter_valid_documents": doc_jobs.filter_valid_documents,
    "render_tokens": doc_jobs.render_tokens,
    "reset_sources": doc_jobs.reset_sources,
    "write_by_source": doc_jobs.write_by_source,
    "duplicate_texts": doc_jobs.duplicate_texts,
    "filter_untokenized": post_jobs.filter_untokenized,
    "epoch_to_timestamp": post_jobs.epoch_to_timestamp,
    "assemble_threads": post_jobs.assemble_threads,
    "post_rejects": post_jobs.post_rejects,
    "scan_staged_posts": post_jobs.scan_staged_posts,
    "thread_activity_by_user": post_jobs.thread_activity_by_user,
    "upsert_posts": post_jobs.upsert_posts,
}
TABLES = ["crawl_files", "routes", "stored_docs", "staged_posts", "stopwords", "lexicon"]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert rows_key(got) == rows_key(expected)

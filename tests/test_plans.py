"""Physical plans: no row-at-a-time Python, no Cartesian products or nested
loop joins, filters and column pruning reach the scan."""

import contextlib
import io
import os

import pytest

from corpusmill.plans import crawl_jobs, doc_jobs, page_jobs, post_jobs

JOBS = [crawl_jobs.route_sources, crawl_jobs.validate_crawl_files, crawl_jobs.stale_stored_documents,
        page_jobs.extract_articles, page_jobs.page_token_counts, page_jobs.best_span_compat,
        doc_jobs.token_counts_by_kind, doc_jobs.top_tokens_by_domain, doc_jobs.unseen_files,
        doc_jobs.dedupe_by_key, post_jobs.enrich_weibo_posts, post_jobs.thread_activity_by_user,
        post_jobs.segment_words]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    plan = executed(job(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(text: str) -> list[str]:
    return [line for line in text.splitlines() if line.startswith("ReadSchema")]


def test_listing_jobs_never_read_content(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (crawl_jobs.latest_file_versions, crawl_jobs.scan_crawl_tree, crawl_jobs.route_sources,
                crawl_jobs.crawl_volume_by_host, doc_jobs.unseen_files):
        schemas = read_schemas(formatted(job(spark, folder)))
        assert schemas and all("content" not in s for s in schemas), job.__name__


def test_filters_reach_the_scan(spark, data_root):
    text = formatted(crawl_jobs.stale_stored_documents(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(src_file)" in text


def test_texts_go_to_python_once(spark, data_root):
    """Tokenizing calls the segmentation function once for each row."""
    folder = os.path.join(data_root, "sf0.001")
    for job in (post_jobs.segment_words, doc_jobs.tokenize_documents, page_jobs.page_token_counts):
        assert executed(job(spark, folder)).split("== Initial Plan ==")[0].count("_cut_runs(") == 1, job.__name__

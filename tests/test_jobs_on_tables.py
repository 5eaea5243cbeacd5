"""Every job over the dirty copy of the tables (nulls, repeated rows and keys):
it runs, and its key columns identify its rows."""

import os

import pytest
from pyspark.sql import functions as F

from corpusmill.plans import crawl_jobs, doc_jobs, page_jobs, post_jobs

VERSION = ["src_file", "modified"]
JOBS = [
    (crawl_jobs.scan_crawl_tree, ["src_file"]),
    (crawl_jobs.filter_extension, VERSION),
    (crawl_jobs.route_sources, ["src_file"]),
    (crawl_jobs.routing_conflicts, ["src_file"]),
    (crawl_jobs.parse_crawl_records, VERSION),
    (crawl_jobs.parse_post_files, VERSION),
    (crawl_jobs.latest_file_versions, ["src_file"]),
    (crawl_jobs.stale_stored_documents, ["kind", "src_file"]),
    (crawl_jobs.normalize_crawl_time, VERSION),
    (crawl_jobs.normalize_crawl_time_lenient, VERSION),
    (crawl_jobs.late_arrivals, VERSION),
    (crawl_jobs.url_domain_job, VERSION),
    (crawl_jobs.yearless_post_time_job, VERSION),
    (crawl_jobs.validate_crawl_files, VERSION),
    (crawl_jobs.reject_reasons_summary, ["kind", "status", "reason"]),
    (crawl_jobs.crawl_volume_by_host, ["kind", "host"]),
    (page_jobs.strip_noise, VERSION),
    (page_jobs.collapse_blank_lines, VERSION),
    (page_jobs.strip_tags, VERSION),
    (page_jobs.visible_text, VERSION),
    (page_jobs.reflow_page_lines, VERSION),
    (page_jobs.link_text_stats, VERSION + ["line_no"]),
    (page_jobs.weight_media, VERSION + ["line_no"]),
    (page_jobs.score_line_blocks, VERSION + ["line_no"]),
    (page_jobs.best_span_compat, VERSION),
    (page_jobs.best_span_optimal, VERSION),
    (page_jobs.span_offsets, VERSION),
    (page_jobs.extract_dense_region, VERSION),
    (page_jobs.extract_dense_text, VERSION),
    (page_jobs.page_link_density, VERSION),
    (page_jobs.extract_articles, VERSION),
    (page_jobs.page_token_counts, VERSION),
    (page_jobs.project_documents, VERSION),
    (page_jobs.documents_per_domain_day, ["domain", "day"]),
    (doc_jobs.unseen_files, ["kind", "src_file"]),
    (doc_jobs.tokenize_documents, None),
    (doc_jobs.remove_stopwords, None),
    (doc_jobs.token_counts_by_kind, ["kind", "token"]),
    (doc_jobs.top_tokens_by_domain, ["domain", "rank"]),
    (doc_jobs.approx_distinct_tokens_by_domain, ["domain"]),
    (doc_jobs.heavy_tokens_approx, ["token"]),
    (doc_jobs.export_segmented_corpus, None),
    (doc_jobs.append_documents, None),
    (doc_jobs.insert_new_documents, None),
    (doc_jobs.replace_documents, None),
    (doc_jobs.ingest_pages, ["kind", "src_file"]),
    (doc_jobs.reingest_pages_replace, None),
    (post_jobs.epoch_to_timestamp, ["_id"]),
    (post_jobs.assemble_threads, ["_id"]),
    (post_jobs.post_rejects, ["_id"]),
    (post_jobs.enrich_weibo_posts, ["key"]),
    (post_jobs.enrich_bbs_posts, ["key"]),
    (post_jobs.segment_words, ["_id"]),
    (post_jobs.path_keywords_job, ["src_file"]),
    (post_jobs.repost_counts, VERSION),
    (post_jobs.ingest_post_files, ["src_file"]),
    (post_jobs.posts_per_keyword_day, ["keyword", "day"]),
]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    return path


@pytest.mark.parametrize("job,keys", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_keys_are_unique(spark, odd, job, keys):
    df = job(spark, odd)
    n = df.count()
    if keys:
        assert df.select(*keys).distinct().count() == n


def test_every_version_has_one_outcome(spark, odd):
    outcomes = crawl_jobs.validate_crawl_files(spark, odd)
    files = spark.read.parquet(f"{odd}/crawl_files.parquet").select("src_file", "modified").distinct()
    assert outcomes.count() == files.count()
    assert outcomes.where(F.col("status").isNull()).count() == 0


def test_ingest_report_law(spark, odd):
    r = doc_jobs.ingest_report(spark, odd).first()
    assert r["seen"] == r["skipped"] + r["existing"] + r["rejected"] + r["added"]

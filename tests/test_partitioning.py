"""Results and plans that must not depend on how rows are dealt out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpusmill.functions.text import visible_text
from corpusmill.functions.times import with_crawl_time
from corpusmill.functions.urls import last_repost_count
from corpusmill.operators.partitioning import dealt_by_size
from corpusmill.operators.segment import RUN_PATTERN, han_runs
from corpusmill.plans import doc_jobs, post_jobs
from corpusmill.plans.inputs import Inputs
from corpusmill.sinks.tables import VersionedTable
from corpusmill.sources.crawl import CRAWL_SCHEMA, one_version_per_path, parse_post_files

SCATTERED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "6k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def scattered(spark):
    before = {k: spark.conf.get(k, None) for k in SCATTERED}

    def change():
        for k, v in SCATTERED.items():
            spark.conf.set(k, v)

    yield change
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_post_ingest_is_the_same_over_many_partitions(spark, data_root, scattered):
    rows = lambda: sorted((r["src_file"], r["retweet"], len(r["tokens"])) for r in post_jobs.ingest_post_files(spark, f"{data_root}/sf0.01").collect())
    expected = rows()
    assert len(expected) > 10
    scattered()
    assert rows() == expected


def test_one_version_of_a_shuffled_input(spark, scattered):
    scattered()
    day = dt.datetime(2014, 5, 1)
    rows = [(f"/a/{i % 50}.txt", day + dt.timedelta(days=i // 50), 3, str(i).encode()) for i in range(150)]
    files = spark.createDataFrame(rows + rows[:20], CRAWL_SCHEMA).repartition(7).dropDuplicates(["src_file", "modified"])
    assert sorted(int(r["content"]) for r in one_version_per_path(files).collect()) == list(range(50))
    assert sorted(int(r["content"]) for r in one_version_per_path(files, latest=True).collect()) == list(range(100, 150))


def test_planning_runs_nothing_and_reads_only_what_it_needs(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    _ = inputs.routes.count()
    spark.sparkContext.setJobGroup("planning", "planning")
    inputs.page_versions()
    with_routes = len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))
    spark.sparkContext.setJobGroup("other", "other")
    assert with_routes <= 4  # the route table is read; no file version is
    plan = post_jobs.path_keywords_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "src_file" in plan and "content" not in plan


def test_text_after_a_json_object_is_rejected(spark):
    whole = '{"content":"c","date":"5月1日 10:00","heat":"转发(1)"}'
    texts = [whole, whole + " \n", whole + " trailing", whole + whole, whole + "," + whole, whole + "]", whole + "}", whole + "], [", "[" + whole + "]"]
    rows = [(str(i), None, 1, t.encode()) for i, t in enumerate(texts)]
    parsed = parse_post_files(spark.createDataFrame(rows, CRAWL_SCHEMA)).orderBy("src_file").collect()
    assert [r["ok"] for r in parsed] == [True, True] + [False] * 7


def test_values_with_odd_characters(spark):
    row = spark.range(1).select(
        last_repost_count(F.lit("赞(3)\r\n转发(12)")).alias("heat"),
        visible_text(F.lit("&check;&#00000065;&#x000000042;&nosuch;&amp;lt;")).alias("text")).first()
    assert (row["heat"], row["text"]) == (12, "✓AB&nosuch;&lt;")


def test_zero_padded_time_fields(spark):
    df = with_crawl_time(spark.createDataFrame([("0000002014-05-0000000001 10:00:00",)], ["raw_time"]))
    assert "2014-05-01 10:00:00" in [str(v) for v in df.first()]


def test_only_han_runs_leave_the_jvm(spark):
    df = spark.createDataFrame([("plain words 12",), ("mixed 中文 text",)], ["t"])
    sent = [r[0] for r in df.select(han_runs(F.regexp_extract_all("t", F.lit(RUN_PATTERN), F.lit(0)))).collect()]
    assert sent[0] is None
    assert [x for x in sent[1] if x] == ["中文"]


def test_insert_new_keeps_one_row_of_a_repeated_key(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    table = VersionedTable(spark, f"{scratch}/table", df.schema)
    assert table.insert_new(df, ["k"]) == 2
    assert table.insert_new(df, ["k"]) == 0
    assert table.read().count() == 2


def test_token_counts_match_a_count_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected: dict = {}
    for row in doc_jobs.retokenized(spark, folder).select("kind", "tokens").collect():
        for token in row["tokens"]:
            expected.setdefault((row["kind"], token), [0, 0])[0] += 1
        for token in set(row["tokens"]):
            expected[row["kind"], token][1] += 1
    found = {(r["kind"], r["token"]): [r["occurrences"], r["docs"]] for r in doc_jobs.token_counts_by_kind(spark, folder).collect()}
    assert found == expected


def test_page_batches_are_filtered_after_parsing(spark, data_root):
    plan = doc_jobs.page_batch(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan  # a filter that holds the parsing repeats it for every use of a field


def test_larger_tables_get_more_partitions(spark):
    parts = lambda rows: dealt_by_size(spark.range(rows), F.lit(100), 1_000, "id").rdd.getNumPartitions()
    assert (parts(0), parts(1_000), parts(10_000)) == (8, 100, 1_000)

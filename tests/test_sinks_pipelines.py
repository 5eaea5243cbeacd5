import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from corpusmill.sinks.tables import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()),
                       T.StructField("at", T.IntegerType())])


def test_versioned_table_operations(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), SCHEMA, partition_by=["k"])
    assert table.read().count() == 0
    table.write_version(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA))
    batch = spark.createDataFrame([("a", 9, 2), ("c", 3, 2)], SCHEMA)
    assert table.insert_new(batch, ["k"]) == 1
    assert table.insert_new(batch, ["k"]) == 0
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert table.replace(spark.createDataFrame([("a", 7, 3)], SCHEMA), ["k"]) == 1
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 7), ("b", 2), ("c", 3)]
    late = spark.createDataFrame([("b", 5, 0), ("c", 6, 9)], SCHEMA)
    table.upsert(late, ["k"], ["at"])
    table.upsert(late, ["k"], ["at"])
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 7), ("b", 2), ("c", 6)]
    table.drop_where(F.col("k").isin("a", "b"))
    assert [r["k"] for r in table.read().collect()] == ["c"]


def test_incomplete_version_is_ignored_and_skipped(spark, scratch):
    root = os.path.join(scratch, "t")
    table = VersionedTable(spark, root, SCHEMA)
    table.write_version(spark.createDataFrame([("a", 1, 1)], SCHEMA))
    os.makedirs(os.path.join(root, "v=000001"))  # a write that never finished
    assert [r["k"] for r in table.read().collect()] == ["a"]
    path = table.write_version(spark.createDataFrame([("b", 1, 1)], SCHEMA))
    assert path.endswith("v=000002")
    assert [r["k"] for r in table.read().collect()] == ["b"]


def _page(url, when, body):
    return f"{url}\n{when}\n<html><body><div class=\"content\"><p>{body}</p></div></body></html>".encode()


def test_post_file_ingest_replay_adds_nothing(spark, data_root):
    from corpusmill.plans import post_jobs
    from corpusmill.plans.inputs import Inputs

    folder = os.path.join(data_root, "sf0.001")
    i = Inputs(spark, folder)
    rows = post_jobs.post_file_rows(i.post_versions(), i.tokenizer).where(F.col("reason").isNull())
    accepted = rows.select(*[f.name for f in post_jobs.POST_FILE_SCHEMA.fields])
    table = post_jobs.post_file_table(spark, os.path.join(tempfile.mkdtemp(), "posts"))
    first = table.insert_new(accepted, ["src_file"])
    assert first == accepted.count() and table.insert_new(accepted, ["src_file"]) == 0

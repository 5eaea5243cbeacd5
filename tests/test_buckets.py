"""Upserts into a bucketed table, against plain Python."""

import random

from pyspark.sql import types as T

from corpusmill.sinks.buckets import BucketedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("at", T.LongType()), T.StructField("v", T.StringType())])


def test_upserts_rewrite_only_touched_buckets(spark, scratch):
    draw = random.Random(5)
    table = BucketedTable(spark, f"{scratch}/posts", SCHEMA, ["k"], buckets=16)
    assert table.read().count() == 0
    expected = {}
    key = lambda: draw.choice([None, "", "a b", *map(str, range(200))])
    for size in (300, 3, 0, 1):
        rows = [(key(), draw.randrange(10**6), draw.choice("xyz")) for _ in range(size)]
        for row in rows:
            expected[row[0]] = max(row, expected.get(row[0], row), key=lambda r: r[1])
        before = table.bucket_paths()
        for _ in range(2):  # a replayed batch changes nothing
            table.upsert(spark.createDataFrame(rows, SCHEMA), ["at"])
            assert {r["k"]: tuple(r) for r in table.read().collect()} == expected
            assert table.read().count() == len(expected)
        moved = [b for b, path in table.bucket_paths().items() if before.get(b) != path]
        assert len(moved) <= min(size, 16)
    # opened with another number of buckets, the table keeps its own
    again = BucketedTable(spark, f"{scratch}/posts", SCHEMA, ["k"], buckets=5)
    again.upsert(spark.createDataFrame([("7", 10**7, "new")], SCHEMA), ["at"])
    expected["7"] = ("7", 10**7, "new")
    assert {r["k"]: tuple(r) for r in table.read().collect()} == expected

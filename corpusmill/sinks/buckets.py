"""A keyed table for frequent small upserts, on plain Parquet.

Rows are dealt into buckets by their key. An upsert writes the buckets that it
touches anew and then, as one small table, a new list of where each bucket lies::

    <root>/data-<run>/bucket_of_key=7/part-....parquet
    <root>/buckets/v=000001/...

So its cost follows the batch and the touched buckets, not the whole table, and
readers see all of an upsert or nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.session import stored
from corpusmill.sinks.tables import VersionedTable, latest_rows

BUCKET = "bucket_of_key"
PLACES = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("buckets", T.LongType()), T.StructField("path", T.StringType())])


class BucketedTable:
    """One row for each value of ``keys``. ``buckets`` counts when the table is first
    written; later writers keep to the number that they find. A bucket may hold any
    number of files, but upserts are cheapest if most of them touch few buckets."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], buckets: int = 64):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root.rstrip("/"), schema, keys, buckets
        self.places = VersionedTable(spark, f"{self.root}/buckets", PLACES)

    def bucket_paths(self) -> dict[int, str]:
        """Where each bucket that has rows lies now."""
        rows = self.places.read().collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["path"] for r in rows}

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as of the last upsert."""
        return self._rows(list(self.bucket_paths().values()))

    def upsert(self, df: DataFrame, latest: list[str]) -> None:
        """Keeps, of the stored and new rows of each key, the one with the largest ``latest``
        columns, compared in order. The same rows again change nothing."""
        paths = self.bucket_paths()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).alias(BUCKET)
        batch = stored(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]), "upsert-batch")
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        if not touched:
            return
        before = self._rows([paths[b] for b in touched if b in paths])
        merged = latest_rows(before.unionByName(batch), self.keys, latest).select("*", bucket)
        data = f"{self.root}/data-{uuid.uuid4().hex[:12]}"
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(data)
        paths |= {b: f"{data}/{BUCKET}={b}" for b in touched}
        self.places.write_version(self.spark.createDataFrame([(b, self.buckets, p) for b, p in sorted(paths.items())], PLACES).coalesce(1))

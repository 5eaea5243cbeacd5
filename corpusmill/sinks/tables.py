"""Document and post tables on plain Parquet, with safe replacement.

Parquet has no MERGE, and overwriting a path while reading it can leave it
empty. A table is therefore a folder of complete versions::

    <root>/v=000000/kind=blog/part-....parquet
    <root>/v=000001/...

Readers take the newest version that holds Spark's ``_SUCCESS`` marker.
Appends add files to the newest version through Spark's commit protocol
(files become visible when the job commits). Replacing, upserting and
emptying kinds write a whole new version next to the old one, so a reader
never sees a half-written or emptied table, and a failed write leaves the
previous version in place. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def latest_rows(df: DataFrame, keys: list[str], latest: list[str]) -> DataFrame:
    """Of each key, the row with the largest ``latest`` columns, compared in order.

    It is picked by a ``max_by`` aggregate, which combines map-side, so a key with
    very many rows does not gather on one task."""
    winners = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.struct(*latest)).alias("_row"))
    return winners.select("_row.*")


class VersionedTable:
    """A Parquet table kept as numbered complete versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    # -- versions ---------------------------------------------------------
    def _versions(self, complete: bool = True) -> list[int]:
        """Version numbers present; only those with ``_SUCCESS`` when ``complete``."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION):
                success = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if not complete or fs.exists(success):
                    found.append(int(name[len(_VERSION):]))
        return sorted(found)

    def _version_path(self, n: int) -> str:
        return f"{self.root}/{_VERSION}{n:06d}"

    def current_path(self) -> str | None:
        versions = self._versions()
        return self._version_path(versions[-1]) if versions else None

    # -- reads ------------------------------------------------------------
    def read(self) -> DataFrame:
        """The newest complete version (an empty frame before the first write)."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(path)
        return df.select(*[f.name for f in self.schema.fields])

    def exists(self) -> bool:
        return self.current_path() is not None

    # -- writes -----------------------------------------------------------
    def _shape(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _writer(self, df: DataFrame, mode: str):
        writer = self._shape(df).write.mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def write_version(self, df: DataFrame) -> str:
        """Write ``df`` as a new complete version and return its path. A
        version left incomplete by a failed write is skipped, never reused."""
        versions = self._versions(complete=False)
        n = versions[-1] + 1 if versions else 0
        path = self._version_path(n)
        self._writer(df, "errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame) -> None:
        """Add rows to the newest version without rewriting it (creates the
        first version when there is none)."""
        path = self.current_path()
        if path is None:
            self.write_version(df)
        else:
            self._writer(df, "append").parquet(path)

    def insert_new(self, df: DataFrame, keys: list[str]) -> int:
        """Append only rows whose key is not stored yet; the first write wins.
        Of rows that repeat a key within the batch, one is added. Returns the number
        of rows added. Replaying the same batch adds none."""
        current = self.read().select(*keys).distinct()
        fresh = df.join(current, keys, "left_anti").dropDuplicates(keys)
        seen = Observation("inserted")
        self.append(fresh.observe(seen, F.count(F.lit(1)).alias("rows")))
        return int(seen.get.get("rows", 0) or 0)

    def replace(self, df: DataFrame, keys: list[str]) -> int:
        """Replace every stored row of a key in ``df`` by the rows of ``df``,
        insert the rest, as a new version. Returns the number of rows in ``df``."""
        kept = self.read().join(df.select(*keys).distinct(), keys, "left_anti")
        seen = Observation("replaced")
        batch = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        self.write_version(kept.unionByName(self._shape(batch)))
        return int(seen.get.get("rows", 0) or 0)

    def upsert(self, df: DataFrame, keys: list[str], latest: list[str]) -> None:
        """Keep, per key, the row with the largest ``latest`` columns (compared
        in order) among stored and new rows; write a new version. Applying the
        same rows again gives the same table.

        See :func:`latest_rows`; every upsert writes the whole table, so frequent small
        ones are better served by :class:`corpusmill.sinks.buckets.BucketedTable`."""
        self.write_version(latest_rows(self.read().unionByName(self._shape(df)), keys, latest))

    def drop_where(self, condition) -> None:
        """Write a new version without the rows matching ``condition``."""
        self.write_version(self.read().where(~condition))

"""Crawl trees: listing, routing by path fragment, and parsing of page and post files.

A crawl tree is one row per file version: ``src_file STRING, modified
TIMESTAMP, length BIGINT, content BINARY``. It comes either straight from a
directory through Spark's binary-file source (:func:`read_crawl_tree`) or from
a Parquet listing written in that same shape (:func:`read_crawl_listing`).
Content bytes are decoded once, and only for the rows that survive the cheap
path filters, so routing and extension checks never touch the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.text import strip_ascii
from corpusmill.operators.partitioning import partitioned

CRAWL_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Source kinds whose files are web pages; 'weibo' files are JSON posts.
PAGE_KINDS = ("blog", "news", "magazines", "bbs")
POST_KIND = "weibo"


def read_crawl_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root``, recursively, as path, time, length and bytes.

    Spark's file listing skips names that start with ``_`` or ``.`` and empty
    files. ``src_file`` is the path as the file system reports it.
    """
    reader = (spark.read.format("binaryFile")
              .schema(T.StructType([
                  T.StructField("path", T.StringType()),
                  T.StructField("modificationTime", T.TimestampType()),
                  T.StructField("length", T.LongType()),
                  T.StructField("content", T.BinaryType()),
              ]))
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(
        F.regexp_replace(F.col("path"), r"^file:", "").alias("src_file"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def read_crawl_listing(spark: SparkSession, path: str) -> DataFrame:
    """A crawl tree saved as a Parquet listing with the binary-file columns."""
    return spark.read.schema(CRAWL_SCHEMA).parquet(path)


def file_name(src_file: Column) -> Column:
    return F.regexp_extract(src_file, r"([^/]*)\z", 1)


def distinct_versions(files: DataFrame) -> DataFrame:
    """One row per (src_file, modified): a path and its arrival time fix a
    version, and exact repeats of a row collapse. Content moves once; a listing
    without content is combined map-side instead."""
    if "content" in files.columns:
        files = partitioned(files, "src_file", "modified")
    return files.dropDuplicates(["src_file", "modified"])


def one_version_per_path(files: DataFrame, latest: bool = False,
                         exclude_paths: DataFrame | None = None) -> DataFrame:
    """The earliest (or latest) version of each path, exact copies collapsed.

    The choice is made on (path, time) with a partial aggregate, so a path with
    very many versions costs one small row per input partition; ``exclude_paths``
    (a ``src_file`` column) is removed on those keys too. File rows then meet the
    chosen keys in one semi join, so content moves once. The keys are values of
    the rows themselves, so it does not matter how the input is partitioned.
    """
    pick = F.max if latest else F.min
    chosen = files.groupBy("src_file").agg(pick("modified").alias("modified"))
    if exclude_paths is not None:
        chosen = chosen.join(exclude_paths.select("src_file").distinct(), "src_file", "left_anti")
    return (partitioned(files, "src_file", "modified").join(chosen, ["src_file", "modified"], "left_semi")
            .dropDuplicates(["src_file", "modified"]))


def has_txt_extension(src_file: Column) -> Column:
    """The last extension is exactly ``.txt``, lower case, nothing after it."""
    return F.coalesce(F.regexp_extract(src_file, r"([^/]*)\z", 1).rlike(r"[^/]*\.txt\z"), F.lit(False))


def filter_extension(files: DataFrame) -> DataFrame:
    """Versions whose name ends exactly in ``.txt`` (``a.TXT``, ``a.txt.gz`` and
    ``a.txt~`` do not)."""
    return distinct_versions(files).where(has_txt_extension(F.col("src_file")))


def scan_crawl_tree(files: DataFrame) -> DataFrame:
    """The tree as it stands: per path, its latest version's time and size.

    Hidden names (starting with ``_`` or ``.``) are left out. The latest version
    is picked by a partial aggregate (``max_by``), so a hot directory is
    combined map-side before the shuffle.
    """
    visible = files.where(~file_name(F.col("src_file")).rlike(r"^[_.]"))
    return visible.groupBy("src_file").agg(
        F.max("modified").alias("modified"),
        F.max_by("length", "modified").alias("length"),
    )


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Re-crawl summary per path: number of versions, first and last arrival,
    size of the latest version."""
    versions = files.select("src_file", "modified", "length").dropDuplicates(["src_file", "modified"])
    return versions.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.max_by("length", "modified").alias("last_length"),
    )


def decoded_text(content: Column) -> tuple[Column, Column]:
    """UTF-8 text of the bytes and whether they were valid UTF-8. A byte-order
    mark stays as a character."""
    text = content.cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return F.when(valid, text), valid


def parse_crawl_records(files: DataFrame) -> DataFrame:
    """Split page files into URL (line 1), crawl time (line 2) and HTML (the rest).

    ``ok`` is false, with the three fields null, when the bytes are not valid
    UTF-8 or the file has fewer than two lines. A third header line (a listing
    URL) stays in the HTML. Fields are stripped of ASCII whitespace, carriage
    returns included. The bytes are decoded and split once, in their own
    projection, and the fields read from that.
    """
    others = [c for c in files.columns if c != "content"]
    text, _ = decoded_text(F.col("content"))
    split = files.select(*others, F.split(text, "\n", 3).alias("_parts"))
    parts = F.col("_parts")
    two_lines = (F.size(parts) >= 3) | ((F.size(parts) == 2) & (F.get(parts, 1) != ""))
    flagged = split.select(*others, "_parts", F.coalesce(two_lines, F.lit(False)).alias("ok"))
    ok = F.col("ok")
    return flagged.select(
        *others,
        F.when(ok, strip_ascii(F.get(parts, 0))).alias("source_url"),
        F.when(ok, strip_ascii(F.get(parts, 1))).alias("raw_time"),
        F.when(ok, strip_ascii(F.coalesce(F.get(parts, 2), F.lit("")))).alias("html"),
        ok,
    )


POST_SCHEMA = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("heat", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def parse_post_files(files: DataFrame) -> DataFrame:
    """Read each post file as one JSON object with an explicit schema.

    ``reason``: ``encoding`` for invalid UTF-8, ``json`` when the content is not
    one JSON object, ``missing_field`` when content, date or heat is missing,
    null or not a JSON string. Rejected rows carry null fields. A ``keywords``
    field of the file is not read: the directory name gives the keywords.
    """
    others = [c for c in files.columns if c != "content"]
    text, valid = decoded_text(F.col("content"))
    decoded = files.select(*others, text.alias("_text"), valid.alias("_utf8"))
    parsed = decoded.select(
        *others, "_utf8",
        F.from_json("_text", POST_SCHEMA, {"mode": "PERMISSIVE",
                                            "columnNameOfCorruptRecord": "_corrupt_record"}).alias("_post"),
        # A parser stops after the first value. Text after it can close the list
        # or the object around it, but not both.
        F.try_parse_json(F.concat(F.lit("["), "_text", F.lit("]"))).alias("_list"),
        F.try_parse_json(F.concat(F.lit('{"v":'), "_text", F.lit("}"))).alias("_object"))
    # The reader turns a number or an object into text for a string field, so
    # the JSON types are checked on a variant parse of the same text.
    variant = F.try_variant_get(F.col("_object"), "$.v", "variant")
    alone = F.col("_list").isNotNull() & F.try_variant_get(F.col("_list"), "$[1]", "variant").isNull()
    is_object = alone & F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    strings = F.lit(True)
    for name in ("content", "date", "heat"):
        strings = strings & F.coalesce(
            F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant")) == "STRING",
            F.lit(False))
    reason = (F.when(~F.col("_utf8"), "encoding")
              .when(~is_object | F.col("_post._corrupt_record").isNotNull(), "json")
              .when(~strings, "missing_field"))
    reasoned = parsed.select(*others, "_post", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return reasoned.select(
        *others,
        *[F.when(ok, F.col("_post")[c]).alias(c) for c in ("content", "date", "heat", "user", "source")],
        ok.alias("ok"),
        "reason",
    )

"""Web archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames with a few records each, a
skippable frame that maps record ids to the frame and the offset within it, and a
seek table at the end. Any Zstandard reader can read it as one WARC file; a
reader that knows the seek table fetches one record by expanding one frame. A
file may hold several bundles, one after another.

Pages with equal payloads are stored once: the one with the least id is a
``response`` record, the others are ``revisit`` records that name it. Payloads
of less than 100 bytes are always stored. A null page is empty. Of repeated rows
with the least id of their payload, one is the response.

Spark's own writers and readers move the files, so archives can live wherever
Spark can write.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table
from corpusmill.session import run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
LEAST_REVISIT = 100
_SKIPPABLE_INDEX, _SKIPPABLE_SEEK, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: The last bytes of a bundle. The writer puts them after each bundle, as text files get line ends.
ENDING = struct.pack("<I", _SEEKABLE)


def warc_record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record; with ``refers_to`` a revisit record without the payload."""
    url = "".join(c for c in url if c >= " ")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>",
            f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content block of each record in expanded data."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at: body - 4].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield at, fields, data[body: body + size]
        at = body + size + 4


class Bundle:
    """Collects records into frames and closes with the record index and the seek table."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[bytes, int]] = []
        self.index: dict[str, tuple[int, int]] = {}
        self.open: list[bytes] = []
        self.open_size = self.size = 0

    def add(self, record_id: str, record: bytes) -> None:
        self.index.setdefault(record_id, (len(self.frames), self.open_size))
        self.open.append(record)
        self.open_size += len(record)
        if self.open_size >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append((self.compressor.compress(b"".join(self.open)), self.open_size))
            self.size += len(self.frames[-1][0])
            self.open, self.open_size = [], 0

    def finish(self) -> bytes:
        """The whole bundle but for ``ENDING``."""
        self._close_frame()
        index = self.compressor.compress(json.dumps(self.index).encode())
        index = struct.pack("<II", _SKIPPABLE_INDEX, len(index)) + index
        entries = [(len(f), n) for f, n in self.frames] + [(len(index), 0)]
        table = b"".join(struct.pack("<II", *e) for e in entries) + struct.pack("<IB", len(entries), 0) + ENDING
        return b"".join([*(f for f, _ in self.frames), index, struct.pack("<II", _SKIPPABLE_SEEK, len(table)), table])[:-4]


def read_bundles(data: bytes) -> Iterator[tuple[dict[str, tuple[int, int]], list[tuple[int, int]]]]:
    """The bundles of a file, last first: the record index, and place and size of each frame."""
    end = len(data)
    while end > 0:
        n, _, magic = struct.unpack("<IBI", data[end - 9: end])
        if magic != _SEEKABLE:
            raise ValueError("not a seekable archive")
        table = end - 9 - 8 * n
        sizes = [struct.unpack_from("<II", data, table + 8 * i)[0] for i in range(n)]
        at = end = table - 8 - sum(sizes)
        places = [(at := at + size) and (at - size, size) for size in sizes]
        start, size = places.pop()
        index = json.loads(zstandard.ZstdDecompressor().decompress(data[start + 8: start + size]))
        yield {k: tuple(v) for k, v in index.items()}, places


def _expand(data: bytes, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data[place[0]: place[0] + place[1]])


def fetch_record(data: bytes, record_id: str) -> tuple[dict[str, str], bytes] | None:
    """One record of a file by its id, expanding only the frame that holds it."""
    for index, frames in read_bundles(data):
        if record_id in index:
            frame, offset = index[record_id]
            return next(parse_records(_expand(data, frames[frame])[offset:]))[1:]
    return None


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages (page_id, url, html)`` as archive files under ``path``."""
    pages = pages.select(F.col("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    originals = (pages.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    brief = pages.where(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", "digest")
    refers = brief.join(originals, "digest").select(F.col("page_id").alias("copy"), F.col("digest").alias("copied"), "original").distinct()
    linked = pages.join(refers, (F.col("page_id") == F.col("copy")) & (F.col("digest") == F.col("copied")), "left")
    files = max(1, linked.sparkSession.sparkContext.defaultParallelism, int(linked.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    linked = linked.select("page_id", "url", "payload", "digest", "original").repartition(files, "page_id", "digest").sortWithinPartitions("page_id", "digest")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rows = Bundle(), (row for batch in batches for row in zip(*batch.columns))
        done = lambda: pa.RecordBatch.from_arrays([pa.array([out.finish()], pa.binary())], names=["bundle"])
        for (page, digest), same in groupby(rows, key=lambda r: (r[0].as_py(), r[3].as_py())):
            for nth, (_, url, payload, _, original) in enumerate(same):
                first = original.as_py()
                revisit = first is not None and (first != page or nth > 0)
                out.add(str(page), warc_record(str(page), url.as_py(), payload.as_py(), digest, str(first) if revisit else None))
                if out.size >= BUNDLE_BYTES:
                    yield done()
                    out = Bundle()
        if out.frames or out.open:
            yield done()

    # raw bytes as lines of a text file, each ended by the last bytes of a bundle
    lines = linked.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
    lines.write.option("encoding", "ISO-8859-1").option("lineSep", ENDING.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: ``page_id`` (string), ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` (string), the stored
    ``payload`` (null for revisits), and where it is: ``file``, ``frame`` and ``offset``."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary, file string, frame int, offset long"
    names = [x.split(" ")[0] for x in schema.split(", ")]
    name_of = lambda urn: urn and urn[len("<urn:page:"):-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_py()
                for _, frames in read_bundles(data):
                    for nth, place in enumerate(frames):
                        rows = []
                        for offset, fields, block in parse_records(_expand(data, place)):
                            kind = fields["WARC-Type"]
                            own = hashlib.sha256(block).hexdigest()
                            given = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                            if kind == "response" and own != given:
                                raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {file}")
                            rows.append((name_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), given, kind,
                                         name_of(fields.get("WARC-Refers-To")), block if kind == "response" else None, file, nth, offset))
                        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int32(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return files.mapInArrow(read, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records as read back from the archives."""
    pages = read_table(spark, data_dir, "pages")
    path = run_dir(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    number = lambda name: F.expr(f"try_cast({name} AS {kind.simpleString()})").alias(name)
    return read_archives(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))

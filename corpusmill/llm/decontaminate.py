"""Finding benchmark passages in training documents with suffix arrays.

Every block of documents is a shard with its own suffix array over words: the
positions in the shard, sorted by the words that follow. Every suffix of every
benchmark item is looked up in it by binary search, which gives all places
where the item's words occur verbatim. Positions whose first three words occur
nowhere in the benchmark can match no suffix and are left out of the array.

A match is a window of ``window`` consecutive item words; an item with fewer
words, but not none, is one window. Matched words that touch form a span, whatever
items they come from; the longest match is a passage of one item, word by word.

Null texts have no words: such a document is clean, such an item matches
nothing. Items without an id still mark documents, but cannot be named.
Repeated rows are reported row by row; repeated item ids count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.llm.tables import read_table, set_aside
from corpusmill.llm.words import WordBlock, WordHasher, mix

WINDOW = 10
LEAD = 3
#: Benchmark text that one pass over the documents takes to every task.
PASS_BYTES = 64 << 20


@dataclass
class Queries:
    """The benchmark's windows: their words, padded with 0, lengths, items and places in them."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: list

    @staticmethod
    def of(texts: pa.Array, names: list, window: int) -> Queries:
        words = [np.zeros((0, window), np.uint64)]
        lengths, items, places = ([np.zeros(0, np.int64)] for _ in range(3))
        for block in WordHasher().blocks(texts):
            counts = block.counts
            rest, rows = block.remaining(), block.rows()
            whole = rest >= np.minimum(window, counts[rows])
            at = np.flatnonzero(whole)
            size = np.minimum(window, counts[rows[at]])
            words.append(_following(block.hashes, at, size, window))
            lengths.append(size)
            items.append(rows[at] + block.first)
            places.append((counts[rows] - rest)[at])
        return Queries(*(np.concatenate(x) for x in (words, lengths, items, places)), names)

    def leads(self) -> list[tuple[int, np.ndarray]]:
        """By number of leading words (up to ``LEAD``): the sorted hashes of those that begin a window."""
        size = np.minimum(self.lengths, LEAD)
        return [(n, np.unique(_joined([self.words[size == n, i] for i in range(n)])))
                for n in range(1, LEAD + 1) if (size == n).any()]


def _joined(columns: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = mix(out + column)
    return out


def _following(hashes: np.ndarray, at: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each position, 0 beyond ``size``."""
    out = np.zeros((len(at), width), np.uint64)
    for i in range(width):
        inside = size > i
        out[inside, i] = hashes[at[inside] + i]
    return out


def suffix_array(block: WordBlock, leads: list[tuple[int, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the block that can begin a match, sorted by the ``width``
    words that follow within their document, and those words."""
    hashes, rest = block.hashes, block.remaining()
    wanted = np.zeros(len(hashes), bool)
    for n, known in leads:
        if len(hashes) < n:
            continue
        lead = _joined([hashes[i: len(hashes) - n + 1 + i] for i in range(n)])
        near = np.minimum(np.searchsorted(known, lead), len(known) - 1)
        wanted[:len(lead)] |= (known[near] == lead) & (rest[:len(lead)] >= n)
    at = np.flatnonzero(wanted)
    words = _following(hashes, at, np.minimum(rest[at], width), width)
    order = np.lexsort(words.T[::-1])
    return at[order], words[order]


def _bisect(words: np.ndarray, queries: Queries, after: bool) -> np.ndarray:
    """For each window, how many suffixes sort before it, or before or with it."""
    low = np.zeros(len(queries.words), np.int64)
    high = np.full(len(queries.words), len(words), np.int64)
    unused = np.arange(queries.words.shape[1]) >= queries.lengths[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        differs = (words[middle] != queries.words[open_]) & ~unused[open_]
        first = differs.argmax(1)
        row = np.arange(len(open_))
        equal = ~differs[row, first]
        less = np.where(equal, after, words[middle, first] < queries.words[open_, first])
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    return low


@dataclass
class Matches:
    """What a block's documents share with the benchmark, one entry for each match."""

    start: np.ndarray
    size: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every passage that a document and one item share word by
        word: matches one word further in both continue a passage."""
        shift = self.start - self.place
        order = np.lexsort((self.start, shift, self.item))
        start, new = self.start[order], np.ones(len(order), bool)
        new[1:] = (np.diff(start) != 1) | (np.diff(shift[order]) != 0) | (np.diff(self.item[order]) != 0)
        first = np.flatnonzero(new)
        return start[first], np.diff(np.append(first, len(order))) - 1 + self.size[order][first]


def find_matches(block: WordBlock, queries: Queries, leads: list[tuple[int, np.ndarray]]) -> Matches:
    at, words = suffix_array(block, leads, queries.words.shape[1])
    low, high = (_bisect(words, queries, after) for after in (False, True)) if len(at) else (np.zeros(1, np.int64),) * 2
    if not (found := np.flatnonzero(high > low)).size:
        none = np.zeros(0, np.int64)
        return Matches(none, none, none, none)
    n = (high - low)[found]
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return Matches(at[np.repeat(low[found], n) + inner], *(np.repeat(x[found], n) for x in (queries.lengths, queries.items, queries.places)))


REPORT = "n_words long, spans array<struct<start:long,end:long>>, items array<string>, longest struct<n:long,start:long>"
NO_MATCH = {"n": 0, "start": None}


def _report_rows(texts: pa.Array, queries: Queries, hasher: WordHasher) -> tuple[list, list, list, list]:
    """Per row: number of words, matched word ranges (joined, in order), ids of matched
    items, and the first of the longest passages shared with one item."""
    counts, spans, items, longest = [], [[] for _ in range(len(texts))], [[] for _ in range(len(texts))], [NO_MATCH] * len(texts)
    leads = queries.leads()
    for block in hasher.blocks(texts):
        counts += block.counts.tolist()
        found = find_matches(block, queries, leads)
        if not len(found.start):
            continue
        change = np.zeros(len(block.hashes) + 1, np.int64)
        np.add.at(change, found.start, 1)
        np.add.at(change, found.start + found.size, -1)
        covered = np.cumsum(change)[:-1] > 0
        start, size = found.passages()
        row = block.rows()[start]
        order = np.lexsort((start, -size, row))
        for i, at in zip(*(x.tolist() for x in np.unique(row[order], return_index=True))):
            best = order[at]
            longest[block.first + i] = {"n": int(size[best]), "start": int(start[best] - block.starts[i])}
        row = block.rows()[found.start]
        order = np.lexsort((found.item, row))
        row, item = row[order], found.item[order]
        new = np.append(True, (np.diff(row) != 0) | (np.diff(item) != 0))
        for i, j in zip(row[new].tolist(), item[new].tolist()):
            if queries.names[j] is not None:
                items[block.first + i].append(str(queries.names[j]))
        for i in np.unique(row).tolist():
            own = covered[block.starts[i]: block.starts[i] + block.counts[i]]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).tolist()
            spans[block.first + i] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
    return counts, spans, [sorted(set(x)) for x in items], longest


def _passes(benchmark: DataFrame, window: int, pass_bytes: int) -> list:
    """The benchmark's windows as broadcasts of bounded size; one for all but very large benchmarks."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // pass_bytes) or 1
    out = []
    for i in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i)
        table = part.toArrow()
        queries = Queries.of(table["text"].combine_chunks(), table["item"].to_pylist(), window)
        out.append(benchmark.sparkSession.sparkContext.broadcast(queries))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with one more column, ``benchmark_match``: the number of words,
    the ranges of words (``spans``, ends exclusive) that occur in the benchmark,
    the sorted ids of the items that they come from, and the ``longest`` passage of one
    item: its number of words and where it starts (null without any). A column of that name
    in ``docs`` is replaced. ``pass_bytes`` bounds what tasks hold of the
    benchmark; a larger one is looked up part by part in as many passes."""
    docs = docs.drop("benchmark_match")
    names = docs.columns
    arrow = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string())),
                       ("longest", pa.struct([("n", pa.int64()), ("start", pa.int64())]))])
    queries = _passes(benchmark, window, pass_bytes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(names.index("text")).cast(pa.string())
            report = None
            for part in queries:
                counts, spans, items, longest = _report_rows(texts, part.value, hasher)
                report = (counts, spans, items, longest) if report is None else (
                    counts, [_union(a, b) for a, b in zip(report[1], spans)],
                    [sorted({*a, *b}) for a, b in zip(report[2], items)],
                    [max(a, b, key=lambda x: (x["n"], -(x["start"] or 0))) for a, b in zip(report[3], longest)])
            rows = [{"n_words": n, "spans": s, "items": i, "longest": m} for n, s, i, m in zip(*report)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow)], names=[*names, "benchmark_match"])

    schema = T.StructType([*docs.schema.fields, T.StructField("benchmark_match", T.StructType.fromDDL(REPORT))])
    return docs.mapInArrow(find, schema)


def _union(a: list[dict], b: list[dict]) -> list[dict]:
    if not a or not b:
        return a or b
    out: list[dict] = []
    for span in sorted([*a, *b], key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with any benchmark item, columns unchanged."""
    docs, restored = set_aside(docs, "text")
    return restored(benchmark_matches(docs, benchmark, window).where(F.size("benchmark_match.spans") == 0))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and which items. The
    ids of the items are given as the SHA-256 of their comma-joined list;
    ``longest_match`` is the number of words of the longest passage of one item, from ``longest_start``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    match = F.col("benchmark_match")
    hits = F.aggregate(match["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", match["n_words"].alias("n_words"), hits.alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(match["items"], ","), 256).alias("items_sha256"),
        (F.size(match["spans"]) > 0).alias("contaminated"),
        match["longest"]["n"].alias("longest_match"), match["longest"]["start"].alias("longest_start"))

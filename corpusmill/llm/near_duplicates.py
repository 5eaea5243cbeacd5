"""Near-duplicate documents by DartMinHash signatures.

A document is its set of shingles of five words. Each element of a set owns a
region of the plane of weight and rank, as wide as its weight. Darts fall on
the plane at places that a hash fixes for each element, about one to a unit of
area, and each dart has a coordinate of the signature. The earliest dart (that
of least rank) inside a document's regions is its value at that coordinate.
Two documents agree at a coordinate with the probability of their weighted
Jaccard similarity. Darts are made only up to the rank that a document of its
weight is likely to need, so a signature costs one dart for an element or so,
not one hash for each coordinate and element.

Documents whose signatures agree in a band meet in a bucket. A pair is linked if
the sets themselves are similar enough. Members are first held against their
least partner, which links most of a large group without a list of its pairs.
Then, in each bucket, every member that isn't linked with the largest part of it
is held against all others that it isn't linked with. These comparisons run in
blocks of bounded size and give only the links that they find, so no pair of a
bucket is left out and none is written down.

Equal texts are one node from the start, however many there are. Empty and null
texts are equal. Texts of one to four words have one shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.components import components
from corpusmill.llm.tables import read_table, set_aside, text_or_empty
from corpusmill.llm.words import WordBlock, WordHasher, mix
from corpusmill.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents of similarity 0.8 meet in one of the bands with probability 0.9996.
BANDS, BAND_ROWS = 20, 5
#: Documents to be compared are picked by a broadcast join up to this number, beyond it by a shuffled one.
BROADCAST_KEYS = 1_000_000
#: Texts whose darts are in memory together: each takes about a thousand, however short it is.
DART_BYTES, DART_ROWS = 1 << 19, 500
#: Shingles on either side of a block of a bucket that is compared at once.
BLOCK_SHINGLES = 1 << 20

_STEPS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])


def shingles(block: WordBlock, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct shingle of each row."""
    rows, rest = block.rows(), block.remaining()
    size = np.minimum(block.counts[rows], words)
    at = np.flatnonzero(rest >= size)
    out = size[at].astype(np.uint64)
    for i in range(words):
        inside = size[at] > i
        out[inside] = mix(out[inside] * _STEPS[0] + block.hashes[at[inside] + i])
    own = mix(out + rows[at].astype(np.uint64) * _STEPS[1])
    _, first, counts = np.unique(own, return_index=True, return_counts=True)
    return rows[at[first]], out[first], counts


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The DartMinHash signature of each row's weighted set, ``n_rows`` x ``size``;
    0 in rows without elements. No element may repeat in a row."""
    best = np.full(n_rows * size, np.inf)
    values = np.zeros(n_rows * size, np.uint64)
    total = np.bincount(rows, weights, n_rows)
    done = np.zeros(n_rows, np.int64)
    upto = np.ceil(size * (math.log(size) + 3) / np.maximum(total, 1e-9)).astype(np.int64)
    upto[total == 0] = 0
    while (upto > done).any():
        # a cell for each element, unit of weight and unit of rank
        wide = np.ceil(weights).astype(np.int64)
        cells = wide * (upto - done)[rows]
        owner = np.repeat(np.arange(len(rows)), cells)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
        column, rank = inner % wide[owner], inner // wide[owner] + done[rows[owner]]
        seed = mix(elements[owner] + column.astype(np.uint64) * _STEPS[2] + mix(rank.astype(np.uint64) + _STEPS[3]))
        n = np.searchsorted(_POISSON, (seed >> np.uint64(11)) / 2.0**53, "right")
        cell = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(n) - n, n)
        dart = mix(seed[cell] + (nth.astype(np.uint64) + np.uint64(1)) * _STEPS[0])
        place = mix(dart + _STEPS[1])
        high, low = (place >> np.uint64(32)) / 2.0**32, (place & np.uint64(0xFFFFFFFF)) / 2.0**32
        inside = column[cell] + high < weights[owner[cell]]
        cell, dart, low = cell[inside], dart[inside], low[inside]
        slot = rows[owner[cell]] * size + (dart % np.uint64(size)).astype(np.int64)
        when = rank[cell] + low
        np.minimum.at(best, slot, when)
        first = when == best[slot]
        values[slot[first]] = dart[first]
        open_ = np.isinf(best.reshape(n_rows, size)).any(1) & (total > 0)
        done, upto = upto, np.where(open_, upto * 2, upto)
    return values.reshape(n_rows, size)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    parts = signatures.reshape(len(signatures), bands, -1)
    out = np.arange(1, bands + 1, dtype=np.uint64) * _STEPS[2] + np.zeros((len(signatures), 1), np.uint64)
    for i in range(parts.shape[2]):
        out = mix(out + parts[:, :, i])
    return out


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        for block in hasher.blocks(texts, DART_BYTES, DART_ROWS):
            n = len(block.counts)
            rows, elements, _ = shingles(block)
            bands = band_hashes(dart_signatures(rows, elements, np.ones(len(rows)), n, BANDS * BAND_ROWS), BANDS)
            some = np.where(block.counts > 0, BANDS, 0)
            yield pa.RecordBatch.from_arrays(
                [keys.slice(block.first, n), _lists(bands[some > 0].ravel().view(np.int64), some, pa.int64())], names=["key", "bands"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets as 32-bit numbers: of two sets of 1,000 elements, a number meets a wrong one once in 4,000 pairs."""
    hasher = WordHasher()
    for batch in batches:
        for block in hasher.blocks(batch.column(2)):
            n = len(block.counts)
            rows, elements, _ = shingles(block)
            order = np.argsort(rows, kind="stable")
            short = (elements[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, n), batch.column(1).slice(block.first, n),
                 _lists(short, np.bincount(rows, minlength=n), pa.int32())], names=["key", "partner", "shingles"])


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Of ``pairs (a, b, x, y)`` with sets ``x`` and ``y``, those of at least ``similarity``."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.withColumn("common", common)
            .where(F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group, which is the first column and which the rows are sorted by."""
    held: list[pa.RecordBatch] = []
    group = None
    for batch in batches:
        groups = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)] if len(groups) else []
        for first, last in zip(cuts, cuts[1:]):
            if held and groups[first] != group:
                yield pa.Table.from_batches(held)
                held = []
            group = groups[first]
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def links_between(parts: np.ndarray, seeks: np.ndarray, sizes: np.ndarray, elements: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join all ``parts`` with similar sets. Sets that seek are held
    against all that don't; ``sizes`` must ascend, and ``elements`` has the sets in a row."""
    parts, ends = parts.copy(), np.cumsum(sizes)
    starts = ends - sizes
    _, elements = np.unique(elements, return_inverse=True)
    mark = np.zeros(elements.max(initial=0) + 1, bool)
    found = []
    for i in np.flatnonzero(seeks):
        # sets of other lengths can't be similar enough
        low, high = np.searchsorted(sizes, [sizes[i] * similarity - 1, sizes[i] / similarity + 1])
        others = low + np.flatnonzero(~seeks[low:high] & (parts[low:high] != parts[i]))
        if not len(others):
            continue
        low, high = others[0], others[-1] + 1
        own = elements[starts[i]:ends[i]]
        mark[own] = True
        common = np.add.reduceat(mark[elements[starts[low]:ends[high - 1]]], starts[low:high] - starts[low], dtype=np.int64)[others - low]
        mark[own] = False
        similar = others[common >= similarity * (sizes[i] + sizes[others] - common)]
        joined, first = np.unique(parts[similar], return_index=True)
        found += [(i, j) for j in similar[first]]
        parts[np.isin(parts, joined)] = parts[i]
    return found


def _missing_links(met: DataFrame, sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: links between members of a bucket that ``roots`` has in different components."""
    placed = (met.join(sets.select("key", "partner", F.size("shingles").alias("size")), "key")
              .join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    placed = stored(placed, "placed")
    parts = placed.groupBy("bucket", "root").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.max(F.expr("key <> least AND partner <> least")).alias("new"))
    # the pair in a bucket of two has been compared, if they are partners
    split = (parts.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts"),
                                         F.sum("n").alias("n"), F.max("new").alias("new"))
             .where("parts > 1 AND (n > 2 OR new)"))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES)
    split = split.select("bucket", F.col("main.root").alias("main"), blocks(F.col("size")).alias("across"),
                         blocks(F.col("size") - F.col("main.size")).alias("down"))
    placed = placed.select("bucket", "key", "root").join(split, "bucket")
    block = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    each = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    held = placed.select("key", "root", F.lit(False).alias("seeks"), F.explode(F.transform(each("down"), lambda i: F.xxhash64("bucket", block("across"), i))).alias("block"))
    seeking = placed.where("root <> main").select(
        "key", "root", F.lit(True).alias("seeks"), F.explode(F.transform(each("across"), lambda i: F.xxhash64("bucket", i, block("down")))).alias("block"))
    rows = held.union(seeking).join(sets.select("key", "shingles"), "key").select("block", "key", "root", "seeks", "shingles")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            table = table.take(pc.sort_indices(pc.list_value_length(table["shingles"]))).combine_chunks()
            parts = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
            sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
            found = links_between(parts, table["seeks"].to_numpy(), sizes, pc.list_flatten(table["shingles"]).to_numpy(), similarity)
            if found:
                keys = table["key"].combine_chunks()
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(side)) for side in zip(*found)], names=["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a binary, b binary")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(key, first_id, root, class_id)`` for each distinct text of ``docs (doc_id, text)``:
    the MD5 of the text, the least id that has it, and the least key and id of its
    class of near duplicates. Only ``root`` tells classes apart, as ids may repeat or
    be null. Ids that are null don't count unless there are no others."""
    docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.unhex(F.md5("text")))
    texts = docs.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    signed = docs.select("key", "text").mapInArrow(_with_bands, "key binary, bands array<long>")
    signed = stored(signed, "signatures")
    members = signed.select("key", F.explode("bands").alias("bucket")).distinct()
    buckets = members.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("greatest")).where("least < greatest")
    met = stored(members.join(buckets.drop("greatest"), "bucket"), "buckets")

    partner = met.where("key <> least").groupBy(F.col("key").alias("a")).agg(F.min("least").alias("partner"))
    compared = met.select("key").distinct()
    compared = stored(compared.join(partner, F.col("key") == F.col("a"), "left").drop("a").join(texts, "key"), "compared")
    if compared.count() <= BROADCAST_KEYS:
        compared = F.broadcast(compared)
    wanted = docs.join(compared, "key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = wanted.select("key", "partner", "text").mapInArrow(_with_shingles, "key binary, partner binary, shingles array<int>")
    sets = stored(sets.dropDuplicates(["key"]), "shingles")  # a text may repeat with its id, or without any

    least = sets.where("partner is not null").select(F.col("key").alias("a"), F.col("partner").alias("b"), F.col("shingles").alias("x"))
    own = sets.select(F.col("key"), F.col("shingles").alias("y"))
    roots = components(_similar(least.join(own, F.col("b") == F.col("key")), similarity))
    missing = _missing_links(met, sets, roots, similarity)
    roots = components(roots.toDF("a", "b").union(missing))

    joined = texts.join(roots, F.col("key") == F.col("node"), "left").select("key", "first_id", "root")
    classes = joined.where("root is not null").groupBy("root").agg(F.min("first_id").alias("class_id"))
    return joined.join(classes, "root", "left").select(
        "key", "first_id", F.coalesce("root", "key").alias("root"), F.coalesce("class_id", "first_id").alias("class_id"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for each row of ``docs``."""
    keyed = docs.select("doc_id", F.unhex(F.md5(text_or_empty())).alias("key"))
    return keyed.join(stored(duplicate_classes(docs, similarity), "classes"), "key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: that with the
    least id. Of repeated rows with that id and text, one stays."""
    classes = stored(duplicate_classes(docs, similarity), "classes")
    name = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    kept = classes.where(F.col("first_id").eqNullSafe(F.col("class_id"))).groupBy("root").agg(F.min(F.struct("key", "class_id")).alias("kept"))
    kept = kept.select(F.col("kept.key").alias("_key"), name(F.col("kept.class_id")).alias("_id"))
    docs, restored = set_aside(docs, "doc_id", "text")
    keyed = docs.withColumns({"_key": F.unhex(F.md5(text_or_empty())), "_id": name(F.col("doc_id"))})
    return restored(keyed.join(kept, ["_key", "_id"], "left_semi").dropDuplicates(["_key", "_id"]))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

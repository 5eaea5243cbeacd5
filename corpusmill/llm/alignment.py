"""Alignment of two tokenizers' tokens over the same texts.

Every text is encoded by a byte-level vocabulary (A) and by a vocabulary of
pieces (B). Tokens are held against each other by the byte offsets at which they
end: offsets that both have cut a text into groups. Long stretches where
one token of A covers one of B are jumped: probes of doubling length compare the
two lists of ends at the current shift between their indices. Where they differ,
the shorter side catches up token by token until the ends meet again, which gives
the next shift.

Tokens of a group are linked. How many documents link an id of A with one of B is
counted over the whole corpus; the counts map one vocabulary to the other. Documents
are dealt with in blocks: only a block's distinct id pairs travel, once each.

Null and empty texts have no tokens. Neither have texts that one of the vocabularies
doesn't give back byte by byte after a leading space. Special tokens in a text are
plain text. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpusmill.llm.bpe import byte_letters
from corpusmill.llm.tables import read_table
from corpusmill.session import stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Bytes of text in a block of documents. A longer text is a block of its own.
BLOCK = 2_000_000
#: Groups with more links than this are counted by distinct ids first.
WIDE = 64
#: Distinct words whose tokens a task remembers; beyond it, it starts anew.
MAX_WORDS = 400_000


def uneven_groups(a: list[int], b: list[int]) -> list[int]:
    """Where tokens don't meet one to one: for each such group, where its tokens
    start and end in ``a`` and in ``b``, one after the other. ``a`` and ``b`` are
    the tokens' ends, rising offsets with the same last one."""
    groups = []
    i = j = 0
    while i < len(a):
        shift, size = j - i, 1
        while i < len(a) and a[i: i + size] == b[i + shift: i + shift + size]:
            i, size = i + size, 2 * size
        while size > 1:  # the stretch ends within the last probe
            size //= 2
            if a[i: i + size] == b[i + shift: i + shift + size]:
                i += size
        if i < len(a):
            start = i
            j = start_b = i + shift
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            groups += start, i, start_b, j
    return groups


@dataclass
class Aligned:
    """Texts with their tokens on both sides (``a``, ``b``), end to end, and the
    groups (``cuts_a``, ``cuts_b``): ``sizes`` has the tokens and groups of each text."""

    a: np.ndarray
    b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    sizes: np.ndarray


class Aligner:
    """Encodes texts with both vocabularies, given by their files' contents.

    Neither joins characters across the start of a space that follows other text,
    so each distinct word, with the space before it, is encoded once. (The piece
    encoder has no pieces for an empty word: a last single space stays with its word.)"""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        self.byte_level = Tokenizer.from_str(byte_definition)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        values = {letter: value for value, letter in enumerate(byte_letters())}
        vocabulary = self.byte_level.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(values.__getitem__, token))
        names = list(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        whole = any(re.search("[^▁]▁", name) for name in names)
        self.words = re.compile(r"(?!)" if whole else r"(?s)(?<=\S)(?= .)").split
        self._forget()

    def _forget(self) -> None:
        self.index = defaultdict(count().__next__)
        self.intact = np.zeros(0, bool)
        self.a, self.b = (Lists(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in "ab")

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 10_000):
            some = words[i: i + 10_000]
            a = [e.ids for e in self.byte_level.encode_batch_fast(some, add_special_tokens=False)]
            b = self.pieces.encode([w[1:] for w in some], num_threads=1)
            joined = lambda names, ids: b"".join(map(names.__getitem__, ids))
            intact = [joined(self.a_bytes, x) == w.encode() == joined(self.b_bytes, y) for w, x, y in zip(some, a, b)]
            self.a, self.b, self.intact = self.a.extended(a), self.b.extended(b), np.append(self.intact, intact)

    def align(self, texts: list[str | None]) -> Aligned:
        if len(self.index) > MAX_WORDS:
            self._forget()
        known, rows = len(self.index), []
        for text in texts:
            words = self.words(" " + text) if text else []
            rows.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        if len(self.index) > known:
            self._learn(list(self.index)[known:])
        rows = [r if self.intact[r].all() else r[:0] for r in rows]
        sizes = np.array([(self.a.sizes[r].sum(), self.b.sizes[r].sum(), 0) for r in rows], np.int64).reshape(-1, 3)
        words = _joined(rows)
        a, b = self.a.take(words), self.b.take(words)
        uneven, at_a, at_b = [], 0, 0
        for n_a, n_b, _ in sizes.tolist():
            if n_a:
                ends = (self.a_sizes[a[at_a: at_a + n_a]].cumsum().tolist(), self.b_sizes[b[at_b: at_b + n_b]].cumsum().tolist())
                uneven.append(np.array(uneven_groups(*ends), np.int64).reshape(-1, 4) + (at_a, at_a, at_b, at_b))
            at_a, at_b = at_a + n_a, at_b + n_b
        uneven = np.concatenate([np.zeros((0, 4), np.int64), *uneven]).T
        cuts = [_cuts(len(ids), start, end) for ids, start, end in ((a, *uneven[:2]), (b, *uneven[2:]))]
        sizes[:, 2] = np.diff(np.searchsorted(cuts[0], np.append(0, sizes[:, 0].cumsum()), "right"))
        return Aligned(a, b, *cuts, sizes)


@dataclass
class Lists:
    """Lists of ids, end to end."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def extended(self, lists: list[list[int]]) -> Lists:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum())
        return Lists(np.append(self.ids, ids), np.append(self.starts, len(self.ids) + sizes.cumsum() - sizes), np.append(self.sizes, sizes))

    def take(self, at: np.ndarray) -> np.ndarray:
        return self.ids[_spans(self.starts[at], self.sizes[at])].astype(np.int64)


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *arrays])


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def _cuts(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ends of all groups among ``size`` tokens: every token's end but those within uneven groups."""
    last = np.ones(size, bool)
    last[_spans(starts, ends - starts - 1)] = False
    return np.flatnonzero(last) + 1


def linked_pairs(found: Aligned, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct id pairs of each text, as ``(text, a * n_b + b, links)``, by text and pair."""
    sizes_a, sizes_b = np.diff(found.cuts_a, prepend=0), np.diff(found.cuts_b, prepend=0)
    text = np.repeat(np.arange(len(found.sizes)), found.sizes[:, 2]) * (n_a * n_b)
    narrow = np.flatnonzero(sizes_a * sizes_b <= WIDE)
    # every token of A in a narrow group meets the group's tokens of B
    tokens, group = _spans(found.cuts_a[narrow] - sizes_a[narrow], sizes_a[narrow]), np.repeat(narrow, sizes_a[narrow])
    of_token = text[group] + found.a[tokens] * n_b
    pairs, links = np.unique(np.repeat(of_token, sizes_b[group]) + found.b[_spans(found.cuts_b[group] - sizes_b[group], sizes_b[group])], return_counts=True)
    wide = np.flatnonzero(sizes_a * sizes_b > WIDE)
    if wide.size:
        more, counts = [pairs], [links]
        for g in wide:
            a, count_a = np.unique(found.a[found.cuts_a[g] - sizes_a[g]: found.cuts_a[g]], return_counts=True)
            b, count_b = np.unique(found.b[found.cuts_b[g] - sizes_b[g]: found.cuts_b[g]], return_counts=True)
            more.append((text[g] + a[:, None] * n_b + b).ravel())
            counts.append((count_a[:, None] * count_b).ravel())
        more, counts = _joined(more), _joined(counts)
        order = np.argsort(more)
        pairs, first = np.unique(more[order], return_index=True)
        links = np.add.reduceat(counts[order], first)
    return pairs // (n_a * n_b), pairs % (n_a * n_b), links


def group_listings(found: Aligned, names: list[str], n_a: int, n_b: int) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``. ``names`` lists the ids of A, then B, before a comma, then once more before the end of a group's side."""
    def placed(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        ids = ids.copy()
        ids[cuts - 1] += n_a + n_b
        return ids

    sizes_a, sizes_b = np.diff(found.cuts_a, prepend=0), np.diff(found.cuts_b, prepend=0)
    merged = np.zeros(len(found.a) + len(found.b), np.int64)
    merged[np.arange(len(found.a)) + np.repeat(found.cuts_b - sizes_b, sizes_a)] = placed(found.a, found.cuts_a)
    merged[np.arange(len(found.b)) + np.repeat(found.cuts_a, sizes_b)] = placed(found.b + n_a, found.cuts_b)
    ends = (found.sizes[:, 0] + found.sizes[:, 1]).cumsum()
    return ["".join(map(names.__getitem__, merged[i:j].tolist()))[:-1] for i, j in zip(np.append(0, ends), ends)]


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The contents of the byte-level and the piece vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as byte_level, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as pieces:
        return byte_level.read(), pieces.read()


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Spans of rows with about ``BLOCK`` bytes of text."""
    sizes = np.array([0 if t.as_py() is None else t.as_buffer().size for t in texts], np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > BLOCK:
            yield start, i
            start, held = i, 0
        held += size
    if len(sizes):
        yield start, len(sizes)


def add_token_groups(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """``docs`` with ``token_groups``, which replaces a column of this name: the
    groups of each text, each with its ids in both vocabularies."""
    docs = docs.drop("token_groups")
    at = docs.columns.index("text")
    added = T.StructType.fromDDL("token_groups array<struct<byte_ids: array<int>, piece_ids: array<int>>>")
    schema = T.StructType([*docs.schema.fields, *added.fields])
    shipped = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def lists(ids: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(ids, pa.int32()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shipped.value)
        for batch in batches:
            for i, j in _blocks(batch.column(at)):
                part = batch.slice(i, j - i)
                found = aligner.align(part.column(at).to_pylist())
                groups = pa.StructArray.from_arrays([lists(found.a, found.cuts_a), lists(found.b, found.cuts_b)], names=["byte_ids", "piece_ids"])
                rows = pa.ListArray.from_arrays(pa.array(np.append(0, found.sizes[:, 2].cumsum()), pa.int32()), groups)
                yield pa.RecordBatch.from_arrays([*part.columns, rows], names=schema.names)

    return docs.mapInArrow(align, schema)


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: ``places`` are indices into the pairs of the block, which its first row holds
#: together with the number of the block's documents that have each.
BLOCKS = f"{MEASURES}, block long, places array<int>, links array<long>, pairs array<long>, documents array<int>"


def align_in_blocks(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """For each row of ``docs (doc_id, text)`` what ``BLOCKS`` lists."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(BLOCKS).fields])
    shipped = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shipped.value)
        n_a, n_b = len(aligner.a_bytes), len(aligner.b_bytes)
        ids = [*map(str, range(n_a)), *map(str, range(n_b))]
        names = [f"{i}," for i in ids] + [f"{i}|" for i in ids[:n_a]] + [f"{i};" for i in ids[n_a:]]
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in _blocks(batch.column(1)):
                found = aligner.align(batch.column(1).slice(i, j - i).to_pylist())
                text, pair, links = linked_pairs(found, n_a, n_b)
                pairs, places, documents = np.unique(pair, return_inverse=True, return_counts=True)
                cuts = np.searchsorted(text, np.arange(j - i + 1))
                listings = group_listings(found, names, n_a, n_b)
                first = lambda values, kind: pa.array([values, *[None] * (j - i - 1)], pa.list_(kind))
                listed = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
                total = np.append(0, links.cumsum())[cuts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), *map(pa.array, found.sizes.T), pa.array(np.diff(total)),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in listings], pa.string()),
                    pa.array(np.full(j - i, block)), listed(places, pa.int32()), listed(links, pa.int64()), first(pairs, pa.int64()), first(documents, pa.int32())], names=schema.names)
                block += 1

    return docs.mapInArrow(align, schema)


def pair_counts(pairs: DataFrame, n_b: int) -> DataFrame:
    """From the ``(pair, documents)`` of blocks: in how many documents each pair is
    linked, and whether none of its id of A's other pairs is in more."""
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.floor(F.col("pair") / n_b))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def id_map(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """Every linked ``(byte_id, piece_id)`` with its number of documents (``count``)
    and whether it is the byte id's most frequent (``best``, ties included)."""
    n_b = SentencePieceProcessor(model_proto=vocabularies[1]).get_piece_size()
    found = align_in_blocks(docs.select("doc_id", "text"), vocabularies)
    pairs = found.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select(F.col("p.pairs").alias("pair"), "p.documents")
    return pair_counts(stored(pairs, "id-pairs"), n_b).select(
        F.floor(F.col("pair") / n_b).cast("int").alias("byte_id"), (F.col("pair") % n_b).cast("int").alias("piece_id"), "count", "best")


def _totals(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The links of a block's documents that are their id's best, and the counts of all."""
    count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    place = known["place"].to_numpy()
    count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
    places, links = documents["places"].combine_chunks(), documents["links"].combine_chunks().flatten().to_numpy()
    at, ends = places.flatten().to_numpy(), np.append(0, places.value_lengths().to_numpy().cumsum())
    sums = [np.diff(np.append(0, (links * values[at]).cumsum())[ends]) for values in (best, count)]
    kept = documents.drop_columns(["block", "places", "links"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_documents(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """How the two vocabularies cut each document, and how usual its links are in the corpus."""
    n_b = SentencePieceProcessor(model_proto=vocabularies[1]).get_piece_size()
    found = stored(align_in_blocks(docs.select("doc_id", "text"), vocabularies), "aligned-tokens")
    pairs = (found.where(F.col("pairs").isNotNull()).select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p"))
             .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents")))
    known = pairs.select(F.col("block").alias("of"), "place", "pair").join(pair_counts(pairs, n_b), "pair").select("of", "place", "count", "best")
    documents = found.drop("pairs", "documents")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(f"{MEASURES}, n_best long, count_sum long").fields])
    return documents.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(_totals, schema)


def alignment_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in every document."""
    return align_documents(read_table(spark, data_dir, "documents"), read_vocabularies())

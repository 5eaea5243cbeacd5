"""Byte-pair encoding of whole documents with a public vocabulary, and back.

The distinct words of a partition are encoded together. An index maps each
mergeable pair of neighbouring symbols to all its positions in them. The ranks
that the index holds are applied in ascending order: a merge takes the whole
list of its pair's positions at once, and the pairs that it forms join the
lists of their own ranks.

Reads tokenizer files of byte-level BPE models that mark word ends and split,
lower and normalize text as their JSON file says. Special tokens in a text are
encoded as themselves. Null texts are empty and have no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from corpusmill.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose tokens a task keeps; beyond it, it starts anew.
MAX_WORDS = 1_500_000
NEVER = np.int32(2**31 - 1)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next free one from U+0100 on."""
    own = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b}
    free = count(256)
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


@dataclass
class Merges:
    """Ranked merges of symbol pairs: sorted pair keys with their ranks, and the
    pair and product of each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    twice: np.ndarray
    products: np.ndarray
    n_symbols: int

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)


def apply_merges(symbols: np.ndarray, starts: np.ndarray, merges: Merges) -> np.ndarray:
    """Merges the symbols of all words in place (word ``i`` begins at ``starts[i]``).
    Returns which positions still hold a symbol."""
    n = len(symbols)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[np.append(starts[1:], n) - 1] = -1
    before[starts] = -1
    alive, fresh = np.ones(n, bool), np.zeros(n, bool)
    ranks = np.full(n, NEVER)
    paired = np.flatnonzero(after >= 0)
    ranks[paired] = merges.rank(symbols[paired], symbols[after[paired]])

    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enlist(at: np.ndarray) -> None:
        at = at[ranks[at] != NEVER]
        if not at.size:
            return
        at = at[np.argsort(ranks[at], kind="stable")]
        own = ranks[at]
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(at)]
        for i, j in zip(cuts, cuts[1:]):
            rank = int(own[i])
            if rank in places:
                places[rank].append(at[i:j])
            else:
                places[rank] = [at[i:j]]
                heapq.heappush(queue, rank)

    enlist(paired)
    while queue:
        rank = heapq.heappop(queue)
        lists = places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[ranks[at] == rank]  # others have been merged meanwhile
        if merges.twice[rank]:  # of a run such as aaa, the leftmost pairs
            at = np.sort(at)
            follows = np.append(False, before[at[1:]] == at[:-1])
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(follows, 0, nth))) % 2 == 0]
        if not at.size:
            continue
        gone = after[at]
        symbols[at] = merges.products[rank]
        alive[gone] = False
        ranks[gone] = NEVER
        beyond = after[gone]
        after[at] = beyond
        before[beyond[beyond >= 0]] = at[beyond >= 0]
        fresh[at] = True
        left = before[at]
        left = left[left >= 0]
        changed = np.concatenate([at, left[~fresh[left]]])
        fresh[at] = False
        right = after[changed]
        ranks[changed] = np.where(right >= 0, merges.rank(symbols[changed], symbols[right]), NEVER)
        enlist(changed)
    return alive


class Codec:
    """Encodes texts to token ids and decodes ids. ``definition`` is the content
    of a tokenizer's JSON file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        self.library = Tokenizer.from_str(definition)  # for its normalizer alone
        ids: dict[str, int] = model["model"]["vocab"]
        self.end = model["model"]["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.tokens = pa.array([t for _, t in sorted((i, t) for t, i in {**ids, **self.special}.items())])
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.last = np.array([ids[x + self.end] for x in letters], np.int32)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["model"]["merges"]]
        n = len(self.tokens)
        keys = np.array([ids[a] * n + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.merges = Merges(keys[order], order.astype(np.int32), np.array([a == b for a, b in pairs]), np.array([ids[a + b] for a, b in pairs], np.int32), n)
        split = next(x for x in model["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.words = defaultdict(count().__next__)
        self.word_ids, self.word_starts, self.word_sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def split_words(self, text: str) -> list[str]:
        if "<|" in text and self.special:
            return [w for part in self.specials.split(text) for w in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        return self.split.findall(text.lower() if text.isascii() else self.library.normalizer.normalize_str(text))

    def _learn(self, words: list[str]) -> None:
        """Encodes words that are new and adds their ids to the known ones."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = starts + sizes - 1
        symbols[ends] = self.last[data[ends]]
        alive = apply_merges(symbols, starts, self.merges)
        sizes = np.add.reduceat(alive, starts, dtype=np.int64)
        ids = symbols[alive]
        for i in [i for i, w in enumerate(words) if w in self.special]:
            at = sizes[:i].sum()
            ids = np.concatenate([ids[:at], np.array([self.special[words[i]]], np.int32), ids[at + sizes[i]:]])
            sizes[i] = 1
        self.word_starts = np.append(self.word_starts, len(self.word_ids) + np.cumsum(sizes) - sizes)
        self.word_sizes = np.append(self.word_sizes, sizes)
        self.word_ids = np.append(self.word_ids, ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.words) > MAX_WORDS:
            self._forget()
        known = len(self.words)
        rows = []
        for text in texts:
            words = self.split_words(text.as_py() or "")
            rows.append(np.fromiter(map(self.words.__getitem__, words), np.int32, len(words)))
        if len(self.words) > known:
            self._learn(list(self.words)[known:])
        sizes = np.array([self.word_sizes[r].sum() for r in rows], np.int64)
        ids = np.concatenate([np.zeros(0, np.int32), *map(self._ids, rows)])
        return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), pa.array(ids))

    def _ids(self, words: np.ndarray) -> np.ndarray:
        sizes = self.word_sizes[words]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.word_ids[np.repeat(self.word_starts[words], sizes) + inner]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list of ids, joined by spaces, as the tokenizer file sets no decoder."""
        tokens = self.tokens.cast(pa.large_string()).take(ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])  # those of a slice don't begin with 0
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(" ", pa.large_string()))


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word-level vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def add_tokens(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``token_ids``, and with ``decoded``
    also the text that they decode to as ``decoded_text``. Columns of these names are replaced."""
    docs = docs.drop("token_ids", "decoded_text")
    at = docs.columns.index("text")
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *[T.StructField("decoded_text", T.StringType())] * decoded]
    schema = T.StructType([*docs.schema.fields, *added])
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shipped.value)
        for batch in batches:
            ids = codec.encode(batch.column(at))
            more = [ids.cast(pa.list_(pa.int32())), *[codec.decode(ids).cast(pa.string()) for _ in range(decoded)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    return docs.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shipped = spark.sparkContext.broadcast(read_vocabulary())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shipped.value)
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            ids = codec.encode(batch.column(1))
            offsets, flat = ids.offsets.to_numpy(), ids.flatten().to_numpy().astype("<u4", copy=False)
            own = [sha(flat[i:j].tobytes()) for i, j in zip(offsets[:-1], offsets[1:])]
            texts = [sha(x.as_buffer()) for i in range(0, len(ids), 100) for x in codec.decode(ids.slice(i, 100))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(own), pa.array(texts)], names=names)

    return docs.mapInArrow(digest, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string").fields]))

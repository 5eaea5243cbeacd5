"""Byte-level byte-pair encoding by tree reduction, and decoding.

A text is split into pieces by a pattern, and each piece is encoded by itself.
A piece's halves are encoded on their own, recursively, and then joined. Only
tokens around the seam can change: a window of them is encoded anew and grows
until its outer tokens come out as they were. The tokens beyond are then
final, because a sequence of tokens is the encoding of its bytes exactly if every
two neighbours are the encoding of theirs, and all neighbours of the joined
sequence stand together either in a half or in the window.

Merges follow a file of ranks: of all neighbours whose joined bytes have a rank,
those with the lowest merge first, the leftmost of equals. A piece that is
a token as a whole is that token. There are no special tokens. Null texts are
empty and have no tokens. Any text decodes to its own bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corpusmill.llm.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of up to so many bytes are merged without being halved.
LEAF = 32
#: Tokens of one leaf of the decoding tree.
DECODED_LEAF = 1024
#: Distinct pieces whose tokens a task remembers; beyond it, it starts anew.
MAX_PIECES = 500_000
#: A character that no Unicode version has assigned.
UNASSIGNED = "\u0378"


@cache
def newer_characters() -> str:
    """A pattern for the letters and numbers that the pattern engine knows from a
    newer Unicode version than the public encoder does, which takes them for
    symbols. Empty if there are none."""
    letters = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    known = set(letters.decode(letters.encode_ordinary(every)))
    newer = [ord(c) for run in regex.findall(r"[\p{L}\p{N}]+", every) for c in run if c not in known]
    runs = [[c for _, c in run] for _, run in groupby(enumerate(newer), lambda x: x[1] - x[0])]
    return "[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]" if runs else ""


def read_ranks(path: str | None = None) -> bytes:
    """The file of ranks at ``path``, by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class Codec(dict):
    """Encodes texts to token ids and decodes ids. ``ranks`` is the content of a
    file of ranks, ``newer`` the pattern of characters to take for symbols. The
    dictionary holds the pieces met so far with their ids, packed as 32-bit integers."""

    def __init__(self, ranks: bytes, newer: str = "") -> None:
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(SPLIT)
        self.newer = regex.compile(newer) if newer else None

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of ``data``, merged pair by pair."""
        size, rank_of = len(data), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(data[i: i + 2]) for i in range(size - 1)] + [None]
        queue = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if ranks[i] != rank:  # merged meanwhile
                continue
            gone = after[i]
            end = after[i] = after[gone]
            ranks[gone] = None
            if end < size:
                before[end] = i
            for start in (i, before[i]):
                if start >= 0:
                    middle = after[start]
                    new = ranks[start] = rank_of(data[start: after[middle]]) if middle < size else None
                    if new is not None:
                        heapq.heappush(queue, (new, start))
        out, i = [], 0
        while i < size:
            out.append(data[i: after[i]])
            i = after[i]
        return out

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of the bytes of two encoded neighbours."""
        i = j = 2
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join(left[-i:] + right[:j]))
            left_final, right_final = i == len(left) or window[0] == left[-i], j == len(right) or window[-1] == right[j - 1]
            if left_final and right_final:
                return left[:-i] + window + right[j:]
            i, j = i if left_final else 2 * i, j if right_final else 2 * j

    def tree(self, data: bytes, known: dict[bytes, list[bytes]]) -> list[bytes]:
        """The tokens of ``data``. Equal parts, as runs of one character have, are encoded once."""
        if len(data) <= LEAF:
            return self.merge(data)
        if data not in known:
            half = 1 << (len(data) - 1).bit_length() - 1
            known[data] = self.join(self.tree(data[:half], known), self.tree(data[half:], known))
        return known[data]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = [data] if data in self.ranks else self.tree(data, {})
        ids = np.array([self.ranks[t] for t in tokens], "<u4").tobytes()
        if len(data) <= 8 * LEAF:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        if self.newer and not text.isascii() and self.newer.search(text):
            return [text[m.start(): m.end()] for m in self.pieces.finditer(self.newer.sub(UNASSIGNED, text))]
        return self.pieces.findall(text)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens: neighbours are joined, level by level."""
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        level = [b"".join(tokens[i: i + DECODED_LEAF]) for i in range(0, len(tokens), DECODED_LEAF)] or [b""]
        while len(level) > 1:
            level = [b"".join(level[i: i + 2]) for i in range(0, len(level), 2)]
        return level[0]


def add_byte_tokens(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``token_ids``, and with ``decoded``
    also the text that they decode to as ``decoded_text``. Columns of these names are replaced."""
    docs = docs.drop("token_ids", "decoded_text")
    at = docs.columns.index("text")
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *[T.StructField("decoded_text", T.StringType())] * decoded]
    schema = T.StructType([*docs.schema.fields, *added])
    shipped = docs.sparkSession.sparkContext.broadcast((ranks, newer_characters()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shipped.value)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch.column(at)]
            more = [pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())), *[pa.array([codec.decode(i).decode() for i in ids], pa.string()) for _ in range(decoded)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    return docs.mapInArrow(encode, schema)


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of byte-level tokens of every document, and digests of its token ids and of the bytes decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shipped = spark.sparkContext.broadcast((read_ranks(), newer_characters()))
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shipped.value)
        for batch in batches:
            sizes, own, texts = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                sizes.append(len(ids))
                own.append(hashlib.sha256(ids.tobytes()).hexdigest())
                texts.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(own, pa.string()), pa.array(texts, pa.string())], names=names)

    return docs.mapInArrow(digest, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string").fields]))

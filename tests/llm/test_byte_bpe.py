"""Byte-level encoding against the public encoder and plain pairwise merging."""

import base64
import hashlib
import os
import random
import struct
import time

import pytest
import tiktoken

from corpusmill.llm import byte_bpe

from .conftest import prose


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks(), byte_bpe.newer_characters())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})


def random_texts(n, seed=0):
    rng = random.Random(seed)
    letters = ["ab", "etaoin srhl", " \n\t\r\x0b\x1c  ", "'sdtrevml", "0123456789٣½", "天地玄黄宇宙洪荒", "éßñ́ðµ", "\U0001f642\U0001f468‍❤️", "<|endoftext|>=-_#*", "абвгд", "՘\U000323b0\U00011de0͸"]
    for _ in range(n):
        pools = rng.sample(letters, rng.randint(1, 4))
        yield "".join(rng.choice(rng.choice(pools)) for _ in range(rng.choice([0, 1, 3, 20, 200, 700])))


def test_ids_equal_the_public_encoder(codec, library):
    for text in random_texts(6000):
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


def test_every_character(codec, library):
    text = "".join(a + chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 for a in ("a", " ")[: 1 + (c < 0x3000)])
    assert codec.encode(text).tolist() == library.encode_ordinary(text)


def merged_plainly(data, ranks):
    parts = [data[i: i + 1] for i in range(len(data))]
    while pairs := [(ranks[parts[i] + parts[i + 1]], i) for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in ranks]:
        i = min(pairs)[1]
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_tree_equals_plain_merging_whatever_the_ranks(monkeypatch):
    """Also where a token is ranked below its own parts."""
    monkeypatch.setattr(byte_bpe, "LEAF", 2)
    rng = random.Random(3)
    for _ in range(1500):
        tokens = list({*[bytes([c]) for c in b"abc"], *[bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(rng.randint(1, 40))]})
        rng.shuffle(tokens)
        made = byte_bpe.Codec(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
        data = bytes(rng.choices(b"abc", k=rng.randint(1, 60)))
        assert made.tree(data, {}) == merged_plainly(data, made.ranks)


@pytest.mark.parametrize("unit", ["a", "哈", "ab1", "xyz", "天地玄黄宇宙洪荒日月盈"])
def test_very_long_pieces(codec, library, unit):
    text = unit * (200_000 // len(unit))
    started = time.monotonic()
    ids = codec.encode(text)
    assert time.monotonic() - started < 30
    assert codec.decode(ids) == text.encode()
    short = unit * 3000
    assert codec.encode(short).tolist() == library.encode_ordinary(short)


def test_tokens_of_documents(spark, make_docs, odd_texts, library):
    docs = make_docs(odd_texts).selectExpr("*", "'clash' as token_ids")
    found = byte_bpe.add_byte_tokens(docs, byte_bpe.read_ranks(), decoded=True)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded_text"]
    for row in found.collect():
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded_text"] == (row["text"] or "")
    assert byte_bpe.add_byte_tokens(make_docs([]), byte_bpe.read_ranks()).count() == 0


def test_digests(spark, make_docs, scratch, library):
    texts = [None, "", "naïve café\n\n  12 \U0001f642", prose(3, 500)]
    make_docs(texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = byte_bpe.byte_token_digests(spark, scratch)
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()

"""Token alignment against a plain version that compares all offsets."""

import collections
import functools
import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpusmill.llm import alignment

from .conftest import prose

TEXTS = [None, "", " ", "one", "naïve café 天地玄黄 \U0001f642\U0001f468‍❤️", "a▁b", "x\x00y\n\n\tz  ", "<|endoftext|><s></s>", "=" * 700 + "-" * 33,
         prose(1, 300), prose(1, 300), prose(2, 5000), "ABCDEFGH" * 40, "哈" * 500, "ﬁ ½ Å é"]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


@functools.cache
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))


def plain_groups(text):
    """The groups of token ids, from sets of byte offsets."""
    byte_level, pieces = libraries()
    if not text:
        return []
    a, b = byte_level.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    data = b"".join(bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names))
    if data != (" " + text).encode():
        return []
    ends_a, at = [], 0
    for token in a.tokens:  # one letter stands for each byte
        at += len(token)
        ends_a.append(at)
    ends_b, at = [], 0
    for i, name in zip(b, names):
        at += 1 if pieces.is_byte(i) else len(name.replace("▁", " ").encode())
        ends_b.append(at)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append((a.ids[i: ends_a.index(end, i) + 1], b[j: ends_b.index(end, j) + 1]))
        i, j = i + len(groups[-1][0]), j + len(groups[-1][1])
    return groups


def test_ends_meet_as_sets_do():
    rng = random.Random(0)
    for _ in range(3000):
        last = rng.randint(1, 60)
        density = rng.choice([0.1, 0.5, 0.95])
        a, b = (sorted({last, *[x for x in range(1, last) if rng.random() < density]}) for _ in range(2))
        expected, i, j = [], 0, 0
        for end in sorted(set(a) & set(b)):
            span = [i, a.index(end) + 1, j, b.index(end) + 1]
            expected += span if span[1] - i > 1 or span[3] - j > 1 else []
            i, j = span[1], span[3]
        assert alignment.uneven_groups(a, b) == expected
    assert alignment.uneven_groups([], []) == []


def test_words_are_encoded_as_in_their_text(vocabularies):
    """Words apart from their text, with white space and odd characters in all places."""
    aligner = alignment.Aligner(*vocabularies)
    byte_level, pieces = libraries()
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "Zz", " ", "  ", "\n", "\t", "\x1c", "\xa0", "\u3000", "'s", "!", "7", "é", "天", "▁", "<s>", "\U0001f642", "\U000323b0"], k=rng.randint(1, 14))) for _ in range(5000)]
    for text, (n_a, n_b, n_groups) in zip(texts, aligner.align(texts).sizes.tolist()):
        whole = plain_groups(text)
        assert n_groups == len(whole) and (not whole or (n_a, n_b) == (len(byte_level.encode(" " + text, add_special_tokens=False)), len(pieces.encode(text))))


@pytest.mark.parametrize("block, wide", [(6_000_000, 64), (2000, 1)])
def test_documents_equal_plain_version(spark, make_docs, vocabularies, monkeypatch, block, wide):
    monkeypatch.setattr(alignment, "BLOCK", block)
    monkeypatch.setattr(alignment, "WIDE", wide)
    groups = [plain_groups(t) for t in TEXTS]
    links = [collections.Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    counts = collections.Counter(pair for own in links for pair in own)
    most = collections.defaultdict(int)
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    docs = make_docs(TEXTS).selectExpr("*", "'clash' as block", "0 as pairs")
    found = {r["doc_id"]: r.asDict() for r in alignment.align_documents(docs, vocabularies).collect()}
    assert len(found) == len(TEXTS)
    for i, (own, own_links) in enumerate(zip(groups, links)):
        listing = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert found[i] == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in own), "n_b": sum(len(b) for _, b in own), "n_groups": len(own), "n_links": own_links.total(),
            "groups_sha256": hashlib.sha256(listing.encode()).hexdigest() if own else "",
            "n_best": sum(n for p, n in own_links.items() if counts[p] == most[p[0]]), "count_sum": sum(n * counts[p] for p, n in own_links.items())}, TEXTS[i]
    mapped = {(r["byte_id"], r["piece_id"]): (r["count"], r["best"]) for r in alignment.id_map(docs, vocabularies).collect()}
    assert mapped == {p: (n, n == most[p[0]]) for p, n in counts.items()}


def test_token_groups_of_documents(spark, make_docs, vocabularies):
    found = alignment.add_token_groups(make_docs(TEXTS).selectExpr("*", "1 as token_groups"), vocabularies)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_groups"]
    for row in found.collect():
        assert [(g["byte_ids"], g["piece_ids"]) for g in row["token_groups"]] == plain_groups(row["text"])


def test_no_documents(spark, make_docs, vocabularies):
    assert alignment.align_documents(make_docs([]), vocabularies).count() == 0
    assert alignment.align_documents(make_docs([None, ""]), vocabularies).count() == 2
    assert alignment.id_map(make_docs([None]), vocabularies).count() == 0


def test_digests_of_a_folder(spark, make_docs, scratch):
    make_docs(TEXTS).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = alignment.alignment_digests(spark, scratch)
    assert dict(found.dtypes) == {"doc_id": "bigint", "groups_sha256": "string", **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], "bigint")}
    assert found.count() == len(TEXTS)

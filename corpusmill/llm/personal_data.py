"""Personal data in texts by weak supervision.

Strict patterns find mail and network addresses, card and phone numbers. These
finds stand. Looser patterns propose further spans, such as phone numbers without
a country code or disguised mail addresses. Labelers vote on each proposal: by
its shape, by gazetteers of domains and card issuers, and by words nearby.
Expectation-maximisation over the counts of vote patterns estimates the
labelers' reliabilities; a linear span classifier is trained on the posteriors
and decides which proposals are added.

Places are in characters (code points), ends exclusive. Null texts are empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table
from corpusmill.session import stored

KINDS = ("email", "ip", "card", "phone")

_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![\w+.,@/=-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w@/=-])")
_DISGUISED = re.compile(r"(?<![\w.-])[A-Za-z0-9._-]{1,64} ?(?:\[at\]|\(at\)|\{at\}| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)|\{dot\}| dot ) ?[A-Za-z]{2,24}){1,3}(?!\w)", re.I)
#: Top-level domains of most mail addresses.
DOMAINS = frozenset("com org net edu gov info io co biz de fr es it nl uk us eu ch at pl ru cn jp in br".split())
#: Leading digits of the large card issuers.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
#: Words that come before personal data of a kind, and before other numbers.
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|whatsapp)\b"),
}
OTHER_CUES = re.compile(r"(?i)(?:\b(?:isbn|issn|order|item|version|page|figure|table|vol|no|id|sku|total)\b\.?|[$€£#])[ :#.]*$")
NEAR = 40
#: Votes: -1 speaks against, 0 abstains, 1 speaks for. The last feature is the kind.
LABELERS = ("shape", "gazetteer", "cue", "other_cue", "variety")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the mail pattern, found from each @ backwards, so that long runs of letters cost no retries."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _MAIL.match(text, start)):
            end = match.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what the strict patterns find, by kind and start."""
    found = [(0, a, b) for a, b in _mails(text)]
    found += [(1, *m.span()) for m in _ADDRESS.finditer(text) if all(len(own := x.lstrip("0")) < 4 and int(own or 0) < 256 for x in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = re.sub("[ -]", "", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def proposals(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, votes)`` of looser finds that don't touch known ones."""
    taken = sorted((a, b) for _, a, b in known)
    starts = [a for a, _ in taken]
    out = []
    loose = [(m, None) for m in _NUMBER.finditer(text)]
    if "at" in text:
        loose += [(m, 0) for m in _DISGUISED.finditer(text) if " at " not in m[0] or " dot " in m[0]]
    for match, kind in loose:
        start, end = match.span()
        i = int(np.searchsorted(starts, end))
        if i and taken[i - 1][1] > start:
            continue
        digits = re.sub(r"\D", "", match[0])
        if kind is None:
            kind = 2 if len(digits) >= 13 else 3
        before, after = text[max(0, start - NEAR): start], text[end: end + NEAR]
        if kind == 0:
            shape = 1 if re.search(r"[\[({]", match[0]) else 0
            gazetteer = 1 if re.split(r"[^A-Za-z]+", match[0])[-1].lower() in DOMAINS else -1
            variety = 0
        elif kind == 2:
            shape = 1 if luhn(digits) else -1
            gazetteer = 1 if digits.startswith(ISSUERS) else -1
            variety = 1 if len(set(digits)) > 3 else -1
        else:
            shape = 1 if re.fullmatch(r"\(?\d{2,4}\)?[ .-]{1,2}\d{3,4}[ .-]\d{3,4}", match[0]) else -1 if re.fullmatch(r"\d+|\d{4}-\d\d-\d\d.*|\d\d?[.-]\d\d?[.-]\d{4}", match[0]) else 0
            gazetteer = 1 if match[0].startswith(("0", "(")) else 0
            variety = 1 if len(set(digits)) > 3 else -1
        cue = 1 if CUES[KINDS[kind]].search(before) or CUES[KINDS[kind]].search(after[:15]) else 0
        other = -1 if OTHER_CUES.search(before) else 0
        out.append((kind, start, end, ",".join(map(str, (shape, gazetteer, cue, other, variety)))))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ``votes`` with ``counts``: the posterior that a proposal is
    personal data, and each labeler's estimated reliability when it votes."""
    accuracy, share = np.full(votes.shape[1], 0.8), 0.3
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy))
        posterior = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + votes @ weight)))
        right = np.where(votes > 0, posterior[:, None], 1 - posterior[:, None]) * (votes != 0) * counts[:, None]
        cast = ((votes != 0) * counts[:, None]).sum(0)
        accuracy = np.clip((right.sum(0) + 16) / (cast + 20), 0.55, 0.97)
        share = float(np.clip((posterior @ counts + 3) / (counts.sum() + 10), 0.02, 0.5))
    return posterior, accuracy


def span_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights, the last one the bias, of a logistic regression on posterior labels."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (counts * (labels - p)) - 0.1 * w)
        w += np.clip(step, -2, 2)
    return w


def accepted_patterns(patterns: list[tuple[int, str, int]]) -> list[str]:
    """Of ``(kind, votes, count)``, the ``kind:votes`` that the trained classifier takes for personal data."""
    if not patterns:
        return []
    votes = np.array([[int(v) for v in p[1].split(",")] for p in patterns], float)
    counts = np.array([p[2] for p in patterns], float)
    posterior, _ = reliabilities(votes, counts)
    features = np.hstack([votes, np.eye(len(KINDS))[[p[0] for p in patterns]]])
    weights = span_classifier(features, posterior, counts)
    return [f"{kind}:{v}" for (kind, v, _), score in zip(patterns, features @ weights[:-1] + weights[-1]) if score > 0]


SPAN = "struct<kind:int,start:int,end:int>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)`` for each row of ``docs (doc_id, text)``: arrays of
    ``(kind, start, end)`` in order, of the strict finds and of all."""
    struct = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    voted = pa.struct([*struct, ("votes", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, loose = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = strict_spans(text)
                known.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                loose.append([dict(zip(("kind", "start", "end", "votes"), s)) for s in proposals(text, spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(struct)), pa.array(loose, pa.list_(voted))], names=["doc_id", "known", "loose"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, known array<{SPAN}>, loose array<struct<kind:int,start:int,end:int,votes:string>>")
    found = stored(found, "personal-data")
    # labelers have three votes at most, so there are few patterns, however many proposals
    counted = found.select(F.explode("loose").alias("s")).groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").collect()
    accepted = accepted_patterns([tuple(r) for r in counted])
    taken = F.filter("loose", lambda s: F.concat_ws(":", s["kind"].cast("string"), s["votes"]).isin(accepted)) if accepted else F.expr("slice(loose, 1, 0)")
    added = F.transform(taken, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "known", F.sort_array(F.concat("known", added)).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, where it is, and
    a digest of the places that the strict patterns give."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda i: F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))

"""Toxicity scores by weak supervision.

Many voters look at a text: one for each word of an insult lexicon, one for each
word stem that is far commoner in training documents marked as toxic (in any
language, whatever ending it takes), and patterns.
A voter says "toxic" or abstains. A generative label model, fitted by
expectation-maximisation, estimates how often each voter speaks on toxic and on
clean documents; the mark that came with a document is one more voter, which
may err. Voters that speak together more often than the model expects are
correlated and share their weight. A linear classifier is then trained on the
posterior labels, and it alone scores documents.

The model is fitted on at most ``MAX_LABELLED`` marked documents, drawn by a
hash of their text. Null and empty texts get the score of a text without signs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.llm.tables import read_table, set_aside, text_or_empty
from corpusmill.llm.words import WordHasher
from corpusmill.session import stored

#: Insults in plain use.
INSULTS = """asshole bastard bitch clown cretin disgusting dumbass fuck fucking idiot idiotic imbecile loser moron
pathetic prick retard scum shit slut stupid sucker trash vermin whore worthless""".split()
#: Words that are often, but not always, meant as abuse.
HARSH = "crap creep damn dumb filth freak hate jerk kill lunatic pervert pig rat shut ugly".split()
#: Shapes of abuse, as regular expressions over the text as written.
PATTERNS = {
    "address": r"(?i)\byou(?:'re| are)? (?:all )?(?:an? )?(?:such )?(?:an? )?(?:idiot|moron|loser|clown|pig|rat|freak)",
    "command": r"(?i)\b(?:shut up|go to hell|get lost|drop dead)\b",
    "masked": r"(?i)\b(?:f[*#@]+k|s[*#@]+t|b[*#@]+ch|a[*#@]+hole)\b",
}
MAX_LABELLED = 10_000
STEM_LENGTHS = range(4, 9)
#: What an insult, a harsh word, a learned stem and a pattern weigh before data speak.
PRIOR_WEIGHTS = (4.0, 1.0, 2.0, 3.0)
THRESHOLD = 0.3


@dataclass
class Signs:
    """What voters look for: whole words and word stems. Keeps, by the length in
    bytes (0: whole words), sorted hashes and their column among the signs."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    size: int

    @staticmethod
    def of(words: list[str], stems: list[str]) -> Signs:
        groups: dict[int, list[tuple[int, int]]] = {}
        for column, (text, length) in enumerate([*((w, 0) for w in words), *((s, len(s.encode())) for s in stems)]):
            block = next(iter(WordHasher().blocks(pa.array([text]))))
            groups.setdefault(length, []).append((int(block.hashes[0]), column))
        return Signs({n: (np.array([h for h, _ in sorted(x)], np.uint64), np.array([c for _, c in sorted(x)])) for n, x in groups.items()},
                     len(words) + len(stems))

    def find(self, texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and columns of the signs that each text has, each once. Case doesn't matter in any alphabet."""
        for block in hasher.blocks(pc.utf8_lower(texts)):
            rows, pairs = block.rows(), [np.zeros(0, np.int64)]
            for length, (known, columns) in self.by_length.items():
                word, hashes = block.beginnings(length) if length else (np.arange(len(rows)), block.hashes)
                near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                at = np.flatnonzero(known[near] == hashes)
                pairs.append((rows[word[at]] + block.first) * self.size + columns[near[at]])
            both = np.unique(np.concatenate(pairs))
            yield both // self.size, both % self.size


@dataclass
class Scorer:
    """A linear classifier over the signs of a text, followed by its patterns."""

    signs: Signs
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array, hasher: WordHasher) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        total = np.full(len(texts), self.bias)
        for row, sign in self.signs.find(texts, hasher):
            np.add.at(total, row, self.weights[sign])
        for weight, pattern in zip(self.weights[self.signs.size:], PATTERNS.values()):
            if weight:
                total += weight * pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        return 1 / (1 + np.exp(-total))


def telling_stems(marked: DataFrame) -> list[str]:
    """Beginnings of words that toxic documents of ``marked (text, toxic)`` have at
    least 20 times as often as clean ones. Of stems that contain each other, the
    best stays. Texts with equal words count once. A stem is in at least 2% of
    the toxic documents, which bounds the number of stems for tables of any size."""
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    sets = stored(marked.select("toxic", words.alias("words")).distinct(), "words")
    n = {r["toxic"]: r["count"] for r in sets.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return []
    cut = F.transform("words", lambda w: F.transform(F.array(*map(F.lit, STEM_LENGTHS)), lambda k: F.when(F.length(w) >= k, F.substring(w, F.lit(1), k))))
    counts = (sets.select("toxic", F.explode(F.array_distinct(F.flatten(cut))).alias("stem")).where("stem is not null")
              .groupBy("stem").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")))
    share = (F.col("in_toxic") / toxic) / ((F.col("in_clean") + 1) / clean)
    least = max(5, toxic // 50)  # rarer stems are chance finds
    found = (counts.where((F.col("in_toxic") >= least) & (share >= 20))
             .orderBy(F.desc(F.col("in_toxic") - 10 * F.col("in_clean")), F.length("stem"), "stem"))
    kept: list[str] = []
    for row in found.collect():
        if not any(row["stem"].startswith(k) or k.startswith(row["stem"]) for k in kept):
            kept.append(row["stem"])
    return kept


def label_model(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The posterior probability of the label 1 for each row of ``votes`` (0: the
    voter abstains, 1: it votes), and the weight of each voter. Column 0 is a
    given mark that may err, for which 0 is a vote too."""
    votes = votes.astype(float)
    posterior = np.clip(votes[:, 0] * 0.6 + (votes[:, 1:].sum(1) > 0) * 0.35 + 0.02, 0, 1)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1e-9, (1 - posterior).sum() + 1e-9
        spoke = (posterior @ votes + 0.05) / (toxic + 1)
        false = ((1 - posterior) @ votes + 0.02) / (clean + 1)
        spoke = np.maximum(spoke, false)  # a voter may be useless but not reversed
        rest = votes - np.outer(posterior, spoke) - np.outer(1 - posterior, false)
        scale = np.sqrt((rest**2).mean(0)) + 1e-6
        alike = np.clip((rest.T @ rest) / len(votes) / np.outer(scale, scale), 0, 1)
        alike[alike < 0.3] = 0  # weak correlations are noise
        np.fill_diagonal(alike, 1)
        share = 1 / alike.sum(1)
        for_vote = np.log(spoke / false) * share
        silent = np.log((1 - spoke) / (1 - false)) * share
        odds = np.log(toxic / clean) + votes @ for_vote + (1 - votes) @ silent
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, share


def linear_classifier(signs: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float = 0.2,
                      rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on labels between 0 and 1, by
    Newton's method. Signs that few rows have keep close to their ``prior`` weight."""
    x = np.hstack([signs.astype(float), np.ones((len(signs), 1))])
    ridge = np.append(np.full(signs.shape[1], penalty), 1e-3)
    rest = np.append(prior, -3.0)
    w = rest.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * (w - rest))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Scorer:
    """Fits a scorer on ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks
    with 0 or 1. Of more than ``max_labelled`` marks, a hash of the id draws about so many."""
    marks = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = marks.count()
    if n > max_labelled:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(max_labelled / n * (1 << 20)))
    marked = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(marks), "doc_id").select("text", "toxic")
    marked = stored(marked, "marked")
    stems = telling_stems(marked)
    known = Signs.of(INSULTS + HARSH, stems)
    prior = np.repeat(PRIOR_WEIGHTS, (len(INSULTS), len(HARSH), len(stems), len(PATTERNS)))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            signs = np.zeros((len(batch), known.size + len(PATTERNS)), np.uint8)
            for row, sign in known.find(batch.column(0), hasher):
                signs[row, sign] = 1
            for i, pattern in enumerate(PATTERNS.values()):
                signs[:, known.size + i] = pc.match_substring_regex(batch.column(0), pattern).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in signs], pa.binary()), batch.column(1)], names=["signs", "toxic"])

    # equal rows of signs count together, so what comes here is small
    seen = marked.mapInArrow(look, "signs binary, toxic int").groupBy("signs", "toxic").count().collect()
    if not seen:
        return Scorer(known, prior, -3.0)
    times = [r["count"] for r in seen]
    signs = np.repeat(np.array([np.frombuffer(r["signs"], np.uint8) for r in seen]), times, 0)
    marks = np.repeat([r["toxic"] for r in seen], times)
    posterior, _ = label_model(np.column_stack([marks, signs]))
    weights, bias = linear_classifier(signs, posterior, prior)
    return Scorer(known, weights, bias)


def add_toxicity(docs: DataFrame, scorer: Scorer, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of its ``text`` in ``column``, which is replaced if it is there."""
    docs = docs.drop(column)
    at, names = docs.columns.index("text"), [*docs.columns, column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            scores = scorer.scores(batch.column(at).cast(pa.string()), hasher)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def held_out(doc_id):
    """A quarter of all ids, by a checksum; labels of these never train a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(spark: SparkSession, data_dir: str) -> Scorer:
    """A scorer fitted on the labels of a folder, held-out ones left aside."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from 0 to 1, and whether it is over the threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = add_toxicity(docs, trained_on(spark, data_dir), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, scorer: Scorer, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    docs, restored = set_aside(docs, "text")
    return restored(add_toxicity(docs, scorer).where(F.col("toxicity") < threshold))

"""Words that the lexicon lacks, joined from single characters.

A lexicon segmenter leaves an unknown word as single characters. A hidden Markov
model of character positions joins them: every character begins a word, is inside
it, ends it or stands alone. How likely each character is in each position, and
which position follows which, is learned without labels from the runs of
single characters themselves, by expectation-maximisation (Baum-Welch).

Each round is one distributed pass over the distinct runs. Tasks send expected
counts for each character, so the model grows with the script, not with the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from corpusmill.session import stored

#: Positions: begins a word, inside, ends it, stands alone.
BEGINS, INSIDE, ENDS, ALONE = range(4)
#: Where learning starts: most characters are in words of two.
FIRST = np.array([0.9, 0, 0, 0.1])
STEPS = np.array([[0, 0.05, 0.95, 0], [0, 0.2, 0.8, 0], [0.9, 0, 0, 0.1], [0.9, 0, 0, 0.1]])
ROUNDS = 10
#: Added to each character's count in each position.
SMOOTHING = 0.01

_HAN = regex.compile(r"\p{Han}")


@dataclass
class Positions:
    """Probabilities of the first position, of each position after another, and
    of each character in each position. ``unseen`` is that of other characters."""

    first: np.ndarray
    steps: np.ndarray
    characters: dict[str, np.ndarray]
    unseen: np.ndarray

    def likelihoods(self, run: str) -> np.ndarray:
        return np.array([self.characters.get(c, self.unseen) for c in run])


def expected_counts(seen: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``seen`` (runs of one length, characters, positions) the probability of
    each position of each character, and of each pair of positions, summed over a run."""
    size = seen.shape[1]
    ahead, scale = np.zeros_like(seen), np.zeros(seen.shape[:2])
    for i in range(size):
        ahead[:, i] = (ahead[:, i - 1] @ steps if i else first) * seen[:, i]
        scale[:, i] = ahead[:, i].sum(1)
        ahead[:, i] /= scale[:, i, None]
    ends = np.array([0, 0, 1.0, 1.0])  # no word is open at the end
    back = ends / (ahead[:, -1] @ ends)[:, None]
    at, pairs = np.zeros_like(seen), np.zeros((len(seen), 4, 4))
    at[:, -1] = ahead[:, -1] * back
    for i in range(size - 2, -1, -1):
        following = seen[:, i + 1] * back / scale[:, i + 1, None]
        pairs += ahead[:, i, :, None] * steps * following[:, None, :]
        back = following @ steps.T
        at[:, i] = ahead[:, i] * back
    return at, pairs


def learn_positions(runs: DataFrame, rounds: int = ROUNDS) -> Positions:
    """The model of ``runs (run, n)``: distinct strings and how often each occurs."""
    spark = runs.sparkSession
    chars = runs.select(F.explode(F.split("run", "")).alias("char"), "n").where("char != ''").groupBy("char").agg(F.sum("n")).collect()
    total = sum(n for _, n in chars) or 1
    model = Positions(FIRST, STEPS, {c: np.full(4, n / total) for c, n in chars}, np.full(4, 1 / total))

    for _ in range(rounds if chars else 0):
        shipped = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shipped.value
            index = {c: i for i, c in enumerate(known.characters)}
            table = np.array(list(known.characters.values()))
            counts, steps, first = np.zeros((len(index), 4)), np.zeros((4, 4)), np.zeros(4)
            for batch in batches:
                by_size: dict[int, list[tuple[list[int], int]]] = {}
                for run, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    by_size.setdefault(len(run), []).append(([index[c] for c in run], n))
                for own in by_size.values():
                    places, times = np.array([p for p, _ in own]), np.array([n for _, n in own], float)
                    at, pairs = expected_counts(table[places], known.first, known.steps)
                    at *= times[:, None, None]
                    np.add.at(counts, places, at)
                    steps += np.einsum("r,rij->ij", times, pairs)
                    first += at[:, 0].sum(0)
            used = np.flatnonzero(counts.any(1))
            names = [list(known.characters)[i] for i in used] + [f"after {i}" for i in range(4)] + ["first"]
            rows = np.vstack([counts[used], steps, first])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, rows.T.copy())], names=["char", "b", "i", "e", "a"])

        sums = runs.select("run", "n").mapInArrow(count, "char string, b double, i double, e double, a double").groupBy("char").agg(*map(F.sum, "biea")).collect()
        found = {char: np.array(own) for char, *own in sums}
        steps, first = np.array([found.pop(f"after {i}") for i in range(4)]), found.pop("first")
        found = {c: found.get(c, np.zeros(4)) + SMOOTHING for c in model.characters}
        whole = sum(found.values())
        steps += STEPS * SMOOTHING  # a position without successors keeps those of the start
        model = Positions(first / first.sum(), steps / steps.sum(1, keepdims=True), {c: v / whole for c, v in found.items()}, SMOOTHING / whole)
        shipped.unpersist()
    return model


def cut_into_words(run: str, model: Positions) -> list[str]:
    """The words of the likeliest positions of the characters."""
    with np.errstate(divide="ignore"):
        seen, steps, best = np.log(model.likelihoods(run)), np.log(model.steps), np.log(model.first)
    best, before = best + seen[0], []
    for own in seen[1:]:
        ways = best[:, None] + steps
        before.append(ways.argmax(0))
        best = ways.max(0) + own
    place = ENDS if best[ENDS] > best[ALONE] else ALONE
    places = [place]
    for ways in reversed(before):
        place = ways[place]
        places.append(place)
    words, start = [], 0
    for i, place in enumerate(reversed(places)):
        if place in (ENDS, ALONE):
            words.append(run[start: i + 1])
            start = i + 1
    return words


def loose_runs(text: str, tokens: list[str]) -> Iterator[tuple[int, int]]:
    """Spans of two or more tokens that are single Han characters and follow each other directly in the text."""
    start = at = 0
    for i, token in enumerate([*tokens, ""]):
        touches = token != "" and text.startswith(token, at)
        loose = len(token) == 1 and _HAN.match(token) is not None
        if not (touches and loose and i > start):
            if i - start > 1:
                yield start, i
            start = i if loose else i + 1
        at = text.find(token, at) + len(token)


def join_unknown_words(segmented: DataFrame, text: str, tokens: str = "tokens", rounds: int = ROUNDS) -> DataFrame:
    """``segmented`` with single characters in ``tokens`` joined to words, and the
    joined ones as ``new_words``, which replaces a column of this name. ``tokens`` are
    those of ``text``, white space left out. Null tokens stay null."""
    segmented = stored(segmented.drop("new_words"), "segmented")

    @pandas_udf("array<string>")
    def runs_of(texts: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([[] if own is None else ["".join(own[i:j]) for i, j in loose_runs(body, list(own))] for body, own in zip(texts, lists)])

    runs = segmented.select(F.explode(runs_of(text, tokens)).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    shipped = segmented.sparkSession.sparkContext.broadcast(learn_positions(stored(runs, "loose-runs"), rounds))

    @pandas_udf("tokens array<string>, new_words array<string>")
    def join(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        cut = lru_cache(100_000)(lambda run: cut_into_words(run, shipped.value))
        rows = []
        for body, own in zip(texts, lists):
            if own is None:
                rows.append((None, None))
                continue
            own, done, out, new = list(own), 0, [], []
            for i, j in loose_runs(body, own):
                words = cut("".join(own[i:j]))
                out += own[done:i] + words
                new += [w for w in words if len(w) > 1]
                done = j
            rows.append((out + own[done:], new))
        return pd.DataFrame(rows, columns=["tokens", "new_words"])

    joined = segmented.withColumn("_joined", join(text, tokens))
    return joined.withColumns({tokens: F.col("_joined.tokens"), "new_words": F.col("_joined.new_words")}).drop("_joined")


# Python workers unpickle these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""For each text, the most similar ones of another collection from the days before it.

Words weigh ``f * ln(N / n)``, where ``N`` and ``n`` count the texts of the other
collection, all and those with the word; similarity is the cosine of the weights.

Both collections are cut by day, and busy days into parts of bounded size. Every part
meets those parts that its time window reaches, in a task of their own. Within a task
some texts at a time are held against all others: frequent words by a matrix product,
the rest through an index. Only the best partners of a text leave the task, so common
words and busy days cost time but never memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.session import stored

DAY = 86_400_000_000
#: Weighted words that one task takes from each side (16 bytes each).
PART_WORDS = 2_000_000
#: Cells of the largest matrix in a task (8 bytes each).
CELLS = 1_000_000
#: A word is frequent if it is in more than this share of the texts.
FREQUENT = 0.06


def _weighted(texts: DataFrame, keys: list[str], vocabulary: DataFrame, part_words: int) -> tuple[DataFrame, DataFrame]:
    """``texts`` with ``words`` and ``weights`` in place of tokens, and their ``day`` and ``part``
    of it; and the number of parts of each day. Texts without any weight are left out."""
    counts = texts.select(*keys, "at", F.explode("tokens").alias("token")).groupBy(*keys, "at", "token").agg(F.count(F.lit(1)).alias("f"))
    entries = counts.join(vocabulary, "token").groupBy(*keys, "at").agg(
        F.collect_list(F.struct("word", (F.col("f") * F.col("rarity")).alias("weight"))).alias("entries"))
    rows = stored(entries.select(*keys, "at", F.floor(F.col("at") / DAY).alias("day"), F.col("entries.word").alias("words"),
                                 F.col("entries.weight").alias("weights")), "weighted-texts")
    parts = rows.groupBy("day").agg(F.ceil(F.sum(F.size("words")) / part_words).alias("parts"))
    return rows.join(parts, "day").withColumn("part", F.pmod(F.xxhash64(*keys), F.col("parts"))).drop("parts"), parts


def best_partners(similarity: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of the ``k`` largest entries above 0 of each row, the
    first ones of equals. Sets them to 0."""
    for _ in range(min(k, similarity.shape[1])):
        columns = similarity.argmax(axis=1)
        values = similarity[np.arange(len(columns)), columns]
        rows = np.flatnonzero(values > 0)
        yield rows, columns[rows], values[rows]
        similarity[rows, columns[rows]] = 0


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row begins and ends, and the words and weights of all rows in one list each."""
    words, weights = (table[name].combine_chunks() for name in ("words", "weights"))
    bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    return bounds, words.flatten().to_numpy(), weights.flatten().to_numpy()


def _norms(bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.sqrt(np.add.reduceat(weights * weights, bounds[:-1]))


def products(own: tuple, met: tuple, cells: int = CELLS) -> Iterator[tuple[int, np.ndarray]]:
    """Dot products of the weights of each text of ``own`` with those of all texts of
    ``met``, both as :func:`_lists` gives them: some rows of ``own`` at a time, with the
    place of the first."""
    (own_bounds, own_words, own_weights), (bounds, words, weights) = own, met
    n, n_own = len(bounds) - 1, len(own_bounds) - 1
    order = np.argsort(words, kind="stable")
    holder, weights = np.repeat(np.arange(n), np.diff(bounds))[order], weights[order]
    known, first, held = np.unique(words[order], return_index=True, return_counts=True)
    frequent = np.flatnonzero(held > FREQUENT * n)
    frequent = frequent[np.argsort(-held[frequent], kind="stable")][:cells // n]
    column = np.full(len(known), -1)
    column[frequent] = np.arange(len(frequent))
    columns = np.repeat(column, held)
    table = np.zeros((len(frequent), n))
    table[columns[columns >= 0], holder[columns >= 0]] = weights[columns >= 0]

    place = np.minimum(np.searchsorted(known, own_words), len(known) - 1)
    shared = known[place] == own_words
    own_column, rare = np.where(shared, column[place], -1), shared & (column[place] < 0)
    row = np.repeat(np.arange(n_own), np.diff(own_bounds))
    step = max(1, cells // max(n, len(frequent)))
    for start in range(0, n_own, step):
        part = slice(own_bounds[start], own_bounds[min(start + step, n_own)])
        dense = own_column[part] >= 0
        mine = np.zeros((min(step, n_own - start), len(frequent)))
        mine[row[part][dense] - start, own_column[part][dense]] = own_weights[part][dense]
        dots = mine @ table
        for i in np.unique(row[part][rare[part]]):
            entries = np.arange(own_bounds[i], own_bounds[i + 1])
            entries = entries[rare[entries]]
            times = held[place[entries]]
            places = np.repeat(first[place[entries]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            dots[i - start] += np.bincount(holder[places], weights[places] * np.repeat(own_weights[entries], times), n)
        yield start, dots


def link_earlier(texts: DataFrame, others: DataFrame, hours: int, k: int, part_words: int = PART_WORDS) -> DataFrame:
    """The ``k`` most similar ``others`` of each text, from at most ``hours`` before it.

    ``texts`` and ``others`` have unique keys, which are all columns but ``at``
    (microseconds) and ``tokens``; no key column is in both. Returns the keys of both,
    ``rank`` from 1 and ``similarity``, rounded to 6 decimals and above 0; equally
    similar ones are ranked by their keys. Texts without tokens or partners have no row."""
    keys, other_keys = ([c for c in df.columns if c not in ("at", "tokens")] for df in (texts, others))
    others = stored(others, "link-targets")
    total = others.count()
    holding = others.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # stored once, so that the numbers of the words stay the same
    vocabulary = stored(holding.where(F.col("n") < total).select(
        "token", F.monotonically_increasing_id().alias("word"), F.log(F.lit(total) / F.col("n")).alias("rarity")), "word-weights")
    texts, text_parts = _weighted(texts, keys, vocabulary, part_words)
    others, other_parts = _weighted(others, other_keys, vocabulary, part_words)
    reach = F.sequence(F.lit(0), F.lit(-(-hours // 24)))
    meeting = ["text_day", "text_part", "other_day", "other_part"]

    def meet(rows: DataFrame, own: str, parts: DataFrame, met: str, sign: int) -> DataFrame:
        """Each row once for every part of the other side that its days reach."""
        rows = rows.withColumnsRenamed({"day": f"{own}_day", "part": f"{own}_part"})
        rows = rows.withColumn(f"{met}_day", F.explode(F.transform(reach, lambda d: F.col(f"{own}_day") + sign * d)))
        return (rows.join(parts.withColumnRenamed("day", f"{met}_day"), f"{met}_day")
                .withColumn(f"{met}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts"))

    left, right = meet(texts, "text", other_parts, "other", -1), meet(others, "other", text_parts, "text", 1)
    span = hours * 3_600_000_000
    fields = [*[left.schema[c] for c in keys], *[right.schema[c] for c in other_keys]]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", similarity double"

    def link(own: pa.Table, met: pa.Table) -> pa.Table:
        met = met.sort_by([(c, "ascending") for c in other_keys])
        rows, partners, similarities = [], [], []
        if own.num_rows and met.num_rows:
            own_lists, lists = _lists(own), _lists(met)
            own_norms, own_at = _norms(own_lists[0], own_lists[2]), own["at"].to_numpy()
            norms, at = _norms(lists[0], lists[2]), met["at"].to_numpy()
            for start, dots in products(own_lists, lists):
                part = slice(start, start + len(dots))
                cosines, then = np.round(dots / (norms * own_norms[part, None]), 6), own_at[part, None]
                cosines[(at > then) | (at < then - span)] = 0
                for row, partner, value in best_partners(cosines, k):
                    rows += (start + row).tolist()
                    partners += partner.tolist()
                    similarities += value.tolist()
        own, met = own.select(keys).take(pa.array(rows, pa.int64())), met.select(other_keys).take(pa.array(partners, pa.int64()))
        return pa.table([*own.columns, *met.columns, pa.array(similarities, pa.float64())], names=[*keys, *other_keys, "similarity"])

    found = left.groupBy(*meeting).cogroup(right.groupBy(*meeting)).applyInArrow(link, schema)
    order = Window.partitionBy(*keys).orderBy(F.desc("similarity"), *other_keys)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*keys, "rank", *other_keys, "similarity"))


# Python workers unpickle these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

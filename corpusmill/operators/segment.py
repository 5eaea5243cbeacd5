"""Word segmentation and tokenization of spaced and unspaced text.

Segmentation follows the unigram word-lattice model (Sproat, Shih, Gale and
Chang, 1996): text is split into runs by script; a run holding Han characters
is cut into lexicon words, single characters or whole Latin letter runs, and
the cut with the least total cost wins, where a word of frequency ``f`` costs
``round(-1000 * ln(f / F))`` and ``F`` is the sum of all frequencies. On equal
cost, the cut whose first differing piece is longer wins.

Division of labour:

* Spark splits text into runs with one JVM regex (``regexp_extract_all``). Only
  runs that hold Han characters are sent to Python; a text without any sends null.
* An Arrow UDF runs the lattice search for the Han runs of each row. Only a few
  rows at a time become Python objects, and their cuts go back to Spark at once, so
  a task holds no more than one batch of input, whatever the size of its partition.
  The lexicon is a small dictionary, checked against a size
  bound and shipped once per executor as a broadcast variable.
* Stopword removal is a JVM ``filter`` with a hashed ``IN`` set.

Everything is row-local: tokenizing a table adds no shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from corpusmill.functions.text import strip_unicode
from corpusmill.sources.dictionaries import collect_bounded

# Runs, tried in this order at each position: Han characters together with any
# ASCII letters touching them; a number with an optional decimal part; a run
# of other letters; any other single non-whitespace character.
RUN_PATTERN = (
    r"[A-Za-z]*\p{IsHan}[\p{IsHan}A-Za-z]*"
    r"|[0-9]+(?:\.[0-9]+)?"
    r"|[\p{L}\p{M}&&[^\p{IsHan}]]+"
    r"|[^\s\p{Z}\x{1C}-\x{1F}\x{85}]"
)

# Dictionary sizes that may be shipped to every executor.
MAX_LEXICON_WORDS = 2_000_000
MAX_STOPWORDS = 100_000
#: Rows whose runs are Python objects at the same time.
ROWS_AT_ONCE = 100


@dataclass(frozen=True)
class LexiconCosts:
    costs: dict[str, int]
    fallback: int
    max_len: int


def lexicon_cost_table(lexicon: DataFrame) -> tuple[DataFrame, int, int]:
    """(word, cost) rows from a ``word, freq`` table (a null frequency counts as 1),
    the fallback cost and the longest word length."""
    freqs = lexicon.select("word", F.coalesce(F.col("freq"), F.lit(1)).alias("f"))
    stats = freqs.agg(F.sum("f").alias("total"), F.max(F.length("word")).alias("longest")).first()
    total = int(stats["total"] or 0)
    if total <= 0:
        return freqs.select("word", F.lit(0).cast("bigint").alias("cost")).limit(0), 0, 1
    costs = freqs.where(F.col("f") > 0).select(
        "word", F.round(F.lit(-1000.0) * F.log(F.col("f") / F.lit(float(total)))).cast("bigint").alias("cost"))
    return costs, round(-1000 * math.log(1 / total)), int(stats["longest"] or 1)


def lexicon_costs(lexicon: DataFrame) -> LexiconCosts:
    """The same costs as a dictionary, for a lexicon of bounded size."""
    table, fallback, longest = lexicon_cost_table(lexicon)
    rows = collect_bounded(table, MAX_LEXICON_WORDS, "lexicon")
    return LexiconCosts({r["word"]: r["cost"] for r in rows}, fallback, longest)


def _is_ascii_letter(ch: str) -> bool:
    return ("a" <= ch <= "z") or ("A" <= ch <= "Z")


def cut_run(run: str, lex: LexiconCosts) -> list[str]:
    """Least-cost cut of one Han run with the given lexicon costs."""
    return _cut(run, lex.costs, lex.fallback, lex.max_len)


def _cut(run: str, costs: dict[str, int], fallback: int, max_len: int) -> list[str]:
    """Least-cost cut of one Han run (exact, linear in run length times the
    longest word).

    Pieces are lexicon words, single non-letter characters and maximal ASCII
    letter runs. A backward pass finds the best cost of every suffix, keeping
    the longest first piece on ties; walking forward then yields the cut whose
    first differing piece is longest among the cheapest.
    """
    n = len(run)
    # End of the maximal letter run that starts at i (only at run starts).
    letter_end = [0] * n
    i = n - 1
    while i >= 0:
        if _is_ascii_letter(run[i]):
            letter_end[i] = letter_end[i + 1] if i + 1 < n and _is_ascii_letter(run[i + 1]) else i + 1
        i -= 1
    inf = float("inf")
    best = [inf] * (n + 1)
    step = [0] * (n + 1)
    best[n] = 0
    for i in range(n - 1, -1, -1):
        options: dict[int, float] = {}
        for length in range(1, min(max_len, n - i) + 1):
            c = costs.get(run[i:i + length])
            if c is not None:
                options[length] = c
        if _is_ascii_letter(run[i]):
            if i == 0 or not _is_ascii_letter(run[i - 1]):
                length = letter_end[i] - i
                options[length] = min(options.get(length, inf), fallback)
        else:
            options[1] = min(options.get(1, inf), fallback)
        top, top_len = inf, 0
        for length, c in options.items():
            total = c + best[i + length]
            if total < top or (total == top and length > top_len):
                top, top_len = total, length
        best[i], step[i] = top, top_len
    pieces, i = [], 0
    while i < n:
        length = step[i] if step[i] > 0 else 1
        pieces.append(run[i:i + length])
        i += length
    return pieces


def cut_rows(rows: pa.Array, costs: dict[str, int], fallback: int, max_len: int) -> pa.Array:
    """The cuts of each row's runs, with null for null runs and rows."""
    kind = pa.list_(pa.list_(pa.string()))
    parts = [pa.array([None if runs is None else [None if r is None else _cut(r, costs, fallback, max_len) for r in runs]
                       for runs in rows.slice(start, ROWS_AT_ONCE).to_pylist()], kind)
             for start in range(0, len(rows), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def cut_batches(batches: Iterator[pa.Array], costs: dict[str, int], fallback: int, max_len: int) -> Iterator[pa.Array]:
    """The cuts of the rows of all batches, a few rows at a time: the cuts of a whole
    batch take several times the memory of its text."""
    for rows in batches:
        for start in range(0, len(rows), ROWS_AT_ONCE):
            yield cut_rows(rows.slice(start, ROWS_AT_ONCE), costs, fallback, max_len)


def han_runs(runs: Column) -> Column:
    """What the Python step gets of a text: its Han runs, with null in place of
    other runs, and null for a text without any."""
    is_han = lambda r: r.rlike(r"\p{IsHan}")
    return F.when(F.exists(runs, is_han), F.transform(runs, lambda r: F.when(is_han(r), r)))


class Tokenizer:
    """Segments and tokenizes text columns with one lexicon and one stoplist.

    Build it once per job: it reads both dictionaries, checks their size and
    broadcasts the lexicon.
    """

    def __init__(self, spark: SparkSession, lexicon: DataFrame, stopwords: DataFrame | None = None,
                 max_lexicon_words: int = MAX_LEXICON_WORDS, max_stopwords: int = MAX_STOPWORDS):
        self.lexicon_frame, self.stopword_frame = lexicon, stopwords
        # Dictionaries over their bound are never shipped: add_tokens then
        # joins them instead (see corpusmill.operators.lattice_join).
        self.by_join = (lexicon.limit(max_lexicon_words + 1).count() > max_lexicon_words
                        or (stopwords is not None
                            and stopwords.limit(max_stopwords + 1).count() > max_stopwords))
        if self.by_join:
            lexicon = lexicon.limit(0)
            stopwords = None if stopwords is None else stopwords.limit(0)
        lex = lexicon_costs(lexicon)
        # Plain data only, so executors need nothing of this package to load it.
        self._lex = spark.sparkContext.broadcast((lex.costs, lex.fallback, lex.max_len))
        words = [] if stopwords is None else [
            r["word"] for r in collect_bounded(stopwords.select("word"), MAX_STOPWORDS, "stoplist")]
        self.stopwords = sorted(words)
        lex_bc = self._lex

        @arrow_udf("array<array<string>>")
        def _cut_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return cut_batches(batches, *lex_bc.value)

        self._cut_runs = _cut_runs.asNondeterministic()

    def drop_stopwords(self, tokens: Column, strip: bool = True) -> Column:
        """Tokens stripped of whitespace, without empty ones and stopwords
        (exact, case-sensitive); order and repeats are kept."""
        if strip:
            tokens = F.transform(tokens, lambda t: strip_unicode(t))
        stop = self.stopwords
        if stop:
            return F.filter(tokens, lambda t: (t != "") & ~t.isin(*stop))
        return F.filter(tokens, lambda t: t != "")

    def add_tokens(self, df: DataFrame, text: str, out: str = "tokens", stopwords: bool = True) -> DataFrame:
        """Add column ``out`` with the tokens of column ``text``: white space is
        dropped, Han runs are cut by the lexicon, other runs are whole. With
        ``stopwords`` null text gives no tokens and stopwords are left out; without,
        it gives null, and the tokens concatenate to the text without white space.
        Row-local with shipped dictionaries; by joins when a dictionary is over its
        size bound."""
        if self.by_join:
            from corpusmill.operators.lattice_join import add_tokens_by_join

            stripped = df.withColumn("_tok_text", strip_unicode(F.col(text))) if stopwords else \
                df.withColumn("_tok_text", F.col(text))
            added = add_tokens_by_join(stripped, "_tok_text", out, self.lexicon_frame,
                                       self.stopword_frame if stopwords else None)
            return added.drop("_tok_text")
        # Runs and cuts have columns of their own: each is used twice, and Python runs once for each row.
        body = strip_unicode(F.coalesce(F.col(text), F.lit(""))) if stopwords else F.col(text)
        split = df.withColumn("_runs", F.regexp_extract_all(body, F.lit(RUN_PATTERN), 0))
        cut = split.withColumn("_cuts", self._cut_runs(han_runs(F.col("_runs"))))
        merged = F.flatten(F.zip_with("_runs", "_cuts", lambda run, cut: F.coalesce(cut, F.array(run))))
        tokens = F.when(F.col("_cuts").isNull(), F.col("_runs")).otherwise(merged)
        if stopwords:  # segmented tokens hold no white space, so they need no second strip
            tokens = self.drop_stopwords(tokens, strip=False)
        return cut.withColumn(out, tokens).drop("_runs", "_cuts")


def remove_stopwords_frame(df: DataFrame, tokens: str, out: str, stopwords: DataFrame,
                           max_stopwords: int = MAX_STOPWORDS) -> DataFrame:
    """Add ``out``: ``tokens`` without stopwords and blank tokens.

    A stoplist within ``max_stopwords`` is inlined as a hashed ``IN`` set (no
    shuffle); a larger one is applied with an anti join on token rows, which
    are regrouped in order per distinct token list (keyed by its digest)."""
    words = stopwords.select("word")
    if words.limit(max_stopwords + 1).count() <= max_stopwords:
        stop = [r["word"] for r in collect_bounded(words, max_stopwords, "stoplist")]
        return df.withColumn(out, remove_stopwords(F.col(tokens), stop))
    digest = F.unhex(F.sha2(F.to_json(F.col(tokens)), 256))
    lists = df.select(digest.alias("_key"), F.col(tokens).alias("_list")).where(F.col("_list").isNotNull()) \
        .dropDuplicates(["_key"])
    kept = (lists.select("_key", F.posexplode("_list").alias("_pos", "_token"))
            .withColumn("_token", strip_unicode(F.col("_token")))
            .where(F.col("_token") != "")
            .join(words.distinct().withColumnRenamed("word", "_token"), "_token", "left_anti"))
    rebuilt = (kept.groupBy("_key")
               .agg(F.array_sort(F.collect_list(F.struct("_pos", "_token"))).alias("_kept"))
               .select("_key", F.transform("_kept", lambda t: t["_token"]).alias("_cleaned")))
    joined = df.withColumn("_key", digest).join(rebuilt, "_key", "left")
    empty = F.array().cast("array<string>")
    value = F.when(F.col(tokens).isNotNull(), F.coalesce(F.col("_cleaned"), empty))
    return joined.withColumn(out, value).drop("_key", "_cleaned")


def remove_stopwords(tokens: Column, stopwords: list[str]) -> Column:
    """Drop stopwords and blank tokens from an existing token list."""
    stripped = F.transform(tokens, lambda t: strip_unicode(t))
    if stopwords:
        return F.filter(stripped, lambda t: (t != "") & ~t.isin(*stopwords))
    return F.filter(stripped, lambda t: t != "")


def render_tokens(tokens: Column, sep: str = "/") -> Column:
    """Tokens joined by ``sep`` without escaping; an empty list gives ''."""
    return F.array_join(tokens, sep)


# Python workers unpickle the segmentation UDF; shipping this module's
# functions by value means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

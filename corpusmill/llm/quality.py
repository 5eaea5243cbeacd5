"""Text quality by weak supervision.

Rules look at shares of symbols, repeated phrases, repeated lines, distinct words
and letters, and at the length of words. Each votes good or bad, or abstains. No
rule decides alone: expectation-maximisation over the counts of vote patterns
estimates how often good and bad documents get each vote, and a document is kept
if its posterior probability of being good is at least a half.

Words are what stands between ASCII white space. Everything is a column
expression. Null texts are empty; empty texts have no words and are not kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table, text_or_empty
from corpusmill.session import stored

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
PHRASE_WORDS = 3
VOTES = ("bad", "abstain", "good")
#: What a vote is taken to mean before data speak: its share among bad and among good documents.
PRIOR = {"bad": (0.4, 0.005), "abstain": (0.1, 0.145), "good": (0.5, 0.85)}
#: Weight of the prior, as a share of all documents.
PRIOR_WEIGHT = 0.02


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, instead of its ``text``. To be
    stored before use, as filters on counts would repeat the work.
    ``n_repeat_words`` are the words in phrases of three that the text has twice or more."""
    docs = docs.withColumn("_text", text_or_empty())
    docs = docs.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    phrase = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(PHRASE_WORDS)])
    docs = docs.withColumn("_phrases", F.when(F.size("_hashes") >= PHRASE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - PHRASE_WORDS), phrase)).otherwise(F.expr("array(0L)")))
    docs = docs.withColumn("_repeats", F.size(F.array_distinct("_phrases")) < F.size("_phrases"))
    # only texts with some repeated phrase need its places
    docs = docs.withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(F.transform("_phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: F.coalesce(F.get("_sorted", j)["h"] == x["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    start = F.struct(F.lit(-PHRASE_WORDS).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(PHRASE_WORDS), i - s["last"])).alias("n")), lambda s: s["n"])
    length_of = lambda unwanted: F.length(F.regexp_replace("_text", unwanted, ""))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": length_of(SPACE),
        "n_symbols": length_of(r"[^#*$%&|<>]+"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_marked_lines": F.size(F.filter("_lines", lambda line: line.rlike(r"[#*$%&|<>]"))),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
        "n_letters": length_of(r"[^\p{L}\p{M}]+"),
    }
    return docs.withColumns({k: v.cast("long") for k, v in measures.items()}).drop("text", "_text", "_words", "_hashes", "_lines", "_phrases", "_repeats", "_sorted")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Each rule's vote: 0 bad, 1 abstains, 2 good."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    vote = lambda bad, good: F.when(bad, 0).when(good, 2).otherwise(1)
    symbols, repeats = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    lines, distinct = share("n_dup_lines", "n_lines"), share("n_distinct_words", "n_words")
    marked = share("n_marked_lines", "n_lines")
    letters, length = share("n_letters", "word_chars"), share("word_chars", "n_words")
    return {
        "symbols": vote(symbols > 0.2, symbols < 0.05),
        "marked_lines": vote(marked > 0.6, marked < 0.2),
        "repeats": vote(repeats > 0.3, repeats < 0.15),
        "lines": vote(lines > 0.5, (lines < 0.1) & (F.col("n_lines") > 2)),
        "distinct": vote(distinct < 0.3, distinct > 0.5),
        "letters": vote(letters < 0.65, letters > 0.85),
        "length": vote((length < 2) | (length > 14), (length > 3) & (length < 10)),
    }


def fit_votes(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[list[float]]]:
    """The log-odds of a good document, and what each vote of each rule adds to
    it. ``patterns``: how many documents have each combination of votes."""
    total = sum(patterns.values())
    n_rules = len(next(iter(patterns), ()))
    prior = [PRIOR[v] for v in VOTES]
    strength = max(1.0, PRIOR_WEIGHT * total)
    offset, gains = math.log(4), [[math.log(good / bad) for bad, good in prior] for _ in range(n_rules)]
    for _ in range(rounds):
        sums = [[[strength * p[c] for p in prior] for c in (0, 1)] for _ in range(n_rules)]
        classes = [strength * 0.2, strength * 0.8]
        for votes, n in patterns.items():
            odds = offset + sum(g[v] for g, v in zip(gains, votes))
            good = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
            for c, weight in ((0, n * (1 - good)), (1, n * good)):
                classes[c] += weight
                for rule, v in enumerate(votes):
                    sums[rule][c][v] += weight
        offset = math.log(classes[1] / classes[0])
        gains = [[math.log(good / sum(s[1])) - math.log(bad / sum(s[0])) for bad, good in zip(*s)] for s in sums]
        for gain in gains:  # a vote may be useless but not reversed
            gain[0], gain[2] = min(gain[0], 0.0), max(gain[2], 0.0)
    return offset, gains


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with its measures, ``base_failed``, the probability
    ``quality`` of being good and the verdict ``kept``."""
    names = list(rules())
    voted = stored(with_measures(docs).withColumns({f"vote_{k}": v for k, v in rules().items()}), "quality")
    votes = [f"vote_{k}" for k in names]
    patterns = {tuple(r[v] for v in votes): r["count"] for r in voted.where(~base_failed()).groupBy(*votes).count().collect()}
    offset, gains = fit_votes(patterns) if patterns else (0.0, [[0.0] * 3 for _ in votes])
    odds = F.lit(offset)
    for vote, gain in zip(votes, gains):
        odds += F.when(F.col(vote) == 0, gain[0]).when(F.col(vote) == 2, gain[2]).otherwise(gain[1])
    judged = voted.withColumns({"base_failed": base_failed(), "quality": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*votes)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is worth keeping."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")

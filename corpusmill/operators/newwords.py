"""New-word discovery from runs of characters the lexicon does not know.

A dictionary segmenter leaves unknown words as runs of single characters.
This job joins such characters into words with corpus statistics rather than
a trained tagger: for every frequent substring of two or more characters inside
those runs it measures

* ``occurrences``: how often it occurs;
* ``cohesion``: the mean pointwise mutual information per join,
  ``(ln p(w) - sum ln p(c_i)) / (n - 1)``, high when the characters occur
  together far more often than by chance;
* ``left_entropy`` / ``right_entropy``: the entropy of the characters next to
  it, high when the string is used in many contexts (a free-standing word)
  and low when it is a fragment of a longer word.

Candidates above all thresholds that are not lexicon words are returned.
Words may have any length: strings of up to eight characters are counted first,
then those of up to twice the length that begin with a frequent one, until none is
left. All steps are aggregations with map-side combining. The runs are stored once, and
only strings that are frequent enough have their neighbours counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import stored

_BREAK = "\u0001"
#: The longest strings that are counted at first.
FIRST_LENGTH = 8


def characters(text: Column) -> Column:
    """The characters (code points) of a non-empty string, in order."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, 1))


def unknown_runs(tokens: Column) -> Column:
    """Maximal runs of consecutive single Han-character tokens, length >= 2."""
    marked = F.transform(tokens, lambda t: F.when(t.rlike(r"^\p{IsHan}$"), t).otherwise(F.lit(_BREAK)))
    return F.filter(F.split(F.array_join(marked, ""), _BREAK), lambda r: F.length(r) >= 2)


def discover_new_words(segmented: DataFrame, lexicon: DataFrame, tokens: str = "tokens",
                       min_count: int = 3, min_cohesion: float = 2.0,
                       min_entropy: float = 0.5) -> DataFrame:
    """Candidate new words from segmented token lists, with their statistics."""
    runs = stored(segmented.select(F.explode(unknown_runs(F.col(tokens))).alias("run")), "unknown-runs")

    chars = runs.select(F.explode(characters(F.col("run"))).alias("char"))
    char_counts = chars.groupBy("char").agg(F.count(F.lit(1)).alias("n"))
    total = char_counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return segmented.sparkSession.createDataFrame(
            [], "word string, occurrences bigint, cohesion double, left_entropy double, right_entropy double")
    char_logp = char_counts.select("char", (F.log(F.col("n")) - F.log(F.lit(total))).alias("logp"))

    def strings(low: int, high: int) -> DataFrame:
        """Occurrences of strings of ``low`` to ``high`` characters; longer ones than at first only if they begin with a frequent one."""
        run = F.col("run")
        at = runs.where(F.length(run) >= low).select("run", F.explode(F.sequence(F.lit(0), F.length(run) - low)).alias("i"))
        at = at.select(F.when(F.col("i") > 0, F.substring(run, F.col("i"), 1)).otherwise(F.lit("")).alias("left"),
                       F.substring(run, F.col("i") + 1, high + 1).alias("ahead"))
        if frequent:
            at = at.withColumn("word", F.substring("ahead", 1, low - 1)).join(frequent[-1].select("word"), "word", "left_semi")
        at = at.select("left", "ahead", F.explode(F.sequence(F.lit(low), F.least(F.lit(high), F.length("ahead")))).alias("size"))
        return at.select(F.substring("ahead", F.lit(1), F.col("size")).alias("word"), "left",
                         F.substring("ahead", F.col("size") + 1, F.lit(1)).alias("right"))

    found, frequent = [], []
    low, high = 2, FIRST_LENGTH
    while not frequent or not frequent[-1].where(F.length("word") == low - 1).isEmpty():
        found.append(strings(low, high))
        frequent.append(stored(found[-1].groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
                               .where(F.col("occurrences") >= min_count), "frequent-strings"))
        low, high = high + 1, 2 * high
    occurrences, counts = reduce(DataFrame.union, found), reduce(DataFrame.union, frequent)

    def side_entropy(side: str) -> DataFrame:
        neighbours = occurrences.join(counts.select("word"), "word", "left_semi").groupBy("word", side).agg(F.count(F.lit(1)).alias("k"))
        return neighbours.groupBy("word").agg(
            (F.log(F.sum("k")) - F.sum(F.col("k") * F.log("k")) / F.sum("k")).alias(f"{side}_entropy"))

    pieces = counts.select("word", "occurrences", F.posexplode(characters(F.col("word"))).alias("pos", "char"))
    # The few characters are shipped to the many pieces. Left to size estimates, which miss that
    # a string has several pieces, all pieces can be shipped to one task that holds the characters.
    cohesion = (pieces.join(F.broadcast(char_logp), "char")
                .groupBy("word", "occurrences")
                .agg(F.sum("logp").alias("char_logp"), F.count(F.lit(1)).alias("size"))
                .select("word", "occurrences",
                        ((F.log(F.col("occurrences")) - F.log(F.lit(total)) - F.col("char_logp"))
                         / (F.col("size") - 1)).alias("cohesion")))
    known = lexicon.select("word").distinct()
    scored = (cohesion.join(side_entropy("left"), "word").join(side_entropy("right"), "word")
              .join(known, "word", "left_anti"))
    return scored.where((F.col("cohesion") >= min_cohesion)
                        & (F.least("left_entropy", "right_entropy") >= min_entropy))

"""Secrets in texts: fixed patterns, and random strings by character Markov models.

Patterns find assignments to names such as ``password``, access key ids and long
hexadecimal strings. They also label the samples for two first-order Markov
models over characters: what the patterns found stands for random strings, other
strings of the same shape are ordinary identifiers. Any such string is a secret
if it is likelier under the first model than under the second by a margin.

Everything is a column expression. Matches are marked in a copy of the text, and
the lengths of the pieces between marks give their places, in characters. Null
texts are empty and hold no secrets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table, set_aside, text_or_empty

#: Kind: what leads to a secret, the secret, and the least length of the secret.
PATTERNS = {
    "assign": (r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]++)", 20),
    "hex": (r"()((?<![0-9a-f])[0-9a-f]{24,}+)", 24),
}
#: Strings to be judged: at least 16 characters, with a digit and a letter.
CANDIDATE = r"()((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}+)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Texts that the models are trained on, drawn by a hash.
MAX_SAMPLE = 50_000
#: Least log-likelihood ratio for each character.
MARGIN = 0.5
MARK = "\x01"
#: Matches of a text are summed up and searched in blocks of this many.
BLOCK = 128


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at its matches: outside, lead, secret, outside, lead, secret, and so on."""
    plain = F.replace(text, F.lit(MARK), F.lit("\x02"))  # a mark in the text itself is no mark
    return F.split(F.regexp_replace(plain, pattern, f"{MARK}$1{MARK}$2{MARK}"), MARK)


def _each(size: Column, make) -> Column:
    """``make`` of each whole number below ``size``."""
    return F.transform(F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")), make)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda s, x: s + x)


def _with_matches(docs: DataFrame, i: int, least: int) -> DataFrame:
    """Adds ``_spans{i}``: ``(start, kind, end, value)`` of the secrets of at least
    ``least`` characters among ``_pieces{i}``. A piece starts where all before it
    end; these are summed up by blocks, so that a text may hold very many matches."""
    pieces, sizes, blocks, before, at = (F.col(f"_{x}{i}") for x in ("pieces", "sizes", "blocks", "before", "at"))
    block = lambda n: F.floor(n / BLOCK).cast("int")
    docs = docs.withColumn(f"_sizes{i}", F.transform(pieces, F.length))
    docs = docs.withColumn(f"_blocks{i}", _each(block(F.size(sizes) + BLOCK - 1), lambda b: _sum(F.slice(sizes, b * BLOCK + 1, BLOCK))))
    docs = docs.withColumn(f"_before{i}", F.transform(blocks, lambda _, b: _sum(F.slice(blocks, 1, b))))
    docs = docs.withColumn(f"_at{i}", F.transform(sizes, lambda _, n: F.when(F.size(before) > 1, F.get(before, block(n))).otherwise(0)
                                                  + _sum(F.slice(sizes, block(n) * BLOCK + 1, n % BLOCK))))
    spans = _each(F.floor(F.size(sizes) / 3).cast("int"), lambda m: F.struct(
        F.get(at, 3 * m + 1).alias("start"), F.lit(i).alias("kind"), F.get(at, 3 * m + 3).alias("end"), F.get(pieces, 3 * m + 2).alias("value")))
    return docs.withColumn(f"_spans{i}", F.filter(spans, lambda s: F.length(s["value"]) >= least))


def with_spans(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the spans of the patterns, in order, as ``_known``, and the
    strings to be judged that don't touch them as ``_candidates``."""
    patterns = [*PATTERNS.values(), (CANDIDATE, 16)]
    docs = docs.withColumns({f"_pieces{i}": _pieces(text, p) for i, (p, _) in enumerate(patterns)})
    for i, (_, least) in enumerate(patterns):
        docs = _with_matches(docs, i, least)
    last = len(patterns) - 1
    docs = docs.withColumn("_known", F.sort_array(F.concat(*[f"_spans{i}" for i in range(last)])))
    own = lambda b: F.slice("_known", b * BLOCK + 1, BLOCK)
    docs = docs.withColumn("_groups", _each(F.ceil(F.size("_known") / BLOCK).cast("int"), lambda b: F.struct(
        F.get("_known", b * BLOCK)["start"].alias("start"), F.array_max(F.transform(own(b), lambda k: k["end"])).alias("end"), own(b).alias("known"))))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter(f"_spans{last}", lambda c: ~F.exists("_groups", lambda g: meets(g, c) & F.exists(g["known"], lambda k: meets(k, c))))
    free = F.when(F.size("_groups") == 0, F.col(f"_spans{last}")).otherwise(free)
    made = [f"_{x}{i}" for x in ("pieces", "sizes", "blocks", "before", "at", "spans") for i in range(len(patterns))]
    return docs.withColumn("_candidates", free).drop("_groups", *made)


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring pairs of letters in ``value``; other characters are left out."""
    n = len(LETTERS)
    clean = F.regexp_replace(value, r"[^A-Za-z0-9+/_=-]", "")
    place = lambda v, i: F.instr(F.lit(LETTERS), F.substring(v, i, F.lit(1))) - 1
    return F.when(F.length(clean) > 1, F.transform(F.sequence(F.lit(1), F.length(clean) - 1), lambda i: place(clean, i) * n + place(clean, i + 1)))


def train(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> list[float]:
    """For each pair of letters, the log-likelihood ratio of the second after the
    first, random over ordinary. Without samples of either kind all are 0. The
    result has one entry for each pair, whatever the size of the input."""
    n = len(LETTERS)
    rows = docs.count()
    texts = docs.select(text_or_empty().alias("text"))
    if rows > max_sample:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(max_sample / rows * (1 << 20)))
    spans = with_spans(texts, F.col("text"))
    labelled = spans.select(F.explode(F.concat(F.transform("_known", lambda s: F.struct(F.lit(1).alias("random"), s["value"].alias("value"))),
                                               F.transform("_candidates", lambda s: F.struct(F.lit(0).alias("random"), s["value"].alias("value"))))).alias("s"))
    counted = labelled.distinct().select("s.random", F.explode(_pairs(F.col("s.value"))).alias("pair")).groupBy("random", "pair").count().collect()
    counts = [[0] * (n * n) for _ in range(2)]
    for row in counted:
        counts[row["random"]][row["pair"]] += row["count"]
    if not all(map(sum, counts)):
        return [0.0] * (n * n)
    random, ordinary = _transitions(counts[1]), _transitions(counts[0])
    return [math.log(a / b) for a, b in zip(random, ordinary)]


def _transitions(counts: list[int], weight: float = 5.0) -> list[float]:
    """The probability of the second letter of each pair after the first. What is
    rare after a letter leans on how common it is altogether."""
    n = len(LETTERS)
    total = sum(counts)
    common = [(sum(counts[i::n]) + 0.5) / (total + 0.5 * n) for i in range(n)]
    after = [sum(counts[i * n: (i + 1) * n]) for i in range(n)]
    return [(c + weight * common[i % n]) / (after[i // n] + weight) for i, c in enumerate(counts)]


def find_secrets(docs: DataFrame, ratios: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, kind, end)`` in the order of start and
    kind. Kinds are those of ``PATTERNS`` by number, then random strings. A column
    of that name is replaced."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    score = lambda v: F.aggregate(_pairs(v), F.lit(0.0), lambda s, pair: s + F.get(table, pair)) / F.length(v)
    found = with_spans(docs.drop("secrets"), text_or_empty())
    random = F.filter("_candidates", lambda c: score(c["value"]) >= margin)
    brief = F.transform(F.concat("_known", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.withColumn("secrets", F.sort_array(brief)).drop("_known", "_candidates")


def mask_secrets(docs: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if
    there is one, set to the new length. Texts without secrets stay as they are."""
    docs, restored = set_aside(docs, "text", "n_chars")
    found = find_secrets(docs, ratios).withColumn("_cut", F.expr("""
        aggregate(secrets, named_struct('at', 0, 'parts', cast(array() AS array<string>)),
            (s, x) -> named_struct('at', greatest(s.at, x.end),
                'parts', if(x.start >= s.at, array_append(s.parts, substring(text, s.at + 1, x.start - s.at)), s.parts)))"""))
    rest = F.expr("substring(text, _cut.at + 1)")
    text = F.when(F.size("secrets") > 0, F.concat(F.array_join(F.col("_cut.parts"), mask), F.lit(mask), rest)).otherwise(F.col("text"))
    out = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return restored(out)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, where they are, and a
    digest of the places that the patterns alone give."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(docs))
    names = [*PATTERNS, "random"]
    kind = lambda k: reduce(lambda rest, i: F.when(k == i, names[i]).otherwise(rest), range(len(names)), F.lit(None).cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    of_kind = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

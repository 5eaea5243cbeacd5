"""Segmentation for lexicons too large to ship to every task.

Instead of a broadcast dictionary, the word lattice is built with joins:

1. distinct texts are split into script runs (one row per run);
2. every substring of a Han run up to the longest lexicon word becomes a
   candidate row, joined to the lexicon on the word (a shuffle join, so the
   lexicon can be any size);
3. matched edges are regrouped per run, and the same least-cost search as
   the broadcast path cuts each run;
4. runs are regrouped per text in order, and optionally stopwords are removed
   with an anti join on (text, position) rows, then joined back to the rows.

Texts are keyed by their SHA-256 digest (32 bytes), so candidate and edge
rows carry a short key instead of the text. Equal texts give equal tokens,
so each distinct text is segmented once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from corpusmill.operators.segment import RUN_PATTERN, _cut, lexicon_cost_table

_HAN = r"\p{IsHan}"


def add_tokens_by_join(df: DataFrame, text: str, out: str, lexicon: DataFrame,
                       stopwords: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the segmentation of ``text`` (whitespace dropped), without
    stopwords and empty tokens when ``stopwords`` is given; null text gives
    null (or [] with stopwords)."""
    costs, fallback, max_len = lexicon_cost_table(lexicon)
    digest = F.unhex(F.sha2(F.col(text), 256))
    texts = (df.select(F.col(text).alias("_body")).where(F.col("_body").isNotNull()).distinct()
             .select(F.unhex(F.sha2("_body", 256)).alias("_text"), "_body"))
    runs = texts.select("_text", F.posexplode(F.regexp_extract_all("_body", F.lit(RUN_PATTERN), 0))
                        .alias("run_no", "run"))
    han = runs.where(F.col("run").rlike(_HAN))
    candidates = han.select(
        "_text", "run_no",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(0), F.length("run") - 1),
            lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(max_len), F.length("run") - i)),
                                  lambda size: F.struct(i.alias("start"), size.alias("size"),
                                                        F.substring("run", i + 1, size).alias("word")))))).alias("c"))
    edges = (candidates.select("_text", "run_no", "c.*").join(costs, "word")
             .groupBy("_text", "run_no")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"),
                  F.collect_list("cost").alias("costs")))

    @pandas_udf("array<string>")
    def cut(run: pd.Series, han: pd.Series, starts: pd.Series, sizes: pd.Series, costs_: pd.Series) -> pd.Series:
        out_ = []
        for r, h, st, sz, co in zip(run, han, starts, sizes, costs_):
            if not h:
                out_.append([r])
                continue
            table = {}
            if st is not None:
                for a, b, c in zip(st, sz, co):
                    table[r[a:a + b]] = int(c)
            out_.append(_cut(r, table, fallback, max_len))
        return pd.Series(out_)

    pieces = (runs.join(edges, ["_text", "run_no"], "left")
              .select("_text", "run_no",
                      cut(F.col("run"), F.col("run").rlike(_HAN), F.col("starts"), F.col("sizes"),
                          F.col("costs")).alias("pieces")))
    tokens = (pieces.select("_text", "run_no", F.posexplode("pieces").alias("piece_no", "token")))
    if stopwords is not None:
        tokens = tokens.where(F.col("token") != "").join(
            stopwords.select(F.col("word").alias("token")).distinct(), "token", "left_anti")
    per_text = (tokens.groupBy("_text")
                .agg(F.array_sort(F.collect_list(F.struct("run_no", "piece_no", "token"))).alias("_t"))
                .select("_text", F.transform("_t", lambda t: t["token"]).alias("_tokens")))
    keyed = df.withColumn("_text", digest)
    joined = keyed.join(per_text, "_text", "left").drop("_text")
    empty = F.array().cast("array<string>")
    if stopwords is not None:
        value = F.coalesce(F.col("_tokens"), empty)
    else:
        value = F.when(F.col(text).isNotNull(), F.coalesce(F.col("_tokens"), empty))
    return joined.withColumn(out, value).drop("_tokens")

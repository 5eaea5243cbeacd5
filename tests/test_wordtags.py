"""Joining unknown words: the model against all ways through it, and held-out words."""

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.operators import wordtags
from corpusmill.operators.segment import Tokenizer
from corpusmill.plans.corpus_jobs import held_out_words
from corpusmill.plans.inputs import Inputs


def model(seed):
    rng = np.random.default_rng(seed)
    first = np.array([rng.random(), 0, 0, rng.random()])
    steps = rng.random((4, 4)) * (wordtags.STEPS > 0)
    return wordtags.Positions(first / first.sum(), steps / steps.sum(1, keepdims=True), {c: rng.random(4) for c in "天地玄黄"}, np.full(4, 0.1))


def ways(run, m):
    """Every row of positions that closes its last word, with its probability."""
    for places in itertools.product(range(4), repeat=len(run)):
        chance = m.first[places[0]] * np.prod([m.steps[a, b] for a, b in zip(places, places[1:])]) * np.prod([m.characters[c][p] for c, p in zip(run, places)])
        if chance and places[-1] in (wordtags.ENDS, wordtags.ALONE):
            yield places, chance


@pytest.mark.parametrize("run", ["天", "天地", "地天天玄", "黄玄地天地"])
def test_counts_and_cut_equal_all_ways(run):
    m = model(len(run))
    every = list(ways(run, m))
    total = sum(chance for _, chance in every)
    at, pairs = np.zeros((len(run), 4)), np.zeros((4, 4))
    for places, chance in every:
        at[range(len(run)), places] += chance / total
        for a, b in zip(places, places[1:]):
            pairs[a, b] += chance / total
    found_at, found_pairs = wordtags.expected_counts(np.array([m.likelihoods(run)] * 2), m.first, m.steps)
    assert np.allclose(found_at, at) and np.allclose(found_pairs, pairs)
    best = max(every, key=lambda w: w[1])[0]
    ends = [i + 1 for i, p in enumerate(best) if p in (wordtags.ENDS, wordtags.ALONE)]
    assert wordtags.cut_into_words(run, m) == [run[i:j] for i, j in zip([0, *ends], ends)]


def test_only_touching_characters_join():
    assert list(wordtags.loose_runs("天地 玄黄a宇宙，洪", ["天", "地", "玄", "黄", "a", "宇宙", "，", "洪"])) == [(0, 2), (2, 4)]
    assert list(wordtags.loose_runs("天　天 地玄", ["天", "天", "地", "玄"])) == [(2, 4)]
    assert list(wordtags.loose_runs("", [])) == []


def test_held_out_words_are_found(spark, data_root):
    """Words taken out of the lexicon come back where the whole lexicon would give them."""
    i = Inputs(spark, os.path.join(data_root, "sf0.01"))
    held = held_out_words([r["word"] for r in i.lexicon.select("word").collect()])
    bodies = i.staged_posts.dropDuplicates(["_id"]).select("_id", F.col("value.content").alias("content")).where("content IS NOT NULL")
    whole = {r["_id"]: r["tokens"] for r in Tokenizer(spark, i.lexicon).add_tokens(bodies, "content", "tokens", stopwords=False).collect()}
    rest = Tokenizer(spark, i.lexicon.where(~F.col("word").isin(held))).add_tokens(bodies, "content", "tokens", stopwords=False)
    spans = lambda tokens: {(n, t) for t, n in zip(tokens, itertools.accumulate(map(len, tokens), initial=0))}
    places = found = 0
    same = {}
    for row in wordtags.join_unknown_words(rest, "content").collect():
        expected = {s for s in spans(whole[row["_id"]]) if s[1] in held}
        places += len(expected)
        found += len(expected & spans(row["tokens"]))
        assert "".join(row["tokens"]) == re.sub(r"\s", "", row["content"])
        assert set(row["new_words"]) <= set(row["tokens"])
        assert same.setdefault(row["content"], row["tokens"]) == row["tokens"]
    assert places >= 300 and found >= 0.95 * places


def test_odd_rows(spark):
    rows = [(None, None, 1), ("", [], 1), ("天 地", ["天", "地"], 1), ("天地" * 20_000, ["天", "地"] * 20_000, 1)]
    df = spark.createDataFrame(rows, "text string, tokens array<string>, new_words int")
    found = {r["text"]: r for r in wordtags.join_unknown_words(df, "text", rounds=2).collect()}
    assert found[None]["tokens"] is None and found[""]["tokens"] == []
    assert found["天 地"]["tokens"] == ["天", "地"] and found["天地" * 20_000]["new_words"] == ["天地"] * 20_000
    assert wordtags.join_unknown_words(df.limit(0), "text").count() == 0

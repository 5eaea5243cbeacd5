import itertools
import math
import re
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusmill.operators.segment import LexiconCosts, Tokenizer, cut_rows, cut_run

LEXICON = [("研究", 50), ("生命", 40), ("起源", 30), ("研究生", 10), ("IPO概念", 5), ("中国", 20),
           ("国家", 8), ("中国家", 1), ("家", None)]


def costs():
    freqs = {w: (1 if f is None else f) for w, f in LEXICON}
    total = sum(freqs.values())
    table = {w: round(-1000 * math.log(f / total)) for w, f in freqs.items()}
    return LexiconCosts(table, round(-1000 * math.log(1 / total)), max(len(w) for w in table))


def brute_force(run, lex):
    """Every cut of the run into allowed pieces: least cost, then the cut whose
    first differing piece is longest."""
    letters = [bool(re.match(r"[A-Za-z]", c)) for c in run]

    def allowed(i, j):
        piece = run[i:j]
        options = []
        if piece in lex.costs:
            options.append(lex.costs[piece])
        if j - i == 1 and not letters[i]:
            options.append(lex.fallback)
        if all(letters[i:j]) and (i == 0 or not letters[i - 1]) and (j == len(run) or not letters[j]):
            options.append(lex.fallback)
        return min(options) if options else None

    best = None
    n = len(run)
    for mask in itertools.product([0, 1], repeat=n - 1):
        cuts = [0] + [i + 1 for i, m in enumerate(mask) if m] + [n]
        total, pieces = 0, []
        for a, b in zip(cuts, cuts[1:]):
            c = allowed(a, b)
            if c is None:
                break
            total += c
            pieces.append(run[a:b])
        else:
            key = (total, [-len(p) for p in pieces])
            if best is None or key < best[0]:
                best = (key, pieces)
    return best[1]


def test_lattice_fixtures():
    lex = costs()
    assert cut_run("研究生命起源", lex) == ["研究", "生命", "起源"]
    assert cut_run("IPO概念中国", lex) == ["IPO概念", "中国"]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="研究生命起源中国家AB", min_size=1, max_size=9))
def test_lattice_equals_brute_force(run):
    lex = costs()
    assert cut_run(run, lex) == brute_force(run, lex)


def tokenizer(spark, stop=("the", "的")):
    lexicon = spark.createDataFrame(LEXICON, "word string, freq bigint")
    stopwords = spark.createDataFrame([(w,) for w in stop], "word string")
    return Tokenizer(spark, lexicon, stopwords)


def test_segment_and_tokenize(spark):
    tok = tokenizer(spark)
    rows = [("研究生命起源",), ("1.25% X-Ray",), ("the The x  x",), (None,), ("　研究的生命　",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    got = tok.add_tokens(tok.add_tokens(df, "t", "seg", stopwords=False), "t", "tok").collect()
    by = {r["t"]: r for r in got}
    assert by["研究生命起源"]["seg"] == ["研究", "生命", "起源"]
    assert by["1.25% X-Ray"]["seg"] == ["1.25", "%", "X", "-", "Ray"]
    assert by["the The x  x"]["tok"] == ["The", "x", "x"]
    assert by[None]["seg"] is None and by[None]["tok"] == []
    assert by["　研究的生命　"]["tok"] == ["研究", "生命"]
    assert by[""]["tok"] == []


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="研究生命起源中国家 AbX1.2,。!　\t", max_size=30), min_size=5, max_size=20))
def test_tokens_concatenate_to_text_without_whitespace(spark, texts):
    tok = tokenizer(spark)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in tok.add_tokens(df, "t", "seg", stopwords=False).collect():
        assert "".join(r["seg"]) == re.sub(r"\s", "", r["t"])


def test_remove_stopwords_keeps_order_and_repeats(spark):
    from corpusmill.operators.segment import remove_stopwords

    df = spark.createDataFrame([(["x", "x", "the", "The", " ", " y "],)], "tokens array<string>")
    assert df.select(remove_stopwords(F.col("tokens"), ["the"]).alias("t")).first()["t"] == ["x", "x", "The", "y"]


def test_new_words_are_rediscovered(spark):
    from corpusmill.operators.newwords import discover_new_words

    # Made-up sentences: 蓝莓 and 汽水 are words the lexicon lacks, used in many contexts.
    fillers = ["研究", "生命", "起源", "中国"]
    texts = []
    for i in range(12):
        a, b = fillers[i % 4], fillers[(i + 1) % 4]
        texts.append(f"{a}{'好坏大小多少'[i % 6]}蓝莓{'甜酸红绿'[i % 4]}{b}，{'买卖喝冷热'[i % 5]}汽水{'瓶罐杯'[i % 3]}。")
    lexicon = spark.createDataFrame(LEXICON, "word string, freq bigint")
    tok = Tokenizer(spark, lexicon)
    segmented = tok.add_tokens(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "tokens", stopwords=False)
    found = {r["word"] for r in discover_new_words(segmented, lexicon, min_entropy=1.0).collect()}
    assert {"蓝莓", "汽水"} <= found
    assert not found & {w for w, _ in LEXICON}


def test_new_words_of_any_length(spark):
    from corpusmill.operators.newwords import discover_new_words

    # Made-up names of 9 and 20 characters, each between changing neighbours.
    names = ["蓝湖青年足球联合会", "东海沿岸渔业资源保护与可持续利用研究总院"]
    rows = [([*"好坏大小多少"[i % 6], *name, *"甜酸红绿"[i % 4]],) for name in names for i in range(12)]
    lexicon = spark.createDataFrame(LEXICON, "word string, freq bigint")
    found = discover_new_words(spark.createDataFrame(rows, "tokens array<string>"), lexicon).collect()
    assert {r["word"]: r["occurrences"] for r in found} == {name: 12 for name in names}


def test_new_word_statistics_ship_characters_not_strings(spark):
    from corpusmill.operators.newwords import discover_new_words

    lexicon = spark.createDataFrame(LEXICON, "word string, freq bigint")
    found = discover_new_words(spark.createDataFrame([([*"好蓝莓甜"],)] * 3, "tokens array<string>"), lexicon)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"HashJoin \[char#\d+\], \[char#\d+\], Inner, (\w+)", plan) == ["BuildRight"]


def test_join_path_equals_shipped_dictionaries(spark, data_root):
    """With dictionary bounds forced to zero, tokenization runs by joins and
    must give the same tokens as the shipped-dictionary path."""
    import os

    from corpusmill.plans.inputs import Inputs

    folder = os.path.join(data_root, "sf0.01")
    i = Inputs(spark, folder)
    docs = i.stored_docs.select("src_file", "stored_at", "text").unionByName(
        i.staged_posts.select(F.col("_id").alias("src_file"), "staged_at", F.col("value.content").alias("text"))
        .withColumnRenamed("staged_at", "stored_at"))
    shipped = Tokenizer(spark, i.lexicon, i.stopwords)
    joined = Tokenizer(spark, i.lexicon, i.stopwords, max_lexicon_words=0, max_stopwords=0)
    assert joined.by_join and not shipped.by_join
    for stop in (True, False):
        a = {(r["src_file"], r["stored_at"]): r["t"] for r in shipped.add_tokens(docs, "text", "t", stop).collect()}
        b = {(r["src_file"], r["stored_at"]): r["t"] for r in joined.add_tokens(docs, "text", "t", stop).collect()}
        assert a == b


def test_remove_stopwords_by_join_equals_inlined(spark):
    from corpusmill.operators.segment import remove_stopwords_frame

    df = spark.createDataFrame([(1, ["x", "x", "the", "The", " ", " y "]), (2, None), (3, []), (4, ["the"]),
                                (5, ["x", "x", "the", "The", " ", " y "])], "id int, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    small = {r["id"]: r["t"] for r in remove_stopwords_frame(df, "tokens", "t", stop).collect()}
    large = {r["id"]: r["t"] for r in remove_stopwords_frame(df, "tokens", "t", stop, max_stopwords=0).collect()}
    assert small == large == {1: ["x", "x", "The", "y"], 2: None, 3: [], 4: [], 5: ["x", "x", "The", "y"]}


def test_memory_of_cutting_does_not_follow_the_batch():
    rows = pa.array([["中文" * 20, None, "文中" * 20]] * 5_000 + [None])
    tracemalloc.start()
    cuts = cut_rows(rows, {"中文": 1}, 10, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cuts[0].as_py() == [["中文"] * 20, None, ["文"] + ["中文"] * 19 + ["中"]] and cuts[5_000].as_py() is None
    assert peak < 5_000_000  # all rows as Python objects take over 20 MB


def test_cuts_leave_a_task_before_its_batch_is_done(spark):
    tokenizer = Tokenizer(spark, spark.createDataFrame([("中文", 1)], "word string, freq bigint"))
    rows = pa.array([["中文" * 20, None]] * 5_000 + [None])
    before, held, cuts = pa.total_allocated_bytes(), 0, []
    for part in tokenizer._cut_runs.func(iter([rows, rows.slice(0, 0), rows.slice(4_999)])):
        held = max(held, pa.total_allocated_bytes() - before)
        cuts += [len(part), part[-1].as_py()]
        del part
    assert sum(cuts[::2]) == 5_003 and cuts[1] == [["中文"] * 20, None] and cuts[-1] is None
    assert held < 200_000  # the cuts of the whole batch take over 1 MB

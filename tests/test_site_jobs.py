"""Revisions, site templates and bursts against plain versions."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpusmill.functions.text import text_lines
from corpusmill.operators import bursts, revisions
from corpusmill.plans import corpus_jobs, site_jobs
from corpusmill.plans.inputs import Inputs


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("cells", [1 << 28, 6])
def test_common_lines_are_the_most(cells):
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        places = revisions.common_lines(a, b, cells)
        assert len(places) == longest(a, b)
        assert all(a[i] == b[j] for i, j in places)
        assert all(i < k and j < m for (i, j), (k, m) in itertools.pairwise(places))


def test_long_pages():
    rng = random.Random(2)
    a, b = ([str(rng.randint(0, 5000)) for _ in range(20_000)] for _ in range(2))
    assert len(revisions.common_lines(a, b)) == len(revisions.common_lines(a, b, 1 << 24)) == revisions._lengths(a, b)[-1]


def page_lines(spark, folder):
    rows = Inputs(spark, folder).parsed_pages().select("src_file", "modified", text_lines(F.col("html")).alias("lines")).collect()
    pages = defaultdict(dict)
    for r in rows:
        pages[r["src_file"]][r["modified"]] = r["lines"]
    return pages


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_revisions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    expected = {(path, after): (before, versions[before], versions[after])
                for path, versions in page_lines(spark, folder).items() for before, after in itertools.pairwise(sorted(versions))}
    rows = site_jobs.page_revisions(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        previous, before, after = expected[r["src_file"], r["modified"]]
        assert r["previous"] == previous
        assert [c[1:] for c in r["changes"] if c[0] != "+"] == before and [c[1:] for c in r["changes"] if c[0] != "-"] == after
        assert (r["kept"], r["removed"], r["added"]) == (longest(before, after), len(before) - r["kept"], len(after) - r["kept"])


def test_previous_versions_within_and_between_days(spark):
    times = ["2014-03-01 00:00:00", "2014-03-01 10:00:00", "2014-03-01 23:59:59", "2014-03-05 00:00:00", "2014-03-05 00:00:01"]
    rows = [("a", t) for t in times] + [("b", times[2]), (None, times[0])]
    found = revisions.previous_versions(spark.createDataFrame(rows, "src_file string, modified string").withColumn("modified", F.col("modified").cast("timestamp")))
    assert sorted((r["p"], r["m"], r["b"]) for r in found.selectExpr("src_file p", "string(modified) m", "string(previous) b").collect()) == [
        ("a", after, before) for before, after in itertools.pairwise(times)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_host_templates(spark, data_root, name):
    folder = os.path.join(data_root, name)
    pages = {path: versions[max(versions)] for path, versions in page_lines(spark, folder).items()}
    host = lambda path: (path.split("/") + [None] * 5)[4]
    sizes = Counter(map(host, pages))
    counts = Counter((host(path), line) for path, lines in pages.items() for line in set(lines))
    template = {key for key, n in counts.items() if key[0] is not None and n >= 3 and 10 * n >= sizes[key[0]]}
    expected = {}
    for path, lines in pages.items():
        own = [line for line in lines if (host(path), line) not in template]
        expected[path] = (host(path), "\n".join(own), len(lines) - len(own))
    rows = site_jobs.host_templates(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {r["src_file"]: tuple(r)[1:] for r in rows} == expected
    assert sum(r["template_lines"] for r in rows) > 0


def cheapest(sizes, hits):
    rate = sum(hits) / sum(sizes)
    price = lambda q, d, r: -(r * math.log(q) + (d - r) * math.log(1 - q))
    ways = []
    for states in itertools.product((0, 1), repeat=len(sizes)):
        starts = sum(b and not a for a, b in zip((0, *states), states))
        ways.append((round(sum(price(rate * (1 + s), d, r) for s, d, r in zip(states, sizes, hits)) + starts * math.log(len(sizes)), 9), sum(states), states))
    return min(ways)[:2], {w[2] for w in ways if w[:2] == min(ways)[:2]}


def test_bursts_are_the_cheapest_states():
    rng = random.Random(4)
    found = 0
    for _ in range(400):
        sizes = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        hits = [min(d, rng.choice([0, 0, 1, 2, 9, 15])) for d in sizes]
        runs = bursts.burst_runs(sizes, hits)
        if not 0 < sum(hits) / sum(sizes) < 0.5:
            assert runs == []
            continue
        states = [0] * len(sizes)
        for first, last, n, strength in runs:
            states[first: last + 1] = [1] * (last + 1 - first)
            assert n == sum(hits[first: last + 1]) and strength > 0
        assert tuple(states) in cheapest(sizes, hits)[1]
        found += len(runs)
    assert found > 50


def test_term_bursts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    mentions = defaultdict(dict)
    for r in corpus_jobs.term_trends(spark, folder).collect():
        mentions[r["term"]][r["day"]] = r["mentions"]
    texts = corpus_jobs._dated_texts(spark, folder).select("day", "post", "text_id").distinct().groupBy("day").count().collect()
    days = sorted((r["day"], r["count"]) for r in texts)
    expected = {}
    for term, own in mentions.items():
        for first, last, n, strength in bursts.burst_runs([n for _, n in days], [own.get(day, 0) for day, _ in days]):
            expected[term, days[first][0]] = (days[last][0], n, round(strength, 9))
    rows = corpus_jobs.term_bursts(spark, folder).collect()
    assert {(r["term"], r["first_day"]): (r["last_day"], r["mentions"], round(r["strength"], 9)) for r in rows} == expected
    assert len(rows) == len(expected) > 0

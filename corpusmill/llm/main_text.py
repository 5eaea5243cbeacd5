"""The main text of web pages as the best contiguous region.

A page is read as a row of words and tags. Words score by the elements around
them, tags score a little below zero, and one linear scan finds the region with
the highest sum. What elements count comes from labelled pages: those that mark
their main text with ``article``. For each element name and class, the weight is
the log-odds of words being inside that text. Names that usually stand for
menus, adverts, forms and the like are always negative.

A page without ``article`` is read twice. The element that holds the best region
is taken for its article, so that an advert between paragraphs doesn't cut off
those before or after it.

Blocks of the region that lie in such elements are left out. Character references
are decoded, white space within a block is one space, and blocks are joined by
line ends. Null and empty pages have no text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.tables import read_table, text_or_empty

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Element names and words in classes or ids that stand for what is not main text.
BOILERPLATE = frozenset("""ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button captcha comment comments
consent cookie cookies disqus footer form gdpr head header login masthead menu modal nav navbar navigation newsletter notice pager
pagination popup promo discussion discussions guestbook related replies reply select share sharing sidebar signup social sponsor sponsored subscribe textarea
title toolbar widget""".split())
#: A class of one of each, such as ``user-reviews``, stands for reader comments.
READERS = frozenset("customer guest member reader readers user users visitor".split())
OPINIONS = frozenset("feedback opinion opinions post posts review reviews".split())
#: Of these, names that stand for headlines when they are classes.
HEADLINES = frozenset({".head", ".header", ".title"})
#: Elements that can hold a whole text, and those that belong to the page when they lie in its body.
CONTAINERS = frozenset("body div main section td".split())
PAGE_PARTS = frozenset("footer head header nav".split())
#: Pages that the weights are learned from, drawn by a hash.
MAX_LABELLED = 5_000
TAG_SCORE = -0.05

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)> | <[!?][^<>]*+> | [^<]++ | <""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    name: str
    features: tuple[str, ...]
    weight: float


def features_of(name: str, attributes: str) -> tuple[str, ...]:
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()) if w}
    if words & READERS and words & OPINIONS:
        words.add("comments")
    named = () if words and name not in BOILERPLATE else (name,)  # a class says more than the name of its element
    return (*named, *sorted(f".{w}" for w in words))


def speaks_against(feature: str) -> bool:
    return feature.lstrip(".") in BOILERPLATE and feature not in HEADLINES


def element_weight(features: tuple[str, ...], weights: dict[str, float]) -> float:
    """The lowest weight, if any is negative, else the highest."""
    own = [weights.get(f, -3.0 if speaks_against(f) else 0.0) for f in features]
    return min(own) if min(own) < 0 else max(own)


def read_blocks(page: str, weights: dict[str, float]) -> Iterator[tuple[str, list[Element], int]]:
    """Text, open elements and number of tags before it for each block with text.
    An element that its page leaves open ends where HTML says that it does."""
    open_: list[Element] = []
    parts: list[str] = []
    tags = 0

    def close(names: frozenset[str] | set[str], limit: frozenset[str] = frozenset()) -> None:
        for i in range(len(open_) - 1, -1, -1):
            if open_[i].name in names:
                del open_[i:]
                return
            if open_[i].name in limit:
                return

    for token in _TOKEN.finditer(page):
        if token[3] is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(html.unescape(token[0]))
            continue
        name, ends = token[3].lower(), bool(token[2])
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            if text := " ".join("".join(parts).split()):
                yield text, list(open_), tags
                tags = 0
            parts = []
        tags += 1
        if ends:
            close({name})
        elif name not in VOID:
            if name in BLOCKS:
                close({"p"}, BLOCKS - {"p"})
            if name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close({name}, frozenset({"ul", "ol", "dl", "table", "select"}))
            features = features_of(name, token[4])
            open_.append(Element(name, features, element_weight(features, weights)))
    if text := " ".join("".join(parts).split()):
        yield text, list(open_), tags


def word_weight(elements: list[Element], holder: Element | None = None) -> tuple[float, bool]:
    """What a word scores, and whether it is main text if the region holds it. An
    element that speaks against its words decides; within an article it leaves
    them out without ending the region. A header within an article is a headline.
    ``holder`` counts as an article."""
    within = next((i for i, e in enumerate(elements) if e.name == "article" or e is holder), len(elements))
    if within < len(elements) and elements[within].name == "body" and any(e.name in PAGE_PARTS for e in elements):
        within = len(elements)
    own = [e.weight for i, e in enumerate(elements) if not (e.name == "header" and i > within)]
    if min(own, default=0.0) > -1:
        return 0.2 + max(0.0, sum(own)), True
    return (0.0 if all(e.weight > -1 for e in elements[:within + 1]) and within < len(elements) else min(own)), False


def text_holder(blocks: list[list[Element]], region: list[list[Element]]) -> Element | None:
    """The innermost container of all blocks of a region, each given by its open
    elements. If it is one of several of its class, it is a part, and what holds them counts."""
    shared = []
    for level in zip(*region):
        if any(e is not level[0] for e in level):
            break
        shared.append(level[0])
    while shared:
        last = shared.pop()
        twin = lambda e: e is not last and e.name == last.name and e.features == last.features
        classed = last.name == "section" or any(f[0] == "." for f in last.features)
        depth = len(shared)
        if last.name in CONTAINERS and not (classed and depth and any(
                len(b) > depth and b[depth - 1] is shared[-1] and twin(b[depth]) for b in blocks)):
            return last
    return None


def best_region(blocks: list[tuple[str, list[Element], int]], holder: Element | None = None) -> list[tuple[str, list[Element]]]:
    """Text and open elements of the blocks of main text in the highest-scoring contiguous region."""
    weighed = [word_weight(elements, holder) for _, elements, _ in blocks]
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, ((text, _, tags), (weight, _)) in enumerate(zip(blocks, weighed)):
        if total <= 0:
            total, start = 0.0, i
        total += tags * TAG_SCORE * (i > start) + weight * (text.count(" ") + 1)
        if total > best:
            best, best_span = total, (start, i + 1)
    return [blocks[i][:2] for i in range(*best_span) if weighed[i][1]]


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the highest-scoring contiguous region, without those in boilerplate."""
    blocks = list(read_blocks(page, weights))
    region = best_region(blocks)
    if region and not any(e.name == "article" for _, elements, _ in blocks for e in elements):
        region = best_region(blocks, text_holder([b[1] for b in blocks], [b[1] for b in region]))
    return "\n".join(text for text, _ in region)


def _labelled_words(page: str) -> Counter:
    """For a page with an article: words in each element feature, inside and outside the article."""
    counts: Counter = Counter()
    blocks = list(read_blocks(page, {}))
    if any(e.name == "article" for _, elements, _ in blocks for e in elements):
        for text, elements, _ in blocks:
            inside = any(e.name == "article" for e in elements)
            for feature in {f for e in elements for f in e.features}:
                counts[feature, inside] += text.count(" ") + 1
    return counts


def learn_weights(pages: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, float]:
    """The weight of each element name and class in at most about ``max_labelled``
    pages."""
    n = pages.count()
    texts = pages.select(text_or_empty("html").alias("html"))
    if n > max_labelled:
        texts = texts.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(max_labelled / n * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = sum((_labelled_words(page.as_py()) for page in batch.column(0)), Counter())
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in counts], pa.string()), pa.array([i for _, i in counts], pa.bool_()),
                                              pa.array(list(counts.values()), pa.int64())], names=["feature", "inside", "n"])

    counted = texts.mapInArrow(count, "feature string, inside boolean, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
    rows = counted.collect()
    total = max((r["n"] for r in rows), default=0)
    inside = max((r["inside"] for r in rows), default=0)
    odds = lambda a, b: math.log((a + 1) / (b + 1))
    base = odds(inside, total - inside)
    weights = {}
    for r in rows:
        # an article may hold adverts and forms, which its label doesn't tell apart
        most = -3.0 if speaks_against(r["feature"]) else 5.0
        weights[r["feature"]] = max(-5.0, min(most, odds(r["inside"], r["n"] - r["inside"]) - base))
    return {f: w for f, w in weights.items() if f not in ("html", "body")}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages (page_id, url, html)``."""
    shipped = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", shipped.value) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))

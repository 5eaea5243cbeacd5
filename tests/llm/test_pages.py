"""Page operators: archives, main text, language."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from corpusmill.llm import language, main_text, warc

from .conftest import prose

PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>" + prose(1, 300) + "</p>"
    pages = [(5, "http://a.example/", long), (3, "http://b.example/\r\nX: y", long), (9, None, long), (3, "http://b.example/", long), (1, "u", None), (2, "u", ""),
             (4, "u", "short"), (6, "u", "short"), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 20), (8, "u", prose(2, 400_000))]
    warc.write_archives(spark.createDataFrame(pages, PAGES), f"{scratch}/warc")
    rows = warc.read_archives(spark, f"{scratch}/warc").collect()
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = html == long and (page_id != 3 or ("3", "response") in [e[:2] for e in expected])
        expected.append((str(page_id), "revisit" if revisit else "response", len(data), hashlib.sha256(data).hexdigest(), "3" if revisit else None))
    key = lambda r: tuple(map(str, r))
    assert sorted([(r["page_id"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in rows], key=key) == sorted(expected, key=key)


def test_one_record_is_fetched_from_its_frame(spark, scratch):
    warc.write_archives(spark.createDataFrame([(i, f"u{i}", prose(i, 20_000)) for i in range(60)], PAGES), f"{scratch}/warc")
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").where("length > 0").select("content").collect()]
    found = [x for x in (warc.fetch_record(data, "33") for data in files) if x]
    assert [body for _, body in found] == [prose(33, 20_000).encode()]
    import zstandard

    with zstandard.ZstdDecompressor().stream_reader(files[0], read_across_frames=True) as plain:
        assert plain.read(8) == b"WARC/1.1"


def test_no_pages_make_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/warc")
    assert warc.read_archives(spark, f"{scratch}/warc").count() == 0


def page(body: str, seed: int, tag: str = "article") -> str:
    menu = "".join(f"<li><a href=/{i}>{prose(seed + i, 1)}</a></li>" for i in range(6))
    return (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{prose(seed, 12)}</div>"
            f"<{tag}>{body}</{tag}><aside class=sidebar>{prose(seed, 9)}</aside><footer>&copy; {prose(seed, 8)}</footer></body></html>")


def test_main_text_of_held_out_pages(spark):
    paragraphs = lambda i: [prose(i * 10 + k, 5 + 20 * k) for k in range(4)]
    html = lambda i, tag: page("<h1>Head &amp; line</h1>" + "".join(f"<p>{x}" for x in paragraphs(i)), i, tag)
    weights = main_text.learn_weights(spark.createDataFrame([(i, "u", html(i, "article")) for i in range(40)], PAGES))
    for i in range(100, 120):  # these don't mark their main text
        assert main_text.main_text(html(i, "div"), weights) == "\n".join(["Head & line", *paragraphs(i)])


def test_main_text_of_odd_pages(spark):
    inner = "<h1>A</h1><p>One\n &lt;two&gt;<br>three<script>x</script><div class=ad>Buy</div><form>Name</form><p>Four<!-- no -->teen"
    rows = [(1, "u", page(inner, 1)), (2, None, None), (3, "u", ""), (4, "u", "<" * 50_000), (5, "u", "<script>never closed " * 1000), (1, "u", page(inner, 1))]
    pages = spark.createDataFrame(rows, PAGES).withColumn("text", F.lit("clash"))
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages, main_text.learn_weights(pages)).collect()}
    assert found[1] == "A\nOne <two> three\nFourteen"
    assert (found[2], found[3], found[5]) == ("", "", "")


def test_quoted_attributes_are_no_text():
    for tag in ("""<p data-x="1>0">""", "<p data-x='a > b' class=x>", """<p title="<b>bold</b>">""", "<p don't>", """<p title= ">" alt=">">"""):
        assert main_text.main_text(f"<article>{tag}Hello</p></article>", {}) == "Hello", tag
    assert main_text.main_text("""<article><p title="never closed>Hello</p></article>""", {}) == "Hello"


@pytest.mark.parametrize("page", ["<" + "a" * 1_000_000, "<a " + "x" * 1_000_000, "<a ='" * 200_000, '<a x="' + "y" * 1_000_000, "<a " + "='b'" * 250_000])
def test_tags_that_never_close(page):
    started = time.monotonic()
    main_text.main_text("<article>" + page, {})
    assert time.monotonic() - started < 2


def test_reader_comments_within_an_article():
    for name in ("user-reviews", "discussion", "comment-list", "reader_posts"):
        assert main_text.main_text(f"<article><p>{prose(1, 50)}</p><div class='{name}'><p>{prose(2, 50)}</div></article>", {}) == prose(1, 50)
    assert main_text.main_text(f"<article class='film review'><p>{prose(1, 50)}</p></article>", {}) == prose(1, 50)


def test_adverts_between_paragraphs_cut_off_no_text():
    advert = f"<div class=ad>{prose(1, 12)}</div>"
    head, long, tail = prose(2, 6), prose(3, 300), prose(4, 100)
    body = f"<h1>{head}</h1>{advert}<p>{long}</p>{advert}<p>{tail}</p>"
    parts = f"<div class=part><h2>{head}</h2></div>{advert}<div class=part><p>{long}</p></div>{advert}<div class=part><p>{tail}</p></div>"
    for inner in (body, parts):
        for weights in ({}, {".story": 5.0}):
            html = page(inner, 5, "div").replace(f"<div>{inner}", f"<div class=story>{inner}")
            assert main_text.main_text(html, weights) == "\n".join([head, long, tail])
    assert main_text.main_text(f"<body><div>Site</div><nav>{prose(6, 9)}</nav>{body}<footer>{prose(7, 9)}</footer><div>Top</div>", {}) == "\n".join([head, long, tail])


def test_rare_languages_are_learned(spark):
    docs = spark.createDataFrame([(prose(i, 5), "en") for i in range(3000)] + [("takk fyrir", "is")], "text string, lang string")
    languages, logs = language.learn_words(docs, 20)
    assert languages == ["en", "is"]
    assert logs[1].max() > logs[1].min()


def test_languages_by_all_evidence(spark):
    say = {"en": "the of and to in is that it was for", "de": "der die und in den von zu das mit sich"}
    text = lambda lang, seed: " ".join(w for pair in zip(prose(seed, 30).split(), say[lang].split() * 3) for w in pair)
    docs = spark.createDataFrame([(text(lang, i), lang) for i in range(100) for lang in say] + [(None, "en"), ("x", None)], "text string, lang string")
    languages, logs = language.learn_words(docs)
    rows = [(i, f"http://{lang}.example.{lang}/{i}", f"<html lang={'en' if i % 5 == 0 else lang}><p>{text(lang, i + 900)}") for i in range(60) for lang in [["en", "de"][i % 2]]]
    rows += [(60, "http://de.example.de/x", "<p></p>"), (61, None, None)]
    found = {r["page_id"]: r["lang"] for r in language.identify_languages(spark.createDataFrame(rows, PAGES), languages, logs).collect()}
    assert len(found) == 62
    assert all(found[i] == ["en", "de"][i % 2] for i in range(60))
    assert found[60] == "de"  # no words: the host decides
    assert [r["lang"] for r in language.identify_languages(spark.createDataFrame(rows[:1], PAGES), [], logs).collect()] == [None]

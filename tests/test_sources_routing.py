import datetime as dt
import os


from corpusmill.operators import routing
from corpusmill.sources import crawl
from corpusmill.sources.dictionaries import load_lexicon, load_stopwords

T0 = dt.datetime(2014, 3, 1, 0, 0, 0)


def files_df(spark, rows):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=i), len(c), c) for i, (p, c) in enumerate(rows)],
        crawl.CRAWL_SCHEMA)


def routes_df(spark):
    return spark.createDataFrame(
        [("blog", "blog_raw:personal_blogs"), ("news", "news_raw:wire_news:news"),
         ("bbs", "forum_raw:bbs_raw:"), ("weibo", "weibo_posts"), ("magazines", "mag_raw")],
        "kind string, paths string")


def test_route_longest_fragment_then_kind(spark):
    files = files_df(spark, [("/d/wire_news/h/1.txt", b""), ("/d/news/h/2.txt", b""),
                             ("/d/misc_raw/h/3.txt", b""), ("/d/bbs_raw/news/4.txt", b"")])
    got = {r["src_file"]: (r["kind"], r["fragment"]) for r in routing.route_sources(files, routes_df(spark)).collect()}
    assert got == {"/d/wire_news/h/1.txt": ("news", "wire_news"), "/d/news/h/2.txt": ("news", "news"),
                   "/d/bbs_raw/news/4.txt": ("bbs", "bbs_raw")}
    conflicts = routing.routing_conflicts(files, routes_df(spark)).collect()
    assert [(r["src_file"], r["kinds"], r["chosen"]) for r in conflicts] == [
        ("/d/bbs_raw/news/4.txt", ["bbs", "news"], "bbs")]


def test_extension_and_scan(spark):
    names = ["a.txt", "a.TXT", "a.txt.gz", "a.txt~", "a", "_SUCCESS", ".crawl_state"]
    files = files_df(spark, [(f"/d/x/{n}", b"x") for n in names] + [("/d/x/a.txt", b"newer")])
    kept = crawl.filter_extension(files).select("src_file").distinct().collect()
    assert [r["src_file"] for r in kept] == ["/d/x/a.txt"]
    scanned = {r["src_file"]: r["length"] for r in crawl.scan_crawl_tree(files.drop("content")).collect()}
    assert set(scanned) == {f"/d/x/{n}" for n in names[:5]}
    assert scanned["/d/x/a.txt"] == 5


def test_parse_crawl_records(spark):
    rows = [
        ("/p/ok.txt", "http://h/a \r\n2014-03-01 00:00:00\r\n<html>x</html>\r\n".encode()),
        ("/p/bom.txt", "﻿http://h/b\n1400000000.5\nlisting\n<p>y".encode()),
        ("/p/one.txt", b"http://h/c\n"),
        ("/p/two.txt", b"http://h/c\nnow"),
        ("/p/bad.txt", b"http://h/\xe4\xbd\n2014\n<p>"),
        ("/p/empty.txt", b""),
    ]
    got = {r["src_file"]: r for r in crawl.parse_crawl_records(files_df(spark, rows)).collect()}
    assert (got["/p/ok.txt"]["source_url"], got["/p/ok.txt"]["raw_time"], got["/p/ok.txt"]["html"]) == (
        "http://h/a", "2014-03-01 00:00:00", "<html>x</html>")
    assert got["/p/bom.txt"]["source_url"] == "﻿http://h/b"
    assert got["/p/bom.txt"]["html"] == "listing\n<p>y"
    assert got["/p/two.txt"]["ok"] and got["/p/two.txt"]["html"] == ""
    for bad in ("/p/one.txt", "/p/bad.txt", "/p/empty.txt"):
        assert got[bad]["ok"] is False and got[bad]["source_url"] is None


def test_parse_post_files_reasons(spark):
    # Made-up post files for the test.
    rows = [
        ("/w/k/ok.txt", '{"content": "\\u4e2d\\u56fd", "date": "5月3日 9:05", "heat": "转发(2)", "user": "u"}'.encode()),
        ("/w/k/num.txt", b'{"content": 5, "date": "d", "heat": "h"}'),
        ("/w/k/null.txt", b'{"content": null, "date": "d", "heat": "h"}'),
        ("/w/k/trunc.txt", b'{"content": "abc", "da'),
        ("/w/k/list.txt", b'["content"]'),
        ("/w/k/gbk.txt", "{\"content\": \"中\"}".encode("gbk")),
    ]
    got = {r["src_file"]: r for r in crawl.parse_post_files(files_df(spark, rows)).collect()}
    assert got["/w/k/ok.txt"]["ok"] and got["/w/k/ok.txt"]["content"] == "中国"
    assert got["/w/k/ok.txt"]["source"] is None
    assert got["/w/k/num.txt"]["reason"] == "missing_field"
    assert got["/w/k/null.txt"]["reason"] == "missing_field"
    assert got["/w/k/trunc.txt"]["reason"] == "json"
    assert got["/w/k/list.txt"]["reason"] == "json"
    assert got["/w/k/gbk.txt"]["reason"] == "encoding"


def test_dictionaries(spark):
    stop_lines = spark.createDataFrame([("﻿the",), ("of ",), ("of",), ("",), ("　",), ("The\t",)], "line string")
    words = sorted(r["word"] for r in load_stopwords(stop_lines).collect())
    assert words == ["The", "of", "﻿the"]
    lex_lines = spark.createDataFrame([("研究 5",), ("",), ("生命 7 n",), ("研究 9 ",), ("起源",), ("坏 x",)], "line string")
    got = {r["word"]: r["freq"] for r in load_lexicon(lex_lines.coalesce(1)).collect()}
    assert got == {"研究": 9, "生命": 7, "起源": None, "坏": None}


def test_binary_tree_reader(spark, scratch):
    os.makedirs(os.path.join(scratch, "news_raw", "h"))
    with open(os.path.join(scratch, "news_raw", "h", "a.txt"), "wb") as f:
        f.write(b"http://h/a\n2014-03-01 00:00:00\n<p>x</p>")
    with open(os.path.join(scratch, "news_raw", "_SUCCESS"), "wb") as f:
        f.write(b"")
    files = crawl.read_crawl_tree(spark, scratch).collect()
    assert [os.path.basename(r["src_file"]) for r in files] == ["a.txt"]
    assert files[0]["length"] == len(files[0]["content"])


def test_very_many_route_fragments(spark):
    fragments = [(f"kind{i % 7}", f"/{i}/") for i in range(12_000)] + [("long", "/5/x"), ("other", "/5/"), ("odd", "[é*")]
    routes = spark.createDataFrame([(kind, ":".join(f for k, f in fragments if k == kind) + "::") for kind in {k for k, _ in fragments}], "kind string, paths string")
    paths = ["/5/x", "/a/5/y", "/11999/12/", "/12000/", "", "é[é*", "/5/6/x/5/x", None]
    found = {r["src_file"]: (r["kind"], r["fragment"]) for r in routing.add_route(spark.createDataFrame([(p,) for p in paths], "src_file string"), routes, keep_unrouted=True).collect()}
    best = lambda path: min(((-len(f), k, f) for k, f in fragments if f in path), default=(0, None, None))[1:]
    assert found == {p: best(p or "") for p in paths}

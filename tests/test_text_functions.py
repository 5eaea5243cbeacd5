import datetime as dt

from pyspark.sql import functions as F

from corpusmill.functions import text as X
from corpusmill.functions import times as TM
from corpusmill.functions import urls as U

UTC = dt.timezone.utc


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_strip_noise_order_and_case(spark):
    assert one(spark, "a<SCRIPT>x</script>b<!-- c --><ins>d</ins>", X.strip_noise) == "ab"
    # An opening without its closing stays.
    assert one(spark, "a<script>x", X.strip_noise) == "a<script>x"
    assert one(spark, "<style>\np{}\n</STYLE>z<meta charset=x>", X.strip_noise) == "z"


def test_collapse_blank_lines(spark):
    assert one(spark, "\n\na\n \t\n\n b \n", X.collapse_blank_lines) == "\na\n b \n"
    # The ideographic space is not ASCII whitespace; a CR-only line is.
    assert one(spark, "a\n　\nb\n\r\nc", X.collapse_blank_lines) == "a\n　\nb\nc"


def test_strip_tags_and_visible_text(spark):
    html = "<p>a&amp;b</p><p>c</p>"
    assert one(spark, html, X.strip_tags) == "a&amp;bc"
    assert one(spark, html, X.visible_text) == "a&bc"
    assert one(spark, " x < y ", X.strip_tags) == "x < y"


def test_entities_decode_once(spark):
    decoded = one(spark, "&amp;lt; &#20320;&#x4F60; &bogus; &copy; &nbsp;", X.decode_entities)
    assert decoded == "&lt; 你你 &bogus; ©  "
    assert one(spark, None, X.decode_entities) is None


def test_link_text_is_loose(spark):
    assert one(spark, "<a href=x><b>go</b></a> on", X.link_text_length) == 9
    assert one(spark, "<a>go</a>", X.link_text_length) == 0
    assert one(spark, "<abbr>hi</a>", X.link_text_length) == 2


def test_reflow_round_trip(spark):
    html = "<div><p>a</p>\n<p>b<br/>c<pre>x</pre></DIV><li>d"
    out = one(spark, html, X.reflow)
    assert out.replace("\n", "") == html.replace("\n", "")
    assert out == "\n<div>\n<p>a\n</p>\n<p>b\n<br/>c<pre>x</pre>\n</DIV>\n<li>d"


def test_url_domain(spark):
    assert one(spark, "http://u:p@Ex.com:81/a", U.url_domain) == "u:p@Ex.com:81"
    assert one(spark, "http://ex.com/a b", U.url_domain) == "ex.com"
    assert one(spark, "ex.com/a", U.url_domain) == ""
    assert one(spark, "﻿http://ex.com/a", U.url_domain) == ""
    assert one(spark, "//ex.com?q", U.url_domain) == "ex.com"


def test_path_keywords_and_reposts(spark):
    assert one(spark, "/w/tea 绿茶/1.txt", U.path_keywords) == ["tea", "绿茶"]
    assert one(spark, "/w/a  b/1.txt", U.path_keywords) == ["a", "", "b"]
    assert one(spark, "赞(3)\n转发(12)", U.last_repost_count) == 12
    assert one(spark, "转发(1) 转发(7)", U.last_repost_count) == 7
    assert one(spark, "转发", U.last_repost_count) == 0


def _times(spark, values, lenient):
    df = spark.createDataFrame([(v,) for v in values], "raw_time string")
    rows = TM.with_crawl_time(df, lenient=lenient).collect()
    return {r["raw_time"]: (r["timestamp"], r["rejected"]) for r in rows}


def test_crawl_time_strict(spark):
    got = _times(spark, ["2020-03-04 05:06:07", "2020年3月4日 5:6:7", "1400000000.25", "1400000000",
                         "2020-03-04 05:06:07.5", "2020-03-04", "2020年3月4日5时6分7秒",
                         "2020-13-04 05:06:07", "2020-03-04 05:06:60", "0000-01-01 00:00:00",
                         "99999999999999999999.5", "words"], lenient=False)
    expected_wall = dt.datetime(2020, 3, 4, 5, 6, 7)
    assert got["2020-03-04 05:06:07"] == (expected_wall, False)
    assert got["2020年3月4日 5:6:7"] == (expected_wall, False)
    assert got["1400000000.25"] == (dt.datetime(2014, 5, 13, 16, 53, 20, 250000), False)
    for accepted_null in ("1400000000", "2020-03-04 05:06:07.5", "2020-03-04", "2020年3月4日5时6分7秒", "words"):
        assert got[accepted_null] == (None, False)
    for rejected in ("2020-13-04 05:06:07", "2020-03-04 05:06:60", "0000-01-01 00:00:00", "99999999999999999999.5"):
        assert got[rejected] == (None, True)


def test_crawl_time_lenient(spark):
    got = _times(spark, ["1400000000", "2020-03-04 05:06:07.5", "2020-03-04 05:06:60.5"], lenient=True)
    assert got["1400000000"] == (dt.datetime(2014, 5, 13, 16, 53, 20), False)
    assert got["2020-03-04 05:06:07.5"] == (dt.datetime(2020, 3, 4, 5, 6, 7, 500000), False)
    assert got["2020-03-04 05:06:60.5"] == (None, True)


def test_epoch_text(spark):
    df = spark.createDataFrame([(v,) for v in ["1403954453.748556", " 1.4E9 ", "", None, "abc", "1e400",
                                               "-99999999999999", "nan", "inf"]], "s string")
    ts, rej = TM.epoch_text_to_timestamp(F.col("s"))
    got = {r["s"]: (r["t"], r["r"]) for r in df.select("s", ts.alias("t"), rej.alias("r")).collect()}
    assert got["1403954453.748556"] == (dt.datetime(2014, 6, 28, 11, 20, 53, 748556), False)
    assert got[" 1.4E9 "] == (dt.datetime(2014, 5, 13, 16, 53, 20), False)
    for bad in ("", None, "abc", "1e400", "-99999999999999", "nan", "inf"):
        assert got[bad] == (None, True)


def test_yearless_post_time(spark):
    df = spark.createDataFrame([(v,) for v in ["5月3日 9:05", "2月29日 10:00", "今天 10:00", "3分钟前",
                                               " 12月31日  23:59 ", "2014年5月3日 9:05"]], "s string")
    ts, rej = TM.yearless_post_time(F.col("s"))
    got = {r["s"]: (r["t"], r["r"]) for r in df.select("s", ts.alias("t"), rej.alias("r")).collect()}
    assert got["5月3日 9:05"] == (dt.datetime(2014, 5, 3, 9, 5), False)
    assert got[" 12月31日  23:59 "] == (dt.datetime(2014, 12, 31, 23, 59), False)
    for bad in ("2月29日 10:00", "今天 10:00", "3分钟前", "2014年5月3日 9:05"):
        assert got[bad] == (None, True)

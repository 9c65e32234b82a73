"""Column expressions on hand-sized inputs: URLs, ids, lists and local time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coview.functions import clock, ids, urls

HOST = "http://shop.example"

# (path, passes the suffix filter, product id text, search term)
URL_CASES = [
    ("/tv/10/so-sanh.htm", True, "10", None),
    ("/tv/010/so-sanh.htm", True, "010", None),
    ("/tv/x/so-sanh.htm", True, None, None),
    ("/tv/9223372036854775808/so-sanh.htm", True, "9223372036854775808", None),
    ("/tv/10/so-sanh.htm?x=1", False, None, None),
    ("/tv/10/so-sanhXhtm", False, "10", None),
    ("/s/Phone+6.htm", False, None, "phone+6"),
    ("/s/cat-12/Tivi.htm", False, None, "tivi"),
    ("/s/cat-/tv/page-2/x.htm", False, None, "tv"),
    ("/s/cat-12.htm", False, None, "cat-12"),
    ("/s/cat-1/cat-2/tv.htm", False, None, "cat-2"),
    ("/s/a/s/b.htm", False, None, "b"),
    ("/s/M%C3%A1y.htm", False, None, "m%c3%a1y"),
    ("/s/.htm", False, None, ""),
    ("/s/tv.html", False, None, None),
    ("/s/tv.htm?p=2", False, None, None),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(HOST + p,) for p, *_ in URL_CASES], "uri string")
    got = df.select(
        F.col("uri").endswith(urls.COMPARE_SUFFIX).alias("suffix"),
        urls.compare_item_key(F.col("uri")).alias("key"),
        urls.search_term(F.col("uri")).alias("term")).collect()
    for (path, suffix, key, term), row in zip(URL_CASES, got):
        assert (row.suffix, row.key, row.term) == (suffix, key, term), path


def test_compare_item_id_bounds(spark):
    rows = [(HOST + "/a/10/so-sanh.htm",), (HOST + "/a/0010/so-sanh.htm",),
            (HOST + "/a/9223372036854775807/so-sanh.htm",), (HOST + "/a/9223372036854775808/so-sanh.htm",),
            (HOST + "/a/12/34/so-sanh.htm",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "uri string")
           .select(urls.compare_item_id(F.col("uri"))).collect()]
    assert got == [10, 10, 9223372036854775807, None, 34, None, None]


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("+12", 12), ("-12", -12), ("007", 7), (" 12", None), ("12 ", None), ("12\r", None),
    ("", None), ("1.0", None), ("NaN", None), ("undefined", None), ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808), ("9223372036854775808", None), (None, None)])
def test_strict_long(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(ids.strict_long(F.col("t"))).collect()[0][0]
    assert got == value


def test_click_keys(spark):
    rows = ["/a/7/direct.htm", "/b/8/direct.htm/", "/c/9/direct.htm//", "/c/9/direct.htm?x=1",
            "direct.htm", "/direct.htm", "x//direct.htm", None]
    df = spark.createDataFrame([(r,) for r in rows], "uri string")
    got = [r[0] for r in df.select(urls.click_product_key(F.col("uri"))).collect()]
    assert got == ["7", "8", "9", None, None, "", "", None]


def test_id_list_round_trip(spark):
    df = spark.createDataFrame([("1,2,",), ("1,2",), ("",), (None,), ("3,x,3,",)], "list string")
    got = df.select(ids.parse_id_list(F.col("list")).alias("ids")).collect()
    assert [r.ids for r in got] == [[1, 2], [1, 2], [], None, [3, None, 3]]
    back = spark.createDataFrame([([1, 2],)], "ids array<bigint>").select(ids.format_id_list(F.col("ids")))
    assert back.collect()[0][0] == "1,2,"


def test_local_time_text_and_month(spark):
    ts = dt.datetime(2015, 2, 28, 17, 5, 9, 500000, tzinfo=dt.UTC)
    df = spark.createDataFrame([(ts,)], "event_ts timestamp")
    row = df.select(clock.local_time_text(F.col("event_ts"), "+07:00").alias("t"),
                    clock.year_month(F.col("event_ts"), "+07:00").alias("m")).collect()[0]
    assert (row.t, row.m) == ("2015-3-1 0:5:9+0700", 201503)


def test_local_time_ignores_session_zone(spark):
    ts = dt.datetime(2015, 2, 28, 17, 0, 0, tzinfo=dt.UTC)
    df = spark.createDataFrame([(ts,)], "event_ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(clock.local_time_text(F.col("event_ts"), "+07:00").alias("t"),
                        clock.year_month(F.col("event_ts"), "+07:00").alias("m")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.t, row.m) == ("2015-3-1 0:0:0+0700", 201503)


def test_bounds():
    z = "+07:00"
    lo, hi = clock.day_bounds(clock.local_instant(2015, 3, 1, z, 10), -1, z)
    assert (lo, hi) == (clock.local_instant(2015, 2, 28, z), clock.local_instant(2015, 3, 1, z))
    lo, hi = clock.month_bounds(2015, 12, z)
    assert (lo, hi) == (clock.local_instant(2015, 12, 1, z), clock.local_instant(2016, 1, 1, z))
    with pytest.raises(ValueError):
        clock.month_bounds(2015, 0, z)

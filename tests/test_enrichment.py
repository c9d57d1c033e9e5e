"""Client classes, time parts, referer paths and parts, search keywords."""

import pytest
from pyspark.sql import functions as F

from clicklens.functions import client, urls
from clicklens.functions.timeparts import time_parts


def one(spark, value, expr_fn, type_="STRING"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr_fn(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "agent, browser, os",
    [
        ("Opera/9.80(WindowsNT5.1)", "Opera", "Windows"),
        ("Mozilla/5.0(iPhone;likeMacOSX)", "Mozilla", "macos"),
        ("Mozilla/5.0(Linux;Android2.3)", "Mozilla", "linux"),
        ("X/1(Linux;Windows)", "X", "Windows"),
        ("FeedPoller/3.1", "FeedPoller", "others"),
        ("-", "others", "others"),
        ("Windows", "others", "others"),
        ("Windows/", "others", "others"),
        ("", "others", "others"),
        ("/1.0", "", "others"),
        ("Mozilla/4.0 (television; set-top box)", "Mozilla", "others"),
        ("Mozilla/5.0 (Mac OS X)", "Mozilla", "macos"),
    ],
)
def test_client_classes(spark, agent, browser, os):
    assert one(spark, agent, client.browser) == browser
    assert one(spark, agent, client.operating_system) == os


@pytest.mark.parametrize(
    "ref, refer, host, path, query",
    [
        ("-", "未知", None, None, None),
        ("/rel", "/rel", None, None, None),
        ("http://a.example", "", "a.example", "", None),
        ("http://a.example/x?", "/x", "a.example", "/x", ""),
        ("http://a.example/x?q=a|b", "未知", "a.example", "/x", "q=a|b"),
        ("http://a_b.example/x", "/x", "a_b.example", "/x", None),
        ("http://u@A.example:81/a%20b+c#f", "/a b+c", "A.example", "/a%20b+c", None),
        ("android-app://com.x/y", "/y", None, None, None),
        ("", "", None, None, None),
        ("HTTPS://a.example/论坛?wd=x", "/论坛", "a.example", "/论坛", "wd=x"),
        ("mailto:x@example.com", "", None, None, None),
        ("http://a.example/x y", "未知", "a.example", "/x y", None),
    ],
)
def test_referers(spark, ref, refer, host, path, query):
    assert one(spark, ref, urls.referer_path) == refer
    parts = spark.createDataFrame([(ref,)], "v STRING").select(
        *[c.alias(n) for n, c in urls.referer_parts(F.col("v")).items()]
    ).collect()[0]
    assert (parts.ref_host, parts.ref_path, parts.ref_query) == (host, path, query)


@pytest.mark.parametrize(
    "query, keyword",
    [
        ("wd=%E8%AE%BA%E5%9D%9B&ie=utf-8", "论坛"),
        ("x=1&q=Hello+World", "hello world"),
        ("q=%zz+A", "%zz a"),
        ("q=&wd=x", None),
        ("qq=1", None),
        ("wd=  A   B  ", "a b"),
    ],
)
def test_search_keyword(spark, query, keyword):
    assert one(spark, query, urls.search_keyword) == keyword


def test_page(spark):
    assert one(spark, "?", urls.page) == ""
    assert one(spark, "/thread-81-2-1.html", urls.page) == "/thread-81-2-1.html"
    assert one(spark, "/s?q=1?x", urls.page) == "/s"


def test_time_parts_are_zero_padded(spark):
    df = spark.createDataFrame([("2019-06-17 08:41:09",)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("ts"))
    r = df.select(*[c.alias(n) for n, c in time_parts(F.col("ts")).items()]).collect()[0]
    assert (r.daystr, r.timestr, r.year, r.month, r.day, r.hour, r.min) == (
        "2019-06-17", "08:41:09", "2019", "06", "17", "08", "41",
    )

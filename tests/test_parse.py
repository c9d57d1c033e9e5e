"""Parsing and rejecting raw log lines.  All log lines here are made up for the test."""

import pytest

from clicklens.operators.cleaning import parse_access_log, split_rejects

BASE = ('192.0.2.7 - - [17/Jun/2019:08:41:09 +0800] "GET /a.html?p=2 HTTP/1.1" 200 512 '
        '"http://example.com/s?q=1" "Mozilla/5.0 (Windows NT 6.1)"')


def tokens(line):
    return line.split(" ")


def with_token(i, text):
    t = tokens(BASE)
    t[i] = text
    return " ".join(t)


def parse(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    return {r.line_no: r for r in parse_access_log(df).collect()}


def test_base_line(spark):
    r = parse(spark, [BASE])[0]
    assert r.reject_reason is None
    assert str(r.ts) == "2019-06-17 08:41:09"
    assert (r.ip, r.method, r.protocol, r.status, r.bytes) == ("192.0.2.7", "GET", "HTTP/1.1", 200, 512)
    assert r.user_agent == "Mozilla/5.0(WindowsNT6.1)"
    assert r.request_url == "/a.html?p=2"
    assert r.from_url == "http://example.com/s?q=1"


@pytest.mark.parametrize(
    "line, reason",
    [
        (" ".join(tokens(BASE)[:10]), "short_line"),
        (" ".join(tokens(BASE)[:10]) + "   ", "short_line"),
        ("", "short_line"),
        (with_token(8, "abc"), "bad_status"),
        (with_token(8, "2OO"), "bad_status"),
        (with_token(8, "-"), "bad_status"),
        (with_token(9, "-"), "bad_bytes"),
        (with_token(9, "3000000000"), "bad_bytes"),
        (with_token(5, ""), "bad_field"),
        (with_token(10, '"'), "bad_field"),
        (with_token(3, "[junk"), "bad_time"),
        (with_token(3, "["), "bad_time"),
        (with_token(3, "[32/Jan/2012:00:25:56"), "bad_time"),
        (with_token(3, "[31/Nov/2025:05:20:05"), "bad_time"),
        (with_token(3, "[-"), "bad_time"),
    ],
)
def test_reject_reasons(spark, line, reason):
    assert parse(spark, [line])[0].reject_reason == reason


def test_rejected_fields_are_null(spark):
    r = parse(spark, [with_token(8, "abc")])[0]
    assert r.ts is None and r.ip is None and r.user_agent is None


def test_defaults_and_kept_fields(spark):
    rows = parse(spark, [with_token(7, ""), with_token(8, ""), with_token(9, ""), with_token(10, '""'), with_token(4, "-0500]")])
    assert rows[0].protocol == "HTTP/1.1"
    assert rows[1].status == 0
    assert rows[2].bytes == 0 and rows[2].from_url == "http://example.com/s?q=1"
    assert rows[3].reject_reason is None and rows[3].from_url == ""
    assert str(rows[4].ts) == "2019-06-17 08:41:09"


def test_agent_with_commas_keeps_columns(spark):
    line = BASE.replace('"Mozilla/5.0 (Windows NT 6.1)"', '"Mozilla/5.0 (KHTML, like Gecko) X"')
    r = parse(spark, [line])[0]
    assert r.user_agent == "Mozilla/5.0(KHTML,likeGecko)X"
    assert r.from_url == "http://example.com/s?q=1"


def test_clock_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = parse(spark, [with_token(3, "[11/Mar/2012:02:30:00")])[0]
        assert str(r.ts) == "2012-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hits_and_rejects_partition_lines(spark):
    lines = [BASE, with_token(8, "abc"), "", with_token(9, "-")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    hits, rejects = split_rejects(parse_access_log(df))
    assert hits.count() + rejects.count() == len(lines)
    assert {r.line_no for r in hits.collect()} == {0}

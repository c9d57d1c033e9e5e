"""Command-line jobs over small text files.  All lines are made up for the test."""

from clicklens.plans import cli, tables
from clicklens.sources import sinks
from clicklens.operators.cleaning import HIT_COLUMNS

LOG = [
    '192.0.2.7 - - [17/Jun/2019:08:41:09 +0800] "GET /a.html?p=2 HTTP/1.1" 200 512 "-" "Mozilla/5.0 (KHTML, like Gecko)"',
    '192.0.2.8 - - [17/Jun/2019:08:43:30 +0800] "GET / HTTP/1.1" 304 - "-" "Opera/9.80 (Windows NT 5.1)"',
    "garbage",
]

CLEANED = [
    "2019-06-17 08:41:09,192.0.2.7,GET,HTTP/1.1,200,512,Mozilla/5.0(WindowsNT10.0;rv:60),/,-",
    "2019-06-17 08:41:12,192.0.2.7,GET,HTTP/1.1,200,512,Mozilla/5.0(KHTML,likeGecko),/,-",
    "null,192.0.2.7,GET,HTTP/1.1,200,512,X/1,/,",
]


def test_clean_job(spark, tmp_path):
    src = tmp_path / "access.log.2019061708"
    src.write_text("\n".join(LOG) + "\n", encoding="utf-8")
    lines = cli.read_lines(spark, str(src))
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3]
    counts = {r.reject_reason: r.lines for r in tables.clean_lines(lines, str(tmp_path / "out")).collect()}
    assert counts == {"bad_bytes": 1, "short_line": 1}
    schema = spark.read.parquet(str(tmp_path / "out" / "_parsed")).select(*HIT_COLUMNS).schema
    hits = sinks.read_delimited(spark, str(tmp_path / "out" / "hits"), schema).collect()
    assert len(hits) == 1 and hits[0].user_agent == "Mozilla/5.0(KHTML,likeGecko)"


def test_hit_detail_job(spark, tmp_path):
    src = tmp_path / "part-m-00000"
    src.write_text("\n".join(CLEANED) + "\n", encoding="utf-8")
    reasons = {r.reason: r.rows for r in tables.write_hit_detail(cli.read_lines(spark, str(src)), str(tmp_path / "out")).collect()}
    assert reasons == {"wrong_field_count": 1, "bad_time": 1}
    detail = spark.read.text(str(tmp_path / "out" / "detail")).collect()
    assert [r.value for r in detail] == ["192.0.2.7,/,未知,2019,06,17,08,41,Mozilla,Windows"]

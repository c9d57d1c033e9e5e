"""Reports over a small detail, and the sinks' round trips."""

from glob import glob

from pyspark.sql import functions as F

from clicklens.operators import detail as detail_ops, reports
from clicklens.plans import warehouse
from clicklens.sources import sinks

COLS = "remote_addr STRING, remote_user STRING, year STRING, month STRING, day STRING, hour STRING, " \
       "http_referer STRING, ref_host STRING, browser STRING, datestr STRING"


def detail(spark, rows):
    return spark.createDataFrame(rows, COLS)


def row(addr, user, hour, ref="-", host=None, day="04", browser="Mozilla"):
    return (addr, user, "2012", "01", day, hour, ref, host, browser, f"2012-01-{day}")


def test_daily_counts(spark):
    d = detail(spark, [row("a", "s1", "00"), row("a", "s1", "01"), row("a", "s2", "01")])
    assert [r.pvs for r in reports.pvs_by_day(d).collect()] == [3]
    dims = reports.dim_time(d)
    assert [r.pvs for r in reports.pvs_by_day(d, dims).collect()] == [3]
    assert reports.daily_visitors(d).collect()[0].uv == 2
    assert reports.daily_ips(d).collect()[0].ip == 1
    assert sum(r.pvs for r in reports.pvs_by_hour(d).collect()) == 3


def test_avg_pvs_and_null_sessions(spark):
    d = detail(spark, [row("a", "s1", "00"), row("b", "s2", "00"), row("b", "s2", "01")])
    assert reports.avg_pvs_per_visitor(d).collect()[0].avgpv == 1.5
    with_null = detail(spark, [row("a", None, "00"), row("a", "s1", "00")])
    assert reports.avg_pvs_per_visitor(with_null).collect()[0].avgpv == 2.0
    assert reports.daily_visitors(with_null).collect()[0].uv == 2


def test_referer_hour_rows_and_order(spark):
    d = detail(spark, [
        row("a", "s", "05", "http://h.example/s?q=1", "h.example"),
        row("a", "s", "05", "http://h.example/s?q=2", "h.example"),
        row("a", "s", "05", "http://h.example/s?q=2", "h.example"),
        row("a", "s", "02", "/rel", None),
        row("a", "s", "01", "http://g.example/", "g.example"),
    ])
    out = reports.pvs_by_referer_hour(d).collect()
    assert [(r.referer_url, r.hour, r.pv_referer_cnt) for r in out] == [
        ("http://g.example/", "01", 1), ("http://h.example/s", "05", 2), ("http://h.example/s", "05", 1),
    ]
    merged = reports.pvs_by_referer_hour(d, merge_queries=True)
    assert sorted(r.pv_referer_cnt for r in merged.collect()) == [1, 3]


def test_browser_report_order(spark):
    d = detail(spark, [row("a", "s", "00", browser="B"), row("a", "s", "00", browser="A"), row("a", "s", "00", browser="B")])
    assert [(r.pvs, r.browser) for r in reports.pvs_by_browser(d).collect()] == [(2, "B"), (1, "A")]


def test_partition_rewrite_keeps_other_days(spark, tmp_path):
    path = str(tmp_path / "detail")
    d = detail(spark, [row("a", "s", "00", day="04"), row("b", "s", "00", day="05")])
    sinks.write_partitions(d, path)
    sinks.write_partitions(detail(spark, [row("c", "s", "00", day="05"), row("d", "s", "01", day="05")]), path)
    back = sinks.read_partitions(spark, path, schema=d.schema)
    assert sorted((r.datestr, r.remote_addr) for r in back.collect()) == [
        ("2012-01-04", "a"), ("2012-01-05", "c"), ("2012-01-05", "d"),
    ]
    pruned = sinks.read_partitions(spark, path, schema=d.schema, days=["2012-01-04"])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(datestr" in plan and pruned.count() == 1


def test_small_dates_get_one_file_however_many_tasks_hold_their_rows(spark, tmp_path):
    ranges = spark.createDataFrame([], "ip_start bigint, ip_end bigint, province string, city string")
    times = "timestamp_ntz'2025-11-03 10:00:00' + make_interval(0, 0, 0, cast(id % 3 as int)) as ts"
    fields = "'GET' as method, 'HTTP/1.1' as protocol, 200 as status, 1 as bytes, 'a/1' as user_agent, '/' as request_url, '-' as from_url"

    def hits(first, last):
        lines = spark.range(first, last, 1, 8).selectExpr("'f' as source_file", "id as line_no", times, "concat('10.0.0.', id) as ip")
        return lines.selectExpr("*", *fields.split(", "))

    root = str(tmp_path)
    warehouse.write_detail(detail_ops.weblog_detail(detail_ops.pageviews(detail_ops.without_visits(hits(0, 40))), ranges), root)
    assert len(warehouse.add_to_detail(hits(40, 80), ranges, root)) == 3
    for day in ("2025-11-03", "2025-11-04", "2025-11-05"):
        assert len(glob(f"{root}/{warehouse.DETAIL_TABLE}/datestr={day}/*.parquet")) == 1
    assert spark.read.parquet(f"{root}/{warehouse.DETAIL_TABLE}").count() == 80


def test_delimited_round_trip(spark, tmp_path):
    path = str(tmp_path / "text")
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None), (4, "01")], "k INT, v STRING")
    sinks.export_delimited(df, path, sep=",", quote_empty=True)
    back = sinks.read_delimited(spark, path, df.schema, sep=",")
    assert sorted(back.collect()) == sorted(df.collect())
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ['1,"a,b"', '2,""', "3,\\N", "4,01"]
    plain = str(tmp_path / "plain")
    sinks.export_delimited(df, plain, sep="\t")
    assert sorted(r.value for r in spark.read.text(plain).collect()) == ["1\ta,b", "2\t", "3\t\\N", "4\t01"]
    hive = str(tmp_path / "hive")
    sinks.export_delimited(df.where(F.col("k") == 4), hive, sep=sinks.HIVE_SEPARATOR)
    assert spark.read.text(hive).collect()[0].value == "4\x0101"


def test_members_are_looked_up_without_shuffling_the_detail(spark):
    d = detail(spark, [row("a", "s1", "00"), row("b", "s2", "01", browser="Opera"), row("c", "s3", "01", browser=None)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = reports.join_dimension(d, d.select("browser").where("browser is null or browser = 'Opera'"), ["browser"])
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert [r.remote_addr for r in kept.collect()] == ["b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

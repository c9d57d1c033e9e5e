"""Cases in which data was once lost or changed.  All rows are made up for the test."""

from pyspark.sql import functions as F

from clicklens.functions import urls
from clicklens.functions.timeparts import hour_of, time_parts
from clicklens.plans import incremental, jobs
from clicklens.sources import sinks


def test_ingest_keeps_lines_that_arrive_before_a_future_stop(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    log = jobs.access_log(spark, base)
    root = str(tmp_path / "ingest")
    early = log.where(F.col("ingested_at") < jobs.default_cutoff(spark, base))
    incremental.ingest_once(early, root, stop_at="2100-01-01 00:00:00")
    incremental.ingest_once(log, root)
    keys = ["source_file", "line_no"]
    stored = incremental.accumulated_hits(spark, root).select(keys)
    expected = jobs.hits(spark, base).select(keys)
    assert stored.count() == expected.count()
    assert expected.exceptAll(stored).isEmpty()


def test_export_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([("  a ", 1), ("b\t", 2), ("", 3), (None, 4)], "name STRING, n INT")
    sinks.export_delimited(df, str(tmp_path / "out"), quote_empty=True)
    back = sinks.read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [("  a ", 1), ("b\t", 2), ("", 3), (None, 4)]


def test_clock_times_keep_their_hour_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2031-03-09 02:30:05",)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("ts"))
        row = df.select(time_parts(F.col("ts"))["timestr"].alias("t"), hour_of(F.col("ts")).cast("string").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.t, row.h) == ("02:30:05", "2031-03-09 02:00:00")


def test_referer_path_of_an_ipv6_host(spark):
    df = spark.createDataFrame([("http://[2001:db8::5]:81/x/y?z",), ("http://a/[b]",)], "v STRING")
    assert [r[0] for r in df.select(urls.referer_path(F.col("v"))).collect()] == ["/x/y", "未知"]


def test_reports_without_visits_form_none(spark, data_dir):
    for name in ("pvs_by_hour", "pvs_by_browser", "daily_ips", "top_pages_daily", "broken_links_daily"):
        plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "_s_bucket" not in plan and "Join" not in plan, name


def test_detail_for_members_never_multiplies_rows(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    detail = jobs.weblog_detail(spark, base)
    twice = detail.select("year", "month", "day").unionByName(detail.select("year", "month", "day"))
    assert jobs.detail_for_members(spark, base, time=twice, root=str(tmp_path / "a")).count() == detail.count()
    linux = spark.createDataFrame([("linux",), ("linux",), (None,)], "os STRING")
    kept = jobs.detail_for_members(spark, base, os=linux, root=str(tmp_path / "b"))
    assert kept.count() == detail.where("os = 'linux'").count() > 0
    assert jobs.detail_for_members(spark, base, os=linux.limit(0), root=str(tmp_path / "c")).isEmpty()

"""Laws that hold over the test tables (TEST_DATA_DIR/sf0.01)."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import reports
from clicklens.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_hits_and_rejects_partition_distinct_lines(spark, base):
    lines = jobs.access_log(spark, base).select("source_file", "line_no").distinct().count()
    hits = jobs.hits(spark, base)
    rejects = jobs.access_log_rejects(spark, base)
    assert hits.count() + rejects.count() == lines
    assert hits.join(rejects, ["source_file", "line_no"]).count() == 0
    assert hits.select("source_file", "line_no").distinct().count() == hits.count()


def test_detail_keeps_one_row_per_hit_and_reports_sum(spark, base):
    detail = jobs.weblog_detail(spark, base).cache()
    n = detail.count()
    assert n == jobs.hits(spark, base).count()
    assert (detail.groupBy("source_file", "line_no").count().where("count > 1").count()) == 0
    for fn in (reports.pvs_by_hour, reports.pvs_by_day, reports.pvs_by_browser, reports.pvs_by_os, reports.pvs_by_region):
        assert fn(detail).agg(F.sum("pvs")).collect()[0][0] == n
    day = ["year", "month", "day"]
    joined = reports.daily_ips(detail).join(reports.daily_visitors(detail), day).join(reports.pvs_by_day(detail), day)
    assert joined.where("ip > uv or uv > pvs").count() == 0


def test_geo_lookup_keeps_rows(spark, base):
    located = jobs.geo_lookup(spark, base)
    assert located.count() == jobs.hits(spark, base).count()


def test_sessions_by_agent_are_finer(spark, base):
    by_ip = jobs.sessionize_hits(spark, base).select("session").distinct().count()
    by_agent = jobs.sessionize_by_address_and_agent(spark, base).select("session").distinct().count()
    assert by_agent >= by_ip


def test_visits_laws(spark, base):
    v = jobs.sessionized(spark, base)
    per = v.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), F.max("step").alias("mx"), F.count_distinct("step").alias("d"),
        F.sum("stay_seconds").alias("stays"),
        F.timestamp_diff("SECOND", F.min("ts"), F.max("ts")).alias("span"),
    )
    assert per.where("n != mx or n != d or coalesce(stays, 0) != span").count() == 0


def test_gap_sweep_is_monotone(spark, base):
    rows = jobs.session_gap_sweep(spark, base).orderBy("gap_seconds").collect()
    counts = [r.sessions for r in rows]
    assert counts == sorted(counts, reverse=True)
    at_1800 = [r.sessions for r in rows if r.gap_seconds == 1800][0]
    assert at_1800 == jobs.sessionize_hits(spark, base).select("session").distinct().count()


def test_funnel_and_probabilities(spark, base):
    f = [r.sessions for r in jobs.page_funnel(spark, base).orderBy("step").collect()]
    assert f == sorted(f, reverse=True)
    probs = jobs.next_page_probabilities(spark, base).groupBy("from_page").agg(F.sum("probability").alias("p"))
    assert probs.where(F.abs(F.col("p") - 1) > 1e-9).count() == 0


def test_warehouse_rerun_is_stable(spark, base, tmp_path):
    root = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in jobs.warehouse_refresh(spark, base, root).collect()}
    second = {r.table_name: r.row_count for r in jobs.warehouse_refresh(spark, base, root).collect()}
    assert first == second
    assert first["weblog_detail"] == jobs.hits(spark, base).count()


def test_rerun_late_dates_equals_full_build(spark, base, tmp_path):
    got = {r.datestr: r.rows for r in jobs.rerun_late_dates(spark, base, root=str(tmp_path / "late")).collect()}
    want = {r.datestr: r["count"] for r in jobs.weblog_detail(spark, base).groupBy("datestr").count().collect()}
    assert got == want


def test_resume_ingest_equals_batch_clean(spark, base, tmp_path):
    got = jobs.resume_log_ingest(spark, base, root=str(tmp_path / "ingest"))
    want = jobs.hits(spark, base)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0

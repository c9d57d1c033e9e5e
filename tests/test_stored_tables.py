"""Jobs that store their results: what is stored, and that running them again changes nothing."""

import hashlib
import hmac
from datetime import date
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens.operators import addresses, cleaning, reports, sharing
from clicklens.operators.sessions import sessionize
from clicklens.plans import jobs, tables, warehouse
from clicklens.sources import sinks

REPORTS = {
    "dim_os": "dim_os", "dim_region": "dim_region", "pvs_by_hour": "dw_pvs_hour", "pvs_by_browser": "dw_pvs_browser",
    "pvs_by_region": "dw_pvs_region", "daily_visitors": "dw_uv", "pvs_by_referer_hour": "dw_pvs_referer_h",
}


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_replace_their_table_and_keep_their_order(spark, base, tmp_path, name):
    want = getattr(jobs, name)(spark, base).collect()
    for _ in range(2):
        got = getattr(tables, name)(spark, base, root=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/{REPORTS[name]}")
    assert sorted(stored.collect()) == sorted(want)
    ordered = name in ("pvs_by_browser", "pvs_by_region")
    assert got.collect() == want if ordered else sorted(got.collect()) == sorted(want)


def test_cleaned_hits_are_stored_as_text_beside_a_quarantine(spark, base, tmp_path):
    got = tables.clean_access_log(spark, base, root=str(tmp_path))
    want = jobs.hits(spark, base)
    assert same(got, want)
    assert same(sinks.read_delimited(spark, f"{tmp_path}/hits", want.schema), want)
    assert same(spark.read.parquet(f"{tmp_path}/quarantine"), cleaning.rejected_lines(jobs.access_log(spark, base)))


def test_hit_detail_is_stored_as_text(spark, base, tmp_path):
    got = tables.hit_detail_export(spark, base, root=str(tmp_path)).drop("source_file", "line_no")
    assert same(got, jobs.hit_detail_from_cleaned(spark, base).drop("source_file", "line_no"))
    assert same(sinks.read_delimited(spark, f"{tmp_path}/detail", got.schema), got)


@pytest.mark.parametrize("name,job,folder", [
    ("load_visit_files", jobs.visit_pageviews, "pageviews"),
    ("build_weblog_detail", jobs.weblog_detail, "weblog_detail"),
    ("weblog_detail_from_visits", jobs.weblog_detail_from_visits, "weblog_detail"),
])
def test_details_are_stored_by_date(spark, base, tmp_path, name, job, folder):
    for _ in range(2):
        got = getattr(tables, name)(spark, base, root=str(tmp_path))
    assert same(got, job(spark, base))
    assert all(p.name.startswith(("datestr=", "_", ".")) for p in (tmp_path / folder).iterdir())


def test_skipped_range_lines_are_kept(spark, base, tmp_path):
    ranges = tables.load_ip_ranges(spark, base, root=str(tmp_path))
    skipped = spark.read.parquet(f"{tmp_path}/ip_ranges_skipped")
    assert skipped.count() > 0
    assert ranges.count() + skipped.count() == spark.read.parquet(f"{base}/ip_range_lines.parquet").count()


def test_backfill_forms_visits_over_log_and_archive(spark, base, tmp_path):
    got = tables.backfill_cleaned_hits(spark, base, root=str(tmp_path)).cache()
    columns = ["source", "source_file", "line_no", "ip", "ts"]
    both = jobs.hits(spark, base).withColumn("source", F.lit("log")).select(columns).unionByName(
        jobs.read_cleaned_hits(spark, base).withColumn("source", F.lit("archive")).select(columns)
    )
    want = sessionize(both, tiebreak=("source", "source_file", "line_no")).select("source", "source_file", "line_no", "session")
    assert same(got.select("source", "source_file", "line_no", F.col("remote_user").alias("session")), want)
    log_rows = got.where("source = 'log'").drop("source", "remote_user")
    assert same(log_rows, jobs.weblog_detail(spark, base).drop("remote_user"))
    assert got.where("datestr != daystr OR province IS NULL OR browser IS NULL").isEmpty()


def test_backfilling_again_changes_nothing(spark, base, tmp_path):
    first = sorted(map(str, tables.backfill_cleaned_hits(spark, base, root=str(tmp_path)).collect()))
    again = warehouse.add_to_detail(jobs.read_cleaned_hits(spark, base), jobs.ip_ranges(spark, base), str(tmp_path), source="archive")
    assert again == []
    stored = spark.read.parquet(f"{tmp_path}/weblog_detail").withColumn("datestr", F.col("datestr").cast("string"))
    assert sorted(map(str, stored.collect())) == first


def test_late_lines_give_the_detail_and_reports_of_a_full_build(spark, base, tmp_path):
    jobs.merge_late_report_rows(spark, base, root=str(tmp_path)).collect()
    want = jobs.weblog_detail(spark, base).cache()
    assert same(warehouse.stored_detail(want, str(tmp_path)), want)
    for name, report in reports.REPORTS.items():
        stored = spark.read.parquet(f"{tmp_path}/{reports.REPORT_TABLES[name][0]}")
        assert same(stored, report(want)), name


def test_shareable_detail_hides_addresses_and_keeps_counts(spark, base, tmp_path):
    secret = b"a key made up for this test"
    got = tables.shareable_detail(spark, base, secret=secret, root=str(tmp_path)).cache()
    detail = jobs.weblog_detail(spark, base).cache()
    joined = got.join(detail.select("source_file", "line_no", "remote_addr", "remote_user"), ["source_file", "line_no"])
    assert joined.count() == detail.count() == got.count()
    for r in joined.limit(50).collect():
        assert r.client == hmac.new(secret, f"client {r.remote_addr}".encode(), hashlib.sha256).hexdigest()
        assert r.visit == hmac.new(secret, f"visit {r.remote_user}".encode(), hashlib.sha256).hexdigest()
    assert got.select("client").distinct().count() == detail.select("remote_addr").distinct().count()
    assert not {"remote_addr", "remote_user", "http_referer", "ref_query"} & set(got.columns)


def test_secret_is_not_in_the_plan(spark):
    detail = spark.createDataFrame([("10.0.0.1", "10.0.0.1@x")], "remote_addr STRING, remote_user STRING")
    shared = sharing.shareable_detail(detail, b"\x36" * 64)  # its inner key block would be all zero bytes
    plan = shared._jdf.queryExecution().toString()
    assert "00000000" not in plan and "AAAA" not in plan and "jjjj" not in plan
    with pytest.raises(ValueError):
        sharing.shareable_detail(detail, b"")


def test_late_lines_and_archives_start_from_nothing(spark, base, tmp_path):
    """Every line is late, and the log may be empty when an archive is loaded."""
    early = "2000-01-01 00:00:00"
    want = jobs.weblog_detail(spark, base).cache()
    days = {(r.datestr, r.rows) for r in jobs.rerun_late_dates(spark, base, early, f"{tmp_path}/rerun").collect()}
    assert days == {(r.datestr, r["count"]) for r in want.groupBy("datestr").count().collect()}
    jobs.merge_late_report_rows(spark, base, early, f"{tmp_path}/merge").collect()
    for name in ("pvs_by_region", "daily_visitors", "avg_pvs_per_visitor"):
        stored = spark.read.parquet(f"{tmp_path}/merge/{reports.REPORT_TABLES[name][0]}")
        assert same(stored, reports.REPORTS[name](want)), name
    for table in ("access_log", "hit_lines", "ip_range_lines"):
        lines = spark.read.parquet(f"{base}/{table}.parquet")
        (lines.limit(0) if table == "access_log" else lines).write.parquet(f"{tmp_path}/in/{table}.parquet")
    archived = tables.backfill_cleaned_hits(spark, f"{tmp_path}/in", f"{tmp_path}/archive")
    assert archived.count() == jobs.read_cleaned_hits(spark, base).count() and archived.where("source != 'archive'").isEmpty()


@pytest.mark.parametrize("cutoff", ["2000-01-01 00:00:00", None, "2100-01-01 00:00:00"])
def test_cube_is_the_same_for_every_cutoff_and_gives_all_pageview_reports(spark, base, tmp_path, cutoff):
    cube = tables.traffic_cube(spark, base, cutoff, str(tmp_path)).cache()
    assert same(cube, reports.traffic_cube(jobs.plain_detail(spark, base, "ts", "user_agent", "ip", located=True)))
    if cutoff is None:
        for name in reports.FROM_CUBE:
            assert same(reports.REPORTS[name](cube), getattr(jobs, name)(spark, base)), name
        for name, dimension in reports.DIMENSIONS.items():
            assert same(dimension(cube), getattr(jobs, name)(spark, base)), name


def test_distinct_addresses_of_any_dates(spark, tmp_path):
    """Addresses in odd forms count as written.  All hits are made up for the test."""
    seen = [("03", "10.0.0.1"), ("03", "10.0.0.1"), ("04", "10.0.0.1"), ("04", "010.0.0.1"), ("04", "255.255.255.255"), ("06", "0.0.0.0"),
            ("06", "::1"), ("06", "-"), ("10", "-"), ("10", "10.0.0.256")]
    hits = spark.createDataFrame([(f"2025-11-{day} 10:00:00", ip) for day, ip in seen], "ts string, ip string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    stored = addresses.address_bitmaps(hits)
    ranges = [(date(2025, 11, a), date(2025, 11, b)) for a, b in [(1, 30), (3, 3), (3, 4), (5, 5), (4, 10), (11, 30)]]
    counts = {(r.from_date.day, r.to_date.day): r.ips for r in addresses.addresses_in_ranges(*stored, ranges).collect()}
    assert counts == {(1, 30): 7, (3, 3): 1, (3, 4): 3, (5, 5): 0, (4, 10): 7, (11, 30): 0}
    assert addresses.addresses_in_ranges(*addresses.address_bitmaps(hits.limit(0))).count() == 0


def test_lookup_by_address_reads_few_row_groups(spark, base, tmp_path):
    stored = tables.detail_by_address(jobs.weblog_detail(spark, base), str(tmp_path))
    address = stored.groupBy("remote_addr").count().orderBy("count").first()[0]
    groups = [
        pq.ParquetFile(path).metadata.row_group(i)
        for path in glob(f"{tmp_path}/detail_by_address/*.parquet") for i in range(pq.ParquetFile(path).metadata.num_row_groups)
    ]
    own = [next(c for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "remote_addr").statistics for g in groups]
    assert len(groups) > 3 and sum(s.min <= address <= s.max for s in own) == 1
    found = tables.hits_of_addresses(spark, base, [address, address, "nobody"], str(tmp_path / "again"))
    assert found.count() == stored.where(F.col("remote_addr") == address).count() > 0
    assert "PushedFilters: [In(remote_addr" in found._jdf.queryExecution().executedPlan().toString()

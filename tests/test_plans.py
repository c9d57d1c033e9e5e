"""Physical plans: everything runs in the JVM, joins are hashed, sessions shuffle once."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators.addresses import address_bitmaps
from clicklens.operators.cleaning import rejected_lines
from clicklens.operators.sessions import sessionize
from clicklens.plans import jobs
from clicklens.plans.warehouse import visit_changes
from clicklens.sources.lines import dedupe_lines

JOBS = [
    "parse_access_log", "geo_lookup", "sessionize_hits", "visits_from_hits", "weblog_detail", "pvs_by_hour",
    "pvs_by_referer_hour", "page_transitions", "top_pages_daily", "top_addresses_daily", "referer_paths",
    "search_keywords_daily", "session_gap_sweep", "rolling_7day_ips", "visit_file_checks", "read_cleaned_hits",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_nested_loops(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "NestedLoopJoin", "CartesianProduct"):
        assert marker not in plan, marker


@pytest.mark.parametrize("name", ["pvs_by_hour", "pvs_by_referer_hour", "broken_links_daily", "top_pages_daily", "sessionize_hits"])
def test_lines_are_parsed_once_and_their_text_is_not_shuffled(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("split(rtrim(value") == plan.count("FileScan parquet [source_file")
    shuffled = [line for line in plan.splitlines() if "Aggregate(keys=[source_file" in line]
    assert shuffled and not any("value#" in line or "request_url#" in line and name == "pvs_by_hour" for line in shuffled)


def test_sessions_shuffle_hits_by_client_and_bucket(spark):
    hits = spark.createDataFrame(
        [("f", i, f"10.0.0.{i % 3}", f"2025-11-03 0{i % 9}:00:00") for i in range(30)],
        "source_file STRING, line_no BIGINT, ip STRING, s STRING",
    ).select("source_file", "line_no", "ip", F.col("s").cast("timestamp_ntz").alias("ts"))
    df = sessionize(hits)
    df.collect()
    plan = plan_of(df).split("Initial Plan")[0]  # the executed (final) adaptive plan
    # Hits are shuffled by (client, bucket), never by client alone; only the
    # one-row-per-bucket summary is partitioned by client.
    assert "Exchange hashpartitioning(ip#" in plan and "_s_bucket" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["page_funnel", "page_pair_rules"])
def test_visits_are_formed_once_for_all_steps(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "FileScan" not in plan and "ExistingRDD" in plan


def test_detail_for_dates_reads_only_those_dates(spark, data_dir, tmp_path):
    df = jobs.detail_for_dates(spark, f"{data_dir}/sf0.001", days=["2025-11-04"], root=str(tmp_path / "wh"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(datestr" in plan and "2025-11-04" in plan
    assert {r.datestr for r in df.select("datestr").distinct().collect()} <= {"2025-11-04"}


def test_the_log_is_dealt_out_once_for_repeats_and_visits(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.sessionize_hits(spark, f"{data_dir}/sf0.001")
        df.collect()
        plan = plan_of(df).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One shuffle of the hits, read twice, and two of the summary.
    assert plan.count("- Exchange hashpartitioning") == 3 and plan.count("ReusedExchange") == 1


def test_clusters_read_the_stored_visits(spark, data_dir):
    assert "FileScan" not in plan_of(jobs.session_clusters(spark, f"{data_dir}/sf0.001"))


def test_log_lines_are_shuffled_before_a_task_collects_them(spark, data_dir):
    plan = plan_of(jobs.dedupe_access_log(spark, f"{data_dir}/sf0.001"))
    assert plan.index("partial_count") < plan.index("Exchange hashpartitioning")


def test_only_rejected_lines_are_shuffled_for_the_quarantine(spark):
    # Made-up lines: one accepted, rejected ones delivered again, without text or with another text.
    good = '10.0.0.1 - - [03/Nov/2025:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "Reader/1.0 (Linux)"'
    rows = [("f", 1, good), ("f", 2, "cut"), ("f", 2, "cut"), ("f", 2, "other cut"), ("f", 3, None), (None, None, "cut"), (None, None, "cut")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    rejects = rejected_lines(lines)
    plan = plan_of(rejects)
    assert plan.index("Exchange hashpartitioning(source_file") < plan.index("Generate inline")
    found = sorted(map(tuple, rejects.collect()), key=str)
    assert found == sorted(((*row, "short_line") for row in set(rows[1:])), key=str)


def test_parts_of_log_lines_are_not_merged(spark):
    lines = spark.range(2000).selectExpr("string(id % 7) as source_file", "id as line_no", "string(id) as value")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        rows = dedupe_lines(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == 23 and sum(r["count"] for r in rows) == 2000


def test_addresses_are_shuffled_and_not_their_bitmaps(spark):
    hits = spark.sql("select timestamp_ntz'2025-11-03 10:00:00' as ts, '10.0.0.1' as ip")
    bitmaps, _ = address_bitmaps(hits)
    plan = plan_of(bitmaps)
    assert plan.count("Exchange") == 1 and plan.index("partial_bitmap") < plan.index("Exchange")


def test_visits_that_touch_become_one(spark):
    # Made-up visits: the added one lies between two stored ones of its client; the other client has none.
    rows = "remote_addr string, remote_user string, time_local string"

    def detail(*visits):
        found = [(ip, f"{ip}@2025-11-03 {begin}", f"2025-11-03 {at}") for ip, begin, *times in visits for at in (begin, *times)]
        return spark.createDataFrame(found, rows).withColumn("time_local", F.col("time_local").cast("timestamp_ntz"))

    stored = detail(("a", "10:00:00", "10:20:00"), ("a", "11:10:00"), ("a", "15:00:00"), ("b", "10:00:00"), ("b", "10:10:00"))
    changes = visit_changes(stored, detail(("a", "10:45:00", "10:50:00")))
    first = "a@2025-11-03 10:00:00"
    assert {(r.visit, r.session) for r in changes.collect()} == {("a@2025-11-03 10:45:00", first), ("a@2025-11-03 11:10:00", first)}

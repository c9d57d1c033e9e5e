"""Hits stored by client, against sessions formed over plain hours.  All hits are made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clicklens.operators.sessions import sessionize, with_slices
from clicklens.plans import client_hits, jobs

START = datetime(2025, 11, 3)


def made_hits(spark):
    """One client makes half of all hits within an hour, a fifth of them in one minute."""
    rng = random.Random(6)
    rows = []
    for n in range(4000):
        busy = n % 2 == 0
        second = 7200 + rng.choice([rng.randrange(3600), 1800 + rng.randrange(20)]) if busy else rng.randrange(86400)
        rows.append(("proxy" if busy else f"10.0.0.{rng.randrange(40)}", START + timedelta(seconds=second), "/a", "f", n, f"/p{n % 7}"))
    return spark.createDataFrame(rows, "ip string, ts timestamp_ntz, request_url string, source_file string, line_no long, page string")


def test_busy_hours_are_sliced_and_sessions_stay_the_same(spark):
    hits = made_hits(spark)
    sliced = with_slices(hits, most_hits=100)
    sizes = {r["ip"]: r for r in sliced.groupBy("ip", "slice").count().groupBy("ip").agg(F.max("count").alias("most"), F.count("*").alias("slices")).collect()}
    assert sizes["proxy"].slices >= 20 and sizes["proxy"].most < 200
    assert all(r.slices <= 24 for ip, r in sizes.items() if ip != "proxy")
    got, want = (sessionize(h, gap_seconds=60, carry_next=("page",)).drop("slice") for h in (sliced, hits))
    assert got.count() == 4000 and got.exceptAll(want.select(got.columns)).isEmpty()
    assert with_slices(hits.limit(0)).count() == 0


def test_session_reports_shuffle_no_stored_hits(spark, tmp_path):
    stored = client_hits.store_hits(made_hits(spark), str(tmp_path), most_hits=100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visits = client_hits.sessions(stored, gap_seconds=60)
        plan = visits._jdf.queryExecution().executedPlan().toString()
        # One row per slice travels to its client and back; the hits stay.
        assert plan.count("Exchange") == 2 and plan.count("Bucketed: true") == 2
        want = sessionize(made_hits(spark), gap_seconds=60, carry_next=("page",))
        assert visits.drop("slice").exceptAll(want.select([c for c in visits.columns if c != "slice"])).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_reports_equal_those_of_the_log(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for stored, plain in (
        (client_hits.visits_from_stored_hits, jobs.visits_from_hits), (client_hits.session_summary_from_stored_hits, jobs.session_summary)
    ):
        got, want = stored(spark, base), plain(spark, base)
        assert got.columns == want.columns and got.count() == want.count() and got.exceptAll(want).isEmpty()

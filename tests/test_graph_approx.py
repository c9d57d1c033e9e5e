"""Page graph against plain Python, approximate queries against exact counts."""

from collections import deque

import pytest
from pyspark.sql import functions as F

from clicklens.operators import graph
from clicklens.plans import jobs

# A small made-up move graph with a dangling page (/d), a self move and a cycle.
MOVES = [("/", "/a", 3), ("/", "/b", 1), ("/a", "/b", 2), ("/b", "/", 1), ("/b", "/c", 1), ("/c", "/d", 4),
         ("/a", "/a", 5), ("/x", "/y", 1)]


def transitions(spark):
    return spark.createDataFrame(
        [(a, b, m, 1) for a, b, m in MOVES], "from_page STRING, to_page STRING, moves BIGINT, sessions BIGINT"
    )


def python_page_rank(moves, d=0.85, rounds=500):
    edges = [(a, b, w) for a, b, w in moves if a != b]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    out = {p: sum(w for a, _, w in edges if a == p) for p in nodes}
    r = {p: 1 / n for p in nodes}
    for _ in range(rounds):
        dangling = sum(r[p] for p in nodes if out[p] == 0)
        r = {p: (1 - d) / n + d * (sum(r[a] * w / out[a] for a, b, w in edges if b == p) + dangling / n) for p in nodes}
    return r


def test_page_rank_matches_power_iteration(spark):
    got = {r.page: (r.rank, r.in_moves) for r in graph.page_rank(transitions(spark), tolerance=1e-14).collect()}
    want = python_page_rank(MOVES)
    assert set(got) == set(want)
    assert abs(sum(v for v, _ in got.values()) - 1) < 1e-9
    for p, v in want.items():
        assert got[p][0] == pytest.approx(v, abs=1e-9)
    assert got["/b"][1] == 3 and got["/a"][1] == 3


def python_depths(moves, home="/"):
    edges = {}
    for a, b, _ in moves:
        if a != b:
            edges.setdefault(a, set()).add(b)
    depth = {home: 0}
    todo = deque([home])
    while todo:
        p = todo.popleft()
        for q in edges.get(p, ()):
            if q not in depth:
                depth[q] = depth[p] + 1
                todo.append(q)
    return depth


def test_click_depth_matches_bfs(spark):
    seen = spark.createDataFrame([("/",)], "page STRING")
    got = {r.page: r.depth for r in graph.click_depth(transitions(spark), home_seen=seen).collect()}
    assert got == python_depths(MOVES)
    unseen = spark.createDataFrame([("/a",)], "page STRING")
    assert "/" not in {r.page for r in graph.click_depth(transitions(spark), home_seen=unseen).collect()}


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_daily_ips_within_five_percent(spark, base):
    est = {r.datestr: r.ips_estimate for r in jobs.approx_daily_ips(spark, base).collect()}
    exact = {
        r.d: r.n for r in jobs.hits(spark, base).groupBy(F.date_format("ts", "yyyy-MM-dd").alias("d"))
        .agg(F.count_distinct("ip").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(est[d] > 0 and abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_stay_percentiles_ranks(spark, base):
    visits = jobs.sessionized(spark, base).where(F.col("stay_seconds").isNotNull())
    stays = {}
    for r in visits.select(F.substring_index("request_url", "?", 1).alias("page"), "stay_seconds").collect():
        stays.setdefault(r.page, []).append(r.stay_seconds)
    for r in jobs.approx_stay_percentiles(spark, base).collect():
        values = sorted(stays[r.page])
        assert r.views == len(values) >= 100
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_approx_top_pages_threshold(spark, base):
    hits = jobs.hits(spark, base).select(F.substring_index("request_url", "?", 1).alias("page"))
    total = hits.count()
    exact = {r.page: r["count"] for r in hits.groupBy("page").count().collect()}
    got = {r.page: r.pvs_estimate for r in jobs.approx_top_pages(spark, base).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def hits_from(spark, rows):
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, ip STRING, ts_text STRING, user_agent STRING, request_url STRING, status INT").select(
        "source_file", "line_no", "ip", F.col("ts_text").cast("timestamp_ntz").alias("ts"), "user_agent", "request_url", "status"
    )


def test_forecast_repeats_a_steady_daily_pattern(spark):
    from clicklens.operators.modeling import hourly_traffic_forecast

    rows, n = [], 0
    for day in range(1, 8):
        for hour in range(24):
            for _ in range(1 + hour % 4):  # made-up steady pattern: 1..4 hits per hour
                n += 1
                rows.append(("f", n, "10.0.0.1", f"2025-11-{day:02d} {hour:02d}:10:00", "X/1", "/", 200))
    fc = hourly_traffic_forecast(hits_from(spark, rows)).collect()
    assert len(fc) == 24
    assert [round(r.forecast_pvs, 9) for r in fc] == [float(1 + h % 4) for h in range(24)]
    assert str(fc[0].hour_start) == "2025-11-08 00:00:00"


def test_suspicious_addresses_rank_a_fast_crawler_first(spark):
    from clicklens.operators.modeling import suspicious_addresses

    rows, n = [], 0
    for i in range(300):  # made-up crawler: many pages, one per few seconds
        n += 1
        rows.append(("f", n, "6.6.6.6", f"2025-11-03 10:{i // 20:02d}:{(i * 3) % 60:02d}", "SpiderBot/1.0", f"/thread-{i}.html", 200))
    for u in range(20):  # made-up browsers: a few pages and their static files
        for j in range(3):
            n += 1
            rows.append(("f", n, f"10.0.0.{u}", f"2025-11-03 1{j}:00:00", "Mozilla/5.0(Windows)", f"/forum-{j}.html", 200))
            n += 1
            rows.append(("f", n, f"10.0.0.{u}", f"2025-11-03 1{j}:00:01", "Mozilla/5.0(Windows)", "/static/a.css", 200))
    top = suspicious_addresses(hits_from(spark, rows)).orderBy(F.desc("score")).first()
    assert top.ip == "6.6.6.6"


def test_session_clusters_separate_two_behaviours(spark):
    from clicklens.operators.modeling import session_clusters

    rows, n = [], 0
    for s in range(40):
        long = s % 2 == 0
        for j in range(20 if long else 1):
            n += 1
            rows.append((f"ip{s}@x", n, f"ip{s}", f"2025-11-03 {(3 if long else 15):02d}:{j:02d}:00", "A/1", f"/p{j}", 200))
    visits = hits_from(spark, rows).withColumnRenamed("source_file", "session")
    out = session_clusters(visits, k=2).collect()
    by_len = {}
    for r in out:
        by_len.setdefault(r.hits, set()).add(r.cluster)
    assert len(by_len[20]) == 1 and len(by_len[1]) == 1 and by_len[20] != by_len[1]

"""Range join, range-file validation and sessions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.operators.geo import OverlappingRangesError, load_ip_ranges, with_geo
from clicklens.operators.sessions import epoch_seconds, neighbor_gaps, sessionize


def dotted(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def ranges_df(spark, rows):
    return spark.createDataFrame(rows, "ip_start BIGINT, ip_end BIGINT, province STRING, city STRING")


@pytest.mark.parametrize("shift", [16, 4])
def test_range_join(spark, shift):
    ranges = ranges_df(spark, [(10, 19, "P1", "C1"), (30, 70000, "P2", "C2")])
    addrs = [dotted(n) for n in (9, 10, 19, 20, 65536, 70000, 70001)] + ["::1", "1.2.3", "1.2.3.999", None, "001.002.003.004"]
    hits = spark.createDataFrame([(i, a) for i, a in enumerate(addrs)], "id INT, ip STRING")
    out = {r.id: (r.province, r.ip_number) for r in with_geo(hits, ranges, shift=shift, keep_number=True).collect()}
    got = [out[i][0] for i in range(len(addrs))]
    assert got == ["未知", "P1", "P1", "未知", "P2", "P2", "未知", "未知", "未知", "未知", "未知", "未知"]
    assert out[11][1] == 16909060


def test_range_join_without_broadcast(spark):
    ranges = ranges_df(spark, [(10, 19, "P1", "C1"), (30, 70000, "P2", "C2")])
    hits = spark.createDataFrame([(dotted(n),) for n in (9, 10, 65536, 70001)], "ip STRING")
    out = [r.province for r in with_geo(hits, ranges, broadcast_rows=0).orderBy(F.col("ip")).collect()]
    assert sorted(out) == sorted(["未知", "P1", "P2", "未知"])


def test_range_join_plans_a_hash_join(spark):
    ranges = ranges_df(spark, [(10, 19, "P1", "C1")])
    hits = spark.createDataFrame([("0.0.0.10",)], "ip STRING")
    plan = with_geo(hits, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan


def test_range_file_validation(spark):
    # Made-up range lines: header, short, non-numeric, CR ending, empty.
    lines = ["# header", "1|x|10|19|c|a|P1|C1|i|9", "2|x|30|40|c|a|P2", "3|x|50|0x1|c|a|P|C|i|9",
             "4|x|60|70|c|a|P3| C3 |i|9\r", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    ranges, skipped = load_ip_ranges(df)
    assert sorted((r.ip_start, r.city) for r in ranges.collect()) == [(10, "C1"), (60, " C3 ")]
    assert skipped.count() == 4


def test_overlapping_ranges_fail(spark):
    lines = ["1|x|10|100|c|a|P1|C1", "2|x|20|30|c|a|P2|C2", "3|x|200|300|c|a|P3|C3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no BIGINT, value STRING")
    with pytest.raises(OverlappingRangesError):
        load_ip_ranges(df)


def hits_at(spark, rows):
    return spark.createDataFrame(
        [(f"f{i}", i, ip, s) for i, (ip, s) in enumerate(rows)], "source_file STRING, line_no BIGINT, ip STRING, s STRING"
    ).select("source_file", "line_no", "ip", F.col("s").cast("timestamp_ntz").alias("ts"))


def test_session_rules(spark):
    rows = [("a", "2025-11-03 00:00:00"), ("a", "2025-11-03 00:30:00"), ("a", "2025-11-03 01:30:01"),
            ("a", "2025-11-03 01:30:01"), ("b", "2025-11-03 23:50:00"), ("b", "2025-11-04 00:10:00")]
    out = sessionize(hits_at(spark, rows), bucket_seconds=600).orderBy("line_no").collect()
    assert [r.session for r in out] == [
        "a@2025-11-03 00:00:00", "a@2025-11-03 00:00:00", "a@2025-11-03 01:30:01", "a@2025-11-03 01:30:01",
        "b@2025-11-03 23:50:00", "b@2025-11-03 23:50:00",
    ]
    assert [r.step for r in out] == [1, 2, 1, 2, 1, 2]
    assert [r.stay_seconds for r in out] == [1800, None, 0, None, 1200, None]


def brute_force(hits, gap):
    w = Window.partitionBy("ip").orderBy("ts", "source_file", "line_no")
    b = hits.withColumn("secs", epoch_seconds(F.col("ts")))
    b = b.withColumn("new", F.coalesce(F.col("secs") - F.lag("secs").over(w) > gap, F.lit(True)))
    b = b.withColumn("grp", F.sum(F.col("new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    w2 = Window.partitionBy("ip", "grp").orderBy("ts", "source_file", "line_no")
    return b.select(
        "source_file", "line_no",
        F.concat_ws("@", "ip", F.date_format(F.min("ts").over(Window.partitionBy("ip", "grp")), "yyyy-MM-dd HH:mm:ss")).alias("session"),
        F.row_number().over(w2).cast("int").alias("step"),
        (F.lead("secs").over(w2) - F.col("secs")).alias("stay_seconds"),
    )


@pytest.mark.parametrize("bucket", [60, 600, 3600, 10**7])
def test_sessions_match_brute_force_with_a_hot_client(spark, bucket):
    rnd = random.Random(bucket)
    rows = []
    for _ in range(600):  # one busy client holds half the hits
        ip = "hot" if rnd.random() < 0.5 else f"c{rnd.randrange(20)}"
        rows.append((ip, f"2025-11-0{rnd.randrange(3, 5)} {rnd.randrange(24):02d}:{rnd.randrange(60):02d}:{rnd.randrange(0, 60, 15):02d}"))
    hits = hits_at(spark, rows)
    got = sessionize(hits, gap_seconds=900, bucket_seconds=bucket).select("source_file", "line_no", "session", "step", "stay_seconds")
    want = brute_force(hits, 900)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_next_value_and_gaps(spark):
    rows = [("a", "2025-11-03 00:00:00"), ("a", "2025-11-03 00:50:00"), ("a", "2025-11-03 02:00:00")]
    hits = hits_at(spark, rows).withColumn("page", F.concat(F.lit("/p"), F.col("line_no").cast("string")))
    g = neighbor_gaps(hits, bucket_seconds=600, carry_next=("page",)).orderBy("line_no").collect()
    assert [r.gap_before for r in g] == [None, 3000, 4200]
    assert [r.next_page for r in g] == ["/p1", "/p2", None]

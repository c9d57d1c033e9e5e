"""Erasing client addresses leaves the warehouse that the log without their lines gives.  All lines are made up for the test."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import cleaning, reports
from clicklens.plans import warehouse

TABLES = [*reports.DIMENSIONS, *[table for table, _ in reports.REPORT_TABLES.values()]]


def line(ip, day, minute, agent="Reader/1.0 (Linux)", page="/a", referer="http://site.example/x"):
    return f'{ip} - - [{day:02d}/Nov/2025:10:{minute:02d}:00 +0000] "GET {page} HTTP/1.1" 200 5 "{referer}" "{agent}"'


@pytest.fixture(scope="module")
def log(spark):
    values = [
        line("10.0.0.1", 3, 0), line("10.0.0.2", 3, 1, "Other/2.0 (Windows)"), line("10.0.0.1", 3, 5, page="/b"),
        line("10.0.0.2", 4, 2), line("10.0.0.20", 5, 2), line("10.0.0.2", 5, 3, referer="-"), line("10.0.0.1", 6, 3),
        "10.0.0.2 cut", "10.0.0.2", "10.0.0.20 cut", "",
    ]
    rows = [("edge-0001/access.log.2025110310", i, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "source_file STRING, line_no LONG, value STRING")
    return df.select("source_file", "line_no", F.lit("2025-11-07 00:00:00").cast("timestamp_ntz").alias("ingested_at"), "value")


@pytest.fixture(scope="module")
def ranges(spark):
    rows = [(167772161, 167772161, "P1", "C1"), (167772162, 167772162, "P2", "C2")]
    return spark.createDataFrame(rows, "ip_start LONG, ip_end LONG, province STRING, city STRING")


def build(log, ranges, root):
    warehouse.warehouse_refresh(log, ranges, root)
    warehouse.replaced_table(cleaning.rejected_lines(log), root, warehouse.REJECTS_TABLE)
    return warehouse.stored_detail(warehouse.detail_from_log(log, ranges), root)


def contents(spark, detail, root):
    found = {name: sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) for name in [*TABLES, warehouse.REJECTS_TABLE]}
    return found | {"detail": sorted(map(str, warehouse.stored_detail(detail, root).collect()))}


def test_erasing_equals_a_build_without_the_lines(spark, log, ranges, tmp_path):
    erased, plain = f"{tmp_path}/erased", f"{tmp_path}/plain"
    detail = build(log, ranges, erased)
    all_rows = contents(spark, detail, erased)
    for nothing in ([], ["10.0.0", "10.0.0.3"]):
        counts = warehouse.erase_addresses(detail, erased, nothing).collect()
        assert len(counts) == 15 and all(r.rows_before == r.rows_after for r in counts)
        assert contents(spark, detail, erased) == all_rows

    counts = {r.table_name: (r.rows_before, r.rows_after) for r in warehouse.erase_addresses(detail, erased, ["10.0.0.2"]).collect()}
    assert counts["weblog_detail"] == (7, 4) and counts["rejects"] == (4, 2)
    # Day 4 had hits of the erased address only.
    assert counts["dw_pvs_day"] == (4, 3) and counts["dim_browser"] == (2, 1) and counts["dim_region"] == (3, 2)
    left = log.where(F.substring_index("value", " ", 1) != "10.0.0.2")
    build(left, ranges, plain)
    assert contents(spark, detail, erased) == contents(spark, detail, plain)
    again = warehouse.erase_addresses(warehouse.stored_detail(detail, erased), erased, ["10.0.0.2"]).collect()
    assert {r.table_name: (r.rows_after, r.rows_after) for r in again} == {k: (v[1], v[1]) for k, v in counts.items()}


def test_erasing_every_client_and_an_empty_warehouse(spark, log, ranges, tmp_path, monkeypatch):
    detail = build(log, ranges, str(tmp_path / "all"))
    counts = warehouse.erase_addresses(detail, str(tmp_path / "all"), ["10.0.0.1", "10.0.0.2", "10.0.0.20", ""]).collect()
    assert {r.rows_after for r in counts} == {0}
    detail = build(log.limit(0), ranges, str(tmp_path / "none"))
    counted, row_counts = [], warehouse.row_counts
    monkeypatch.setattr(warehouse, "row_counts", lambda spark, root, names: counted.extend(names) or row_counts(spark, root, names))
    counts = warehouse.erase_addresses(detail, str(tmp_path / "none"), ["x"]).collect()
    assert len(counts) == 15 and {(r.rows_before, r.rows_after) for r in counts} == {(0, 0)}
    # The search for the addresses counts the rows of the detail, so it isn't read again for that.
    assert set(counted) == {*TABLES, warehouse.REJECTS_TABLE}

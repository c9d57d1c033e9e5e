"""Spark jobs against their plain SQL statements run in DuckDB (sf0.01)."""

import duckdb
import pytest

from clicklens.plans import jobs, tables
from clicklens.plans.plain_sql import PLAIN_SQL

JOB_FOR = {
    "traffic_cube": tables.traffic_cube,
    "ips_by_date_range": tables.ips_by_date_range,
    "hits_of_addresses": tables.hits_of_addresses,
    "clean_access_log": jobs.clean_access_log_rows,
    "load_visit_files": jobs.visit_pageviews,
    "build_weblog_detail": jobs.weblog_detail,
    "hit_detail_export": jobs.hit_detail_from_cleaned,
}
TABLES = ["access_log", "hit_lines", "visit_lines", "ip_range_lines"]


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(PLAIN_SQL))
def test_job_matches_sql(spark, con, data_dir, name):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    df = job(spark, f"{data_dir}/sf0.01")
    got = normalize(tuple(r) for r in df.collect())
    res = con.execute(PLAIN_SQL[name])
    cols = [d[0] for d in res.description]
    want = normalize(res.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want

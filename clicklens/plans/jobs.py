"""Ready-made jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables
(``access_log``, ``hit_lines``, ``visit_lines``, ``ip_range_lines``, each a
Parquet table of lines) and returns a lazy DataFrame.  They compose the
operators of :mod:`clicklens.operators`.  Only small figures reach the
driver (a row count before a broadcast, date bounds, convergence checks),
never rows of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import client, urls
from clicklens.functions.logline import HIT_FIELDS
from clicklens.functions.timeparts import day_of, time_parts
from clicklens.operators import (
    cleaning, detail as detail_ops, geo, graph, journeys, levels, modeling, quality, reports, sequences, shapes, traffic, visits,
)
from clicklens.operators.sessions import SLICE, hits_by_client, sessionize
from clicklens.plans import incremental, warehouse
from clicklens.session import new_work_dir
from clicklens.sources import delimited
from clicklens.sources.lines import LINE_KEY, read_table


# ---- inputs -------------------------------------------------------------------

def access_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, f"{base}/access_log.parquet")


def hits(spark: SparkSession, base: str, *fields: str) -> DataFrame:
    """Accepted hits of the access log, one per distinct line, with all or just some fields."""
    return cleaning.clean_hits(access_log(spark, base), fields=fields or HIT_FIELDS)


def ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    ranges, _ = geo.load_ip_ranges(read_table(spark, f"{base}/ip_range_lines.parquet"))
    return ranges


def sessionized(spark: SparkSession, base: str, *fields: str, keys=("ip",), gap_seconds: int = 1800) -> DataFrame:
    """Hits with page, session, session_start, step, stay_seconds, next_page and the given fields."""
    wanted = ["ts", "request_url", *dict.fromkeys([*keys, *fields])]
    h = hits_by_client(access_log(spark, base), wanted, keys).withColumn("page", urls.page(F.col("request_url")))
    return sessionize(h, keys=keys, gap_seconds=gap_seconds, carry_next=("page",), null_keys=False).drop(SLICE)


def visits_of_hits(spark: SparkSession, base: str, *fields: str, keys=("ip",)) -> DataFrame:
    """Hits with session, session_start, step, stay_seconds and the given fields."""
    return sessionize(hits_by_client(access_log(spark, base), fields, keys), keys, null_keys=False).drop(SLICE)


def weblog_detail(spark: SparkSession, base: str) -> DataFrame:
    """The weblog detail built from raw log lines and the range file."""
    return warehouse.detail_from_log(access_log(spark, base), ip_ranges(spark, base))


def plain_detail(spark: SparkSession, base: str, *fields: str, located: bool = False) -> DataFrame:
    """Detail rows for reports that need no visits, from the given hit fields.

    Other columns are NULL.  Province and city are there only when ``located``.
    """
    ranges = ip_ranges(spark, base) if located else None
    return detail_ops.plain_detail(hits(spark, base, *fields), ranges)


def visit_pageviews(spark: SparkSession, base: str) -> DataFrame:
    pv, _ = delimited.load_visits(read_table(spark, f"{base}/visit_lines.parquet"))
    return pv


# ---- cleaning -----------------------------------------------------------------------

def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    parsed = cleaning.distinct_parsed_lines(access_log(spark, base))
    return parsed.select(*cleaning.HIT_COLUMNS, "reject_reason")


def clean_access_log_rows(spark: SparkSession, base: str) -> DataFrame:
    return hits(spark, base)


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.rejected_lines(access_log(spark, base))


def reject_line_shapes(spark: SparkSession, base: str) -> DataFrame:
    return shapes.reject_line_shapes(access_log_rejects(spark, base))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.reject_reason_counts(access_log(spark, base))


def dedupe_access_log(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedupe_access_log(access_log(spark, base))


def file_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    return quality.file_arrival_lag(access_log(spark, base))


def log_completeness_daily(spark: SparkSession, base: str) -> DataFrame:
    return quality.log_completeness_daily(access_log(spark, base))


def clock_skew_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.clock_skew_lines(hits(spark, base, "ts"))


def read_cleaned_hits(spark: SparkSession, base: str) -> DataFrame:
    h, _ = delimited.read_cleaned_hits(read_table(spark, f"{base}/hit_lines.parquet"))
    return h


def malformed_hit_lines(spark: SparkSession, base: str) -> DataFrame:
    _, bad = delimited.read_cleaned_hits(read_table(spark, f"{base}/hit_lines.parquet"))
    return bad


def load_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return ip_ranges(spark, base)


# ---- enrichment ---------------------------------------------------------------------

def with_time_parts(spark: SparkSession, base: str) -> DataFrame:
    h = hits(spark, base, "ts")
    return h.select(*LINE_KEY, *[c.alias(n) for n, c in time_parts(F.col("ts")).items()])


def classify_clients(spark: SparkSession, base: str) -> DataFrame:
    agents = hits(spark, base, "user_agent").groupBy("user_agent").agg(F.count(F.lit(1)).alias("hits"))
    return client.with_client(agents).select("user_agent", "browser", "os", "hits")


def referer_paths(spark: SparkSession, base: str) -> DataFrame:
    refs = hits(spark, base, "from_url").groupBy("from_url").agg(F.count(F.lit(1)).alias("hits"))
    return refs.select("from_url", urls.referer_path(F.col("from_url")).alias("refer"), "hits")


def referer_parts(spark: SparkSession, base: str) -> DataFrame:
    refs = hits(spark, base, "from_url").groupBy("from_url").agg(F.count(F.lit(1)).alias("hits"))
    parts = urls.referer_parts(F.col("from_url"))
    return refs.select("from_url", *[c.alias(n) for n, c in parts.items()], "hits")


def hit_detail_direct(spark: SparkSession, base: str) -> DataFrame:
    return detail_ops.hit_detail(hits(spark, base, "ip", "ts", "request_url", "from_url", "user_agent"), keep=LINE_KEY)


def hit_detail_from_cleaned(spark: SparkSession, base: str) -> DataFrame:
    return detail_ops.hit_detail(read_cleaned_hits(spark, base), keep=LINE_KEY)


def geo_lookup(spark: SparkSession, base: str) -> DataFrame:
    located = geo.with_geo(hits(spark, base, "ip").select(*LINE_KEY, "ip"), ip_ranges(spark, base), keep_number=True)
    return located.select(*LINE_KEY, "ip", "ip_number", "province", "city")


def unmatched_addresses(spark: SparkSession, base: str) -> DataFrame:
    located = geo.with_geo(hits(spark, base, "ip", "ts").select("ip", "ts"), ip_ranges(spark, base), keep_number=True)
    return quality.unmatched_addresses(located)


# ---- sessions -------------------------------------------------------------------------

def sessionize_hits(spark: SparkSession, base: str) -> DataFrame:
    s = visits_of_hits(spark, base, "ip", "ts")
    return s.select(*LINE_KEY, "ip", "ts", "session")


def sessionize_by_address_and_agent(spark: SparkSession, base: str) -> DataFrame:
    s = visits_of_hits(spark, base, "ip", "user_agent", "ts", keys=("ip", "user_agent"))
    return s.select(*LINE_KEY, "ip", "user_agent", "ts", "session")


def visits_from_hits(spark: SparkSession, base: str) -> DataFrame:
    s = visits_of_hits(spark, base, "ip", "ts")
    return s.select(*LINE_KEY, "session", "step", "stay_seconds", day_of(F.col("ts")).alias("datestr"))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return visits.session_summary(sessionized(spark, base))


def session_summary_by_agent(spark: SparkSession, base: str) -> DataFrame:
    return visits.session_summary_by_agent(hits_by_client(access_log(spark, base), ["ip", "user_agent", "ts", "request_url"]), null_keys=False)


def referer_search_engines_daily(spark: SparkSession, base: str) -> DataFrame:
    return visits.referer_search_engines_daily(visits_of_hits(spark, base, "ip", "ts", "from_url"))


def session_gap_sweep(spark: SparkSession, base: str) -> DataFrame:
    return visits.session_gap_sweep(hits(spark, base, "ip", "ts"))


def entry_pages_daily(spark: SparkSession, base: str) -> DataFrame:
    return visits.entry_pages_daily(sessionized(spark, base))


def exit_pages_daily(spark: SparkSession, base: str) -> DataFrame:
    return visits.exit_pages_daily(sessionized(spark, base))


def bounce_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    return visits.bounce_rate_daily(sessionized(spark, base))


def session_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    return visits.session_length_histogram(sessionized(spark, base))


def session_duration_daily(spark: SparkSession, base: str) -> DataFrame:
    return visits.session_duration_daily(sessionized(spark, base))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_transitions(sessionized(spark, base))


def next_page_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return visits.next_page_probabilities(page_transitions(spark, base))


def page_dwell_time(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_dwell_time(sessionized(spark, base))


def referer_landing_flows(spark: SparkSession, base: str) -> DataFrame:
    return visits.referer_landing_flows(sessionized(spark, base, "from_url"))


def page_funnel(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_funnel(sessionized(spark, base))


def frequent_page_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sequences.frequent_page_sequences(sessionized(spark, base))


def forum_search_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return visits.forum_search_outcomes(visits_of_hits(spark, base, "ip", "ts", "request_url"))


def referer_credit(spark: SparkSession, base: str) -> DataFrame:
    return journeys.referer_credit(visits_of_hits(spark, base, "ip", "ts", "request_url", "from_url"))


def page_pair_rules(spark: SparkSession, base: str) -> DataFrame:
    return visits.page_pair_rules(sessionized(spark, base))


def page_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.page_rank(page_transitions(spark, base))


def click_depth_from_home(spark: SparkSession, base: str) -> DataFrame:
    h = hits(spark, base, "request_url").select(urls.page(F.col("request_url")).alias("page"))
    return graph.click_depth(page_transitions(spark, base), home="/", home_seen=h)


# ---- warehouse: dimensions and reports --------------------------------------------------

def dim_time(spark: SparkSession, base: str) -> DataFrame:
    parts = time_parts(F.col("ts"), ["year", "month", "day", "hour"])
    return hits(spark, base, "ts").select(*[c.alias(n) for n, c in parts.items()]).distinct()


def dim_browser(spark: SparkSession, base: str) -> DataFrame:
    return hits(spark, base, "user_agent").select(client.browser(F.col("user_agent")).alias("browser")).distinct()


def dim_os(spark: SparkSession, base: str) -> DataFrame:
    return hits(spark, base, "user_agent").select(client.operating_system(F.col("user_agent")).alias("os")).distinct()


def dim_region(spark: SparkSession, base: str) -> DataFrame:
    located = geo.with_geo(hits(spark, base, "ip").select("ip"), ip_ranges(spark, base))
    return reports.dim_region(located)


def pvs_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_hour(plain_detail(spark, base, "ts"))


def pvs_by_day(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_day(plain_detail(spark, base, "ts"))


def pvs_by_browser(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_browser(plain_detail(spark, base, "ts", "user_agent"))


def pvs_by_os(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_os(plain_detail(spark, base, "ts", "user_agent"))


def pvs_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_region(plain_detail(spark, base, "ts", "ip", located=True))


def daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_visitors(weblog_detail(spark, base))


def daily_ips(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_ips(plain_detail(spark, base, "ts", "ip"))


def avg_pvs_per_visitor(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_pvs_per_visitor(weblog_detail(spark, base))


def pvs_by_referer_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_referer_hour(plain_detail(spark, base, "ts", "from_url"))


def pvs_by_referer_hour_merged(spark: SparkSession, base: str) -> DataFrame:
    return reports.pvs_by_referer_hour(plain_detail(spark, base, "ts", "from_url"), merge_queries=True)


def weblog_detail_from_visits(spark: SparkSession, base: str) -> DataFrame:
    return detail_ops.weblog_detail(visit_pageviews(spark, base), ip_ranges(spark, base))


def visit_file_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality.visit_file_checks(visit_pageviews(spark, base))


# ---- traffic reports ----------------------------------------------------------------------

def status_codes_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.status_codes_daily(hits(spark, base, "ts", "status"))


def bytes_served_hourly(spark: SparkSession, base: str) -> DataFrame:
    return traffic.bytes_served_hourly(hits(spark, base, "ts", "bytes"))


def static_asset_share_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.static_asset_share_daily(hits(spark, base, "ts", "request_url"))


def crawler_share_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.crawler_share_daily(hits(spark, base, "ts", "ip", "user_agent", "bytes"))


def top_addresses_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_addresses_daily(hits(spark, base, "ts", "ip", "bytes"))


def peak_hour_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.peak_hour_daily(hits(spark, base, "ts"))


def browser_os_cube(spark: SparkSession, base: str) -> DataFrame:
    return traffic.browser_os_cube(hits(spark, base, "user_agent"))


def hourly_change(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hourly_change(hits(spark, base, "ts"))


def traffic_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    return levels.traffic_level_shifts(hourly_change(spark, base))


def hourly_traffic_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hourly_traffic_anomalies(hits(spark, base, "ts"))


def new_vs_returning_ips(spark: SparkSession, base: str) -> DataFrame:
    return traffic.new_vs_returning_ips(hits(spark, base, "ts", "ip"))


def ip_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.ip_retention_cohorts(hits(spark, base, "ts", "ip"))


def rolling_7day_ips(spark: SparkSession, base: str) -> DataFrame:
    return traffic.rolling_7day_ips(hits(spark, base, "ts", "ip"))


def top_pages_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.top_pages_daily(plain_detail(spark, base, "ts", "request_url"))


def thread_views_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.thread_views_daily(hits(spark, base, "ts", "ip", "request_url"))


def referer_hosts_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.referer_hosts_daily(weblog_detail(spark, base))


def search_keywords_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.search_keywords_daily(plain_detail(spark, base, "ts", "from_url"))


def region_rollup_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.region_rollup_daily(plain_detail(spark, base, "ts", "ip", located=True))


def visitors_by_province_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.visitors_by_province_daily(weblog_detail(spark, base))


def broken_links_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic.broken_links_daily(plain_detail(spark, base, "ts", "status", "request_url", "from_url"))


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return traffic.daily_kpis(weblog_detail(spark, base))


# ---- warehouse runs and exports -----------------------------------------------------------
# These write tables.  ``root`` names the warehouse folder; by default a new
# folder under the session's checkpoint folder is used.

def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or new_work_dir(spark, name)


def warehouse_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.warehouse_refresh(access_log(spark, base), ip_ranges(spark, base), _root(spark, root, "warehouse"))


def warehouse_refresh_from_visits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    lines = read_table(spark, f"{base}/visit_lines.parquet")
    return warehouse.warehouse_refresh_from_visits(lines, ip_ranges(spark, base), _root(spark, root, "warehouse"))


def export_reports_delimited(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    root = _root(spark, root, "warehouse")
    warehouse.warehouse_refresh(access_log(spark, base), ip_ranges(spark, base), root).collect()
    return warehouse.export_reports_delimited(root, f"{root}/export", spark)


def build_weblog_detail_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the detail partitioned by date and return it read back."""
    root = _root(spark, root, "warehouse")
    detail = weblog_detail(spark, base)
    return warehouse.write_detail(detail, root, spread=False)


def detail_for_dates(spark: SparkSession, base: str, days: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Detail rows of the given load dates, reading only those partitions.

    By default the dates are the first and last date of the detail.
    """
    stored = build_weblog_detail_table(spark, base, root)
    if days is None:
        bounds = stored.agg(F.min("datestr").alias("lo"), F.max("datestr").alias("hi")).collect()[0]
        days = [d for d in (bounds.lo, bounds.hi) if d is not None]
    return stored.where(F.col("datestr").isin(days))


def detail_for_members(
    spark: SparkSession,
    base: str,
    time: DataFrame | None = None,
    browser: DataFrame | None = None,
    os: DataFrame | None = None,
    region: DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """Detail rows whose values are members of every given dimension table.

    Without any table, the members are all days, the three known operating
    systems and the regions of the latest date.
    """
    detail = build_weblog_detail_table(spark, base, root)
    if time is browser is os is region is None:
        time = reports.dim_time(detail)
        os = spark.createDataFrame([("Windows",), ("macos",), ("linux",)], "os STRING")
        region = detail.join(detail.agg(F.max("datestr").alias("datestr")), "datestr").select("province", "city").distinct()
    members = [(time, ["year", "month", "day"]), (browser, ["browser"]), (os, ["os"]), (region, ["province", "city"])]
    kept = detail
    for table, keys in members:
        if table is not None:
            kept = reports.join_dimension(kept, table, keys)
    return kept.select(detail.columns)


def rerun_late_dates(spark: SparkSession, base: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    cutoff = cutoff or default_cutoff(spark, base)
    return warehouse.rerun_late_dates(access_log(spark, base), ip_ranges(spark, base), _root(spark, root, "rerun"), cutoff)


def merge_late_report_rows(spark: SparkSession, base: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    cutoff = cutoff or default_cutoff(spark, base)
    return warehouse.merge_late_report_rows(access_log(spark, base), ip_ranges(spark, base), _root(spark, root, "merge"), cutoff)


def resume_log_ingest(spark: SparkSession, base: str, stop_at: str | None = None, root: str | None = None) -> DataFrame:
    """Clean by arrival in two runs, stopping at ``stop_at`` and resuming."""
    root = _root(spark, root, "ingest")
    stop_at = stop_at or default_cutoff(spark, base)
    log = access_log(spark, base)
    incremental.ingest_once(log, root, stop_at=stop_at)
    incremental.ingest_once(log, root)
    return incremental.accumulated_hits(spark, root)


def default_cutoff(spark: SparkSession, base: str) -> str:
    """An arrival time splitting the log: the median ``ingested_at``."""
    q = access_log(spark, base).select(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), 0.5).alias("m"))
    micros = q.collect()[0].m
    return spark.range(1).select(F.timestamp_micros(F.lit(micros)).cast("timestamp_ntz").cast("string").alias("c")).collect()[0].c


# ---- approximate counts and models -----------------------------------------------------------

def approx_daily_ips(spark: SparkSession, base: str) -> DataFrame:
    return modeling.approx_daily_ips(hits(spark, base, "ts", "ip"))


def approx_daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    return modeling.approx_daily_visitors(weblog_detail(spark, base))


def approx_stay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return modeling.approx_stay_percentiles(sessionized(spark, base))


def approx_top_pages(spark: SparkSession, base: str) -> DataFrame:
    return modeling.approx_top_pages(hits(spark, base, "request_url"))


def hourly_traffic_forecast(spark: SparkSession, base: str) -> DataFrame:
    return modeling.hourly_traffic_forecast(hits(spark, base, "ts"))


def session_clusters(spark: SparkSession, base: str) -> DataFrame:
    return modeling.session_clusters(sessionized(spark, base))


def suspicious_addresses(spark: SparkSession, base: str) -> DataFrame:
    return modeling.suspicious_addresses(hits(spark, base))


def crawler_sessions_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily visits and pageviews of crawlers, with sessions keyed by address and agent."""
    return visits.crawler_sessions_daily(sessionized(spark, base, keys=("ip", "user_agent")))

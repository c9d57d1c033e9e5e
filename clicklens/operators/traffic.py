"""Daily and hourly traffic reports over cleaned hits or the weblog detail.

Every report is a grouped aggregation with map-side partial aggregation.
Windows run only over already aggregated rows whose count is bounded by the
time span or by a top-k cut, never over raw hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import client, urls
from clicklens.functions.timeparts import day_of, hour_of, time_parts

# Page suffixes that mark a static file rather than a page, lower case.
STATIC_SUFFIXES = [".css", ".js", ".png", ".gif", ".jpg", ".jpeg", ".ico", ".txt"]

# Agent substrings that mark a crawler, matched case-insensitively.
CRAWLER_MARKS = ["bot", "spider", "crawl"]

UNKNOWN_REGION = urls.UNKNOWN


def _n() -> Column:
    return F.count(F.lit(1))


def with_day(hits: DataFrame, ts_col: str = "ts") -> DataFrame:
    return hits.withColumn("datestr", day_of(F.col(ts_col)))


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: str,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Ranking all rows of a group in one task does not scale when a group has
    many rows (all addresses of a day).  Rows are first cut to the top ``k``
    within (group, hash of ``spread_by`` mod ``spread``) sub-groups, then the
    at most ``k * spread`` survivors per group are ranked.  The result is
    exact: every global top-``k`` row is in the top ``k`` of its sub-group.
    """
    group = list(group)
    sub = F.pmod(F.hash(F.col(spread_by)), F.lit(spread))
    w_sub = Window.partitionBy(*group, sub).orderBy(*order)
    survivors = counts.withColumn("_sub", sub).withColumn("_r", F.row_number().over(w_sub)).where(F.col("_r") <= k)
    w = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("_sub", "_r")


def status_codes_daily(hits: DataFrame) -> DataFrame:
    counts = with_day(hits).groupBy("datestr", "status").agg(_n().alias("hits"))
    day_total = F.sum("hits").over(Window.partitionBy("datestr"))
    return counts.withColumn("share", F.col("hits") / day_total).select("datestr", "status", "hits", "share")


def bytes_served_hourly(hits: DataFrame) -> DataFrame:
    parts = time_parts(F.col("ts"), ["daystr", "hour"])
    return (
        hits.withColumns(parts)
        .groupBy("daystr", "hour")
        .agg(_n().alias("hits"), F.sum(F.col("bytes").cast("bigint")).alias("total_bytes"))
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("hits"))
    )


def is_static(page_col: Column) -> Column:
    lowered = F.lower(page_col)
    cond = F.lit(False)
    for suffix in STATIC_SUFFIXES:
        cond = cond | lowered.endswith(suffix)
    return cond


def static_asset_share_daily(hits: DataFrame) -> DataFrame:
    static = is_static(urls.page(F.col("request_url")))
    return (
        with_day(hits)
        .groupBy("datestr")
        .agg(_n().alias("hits"), F.count_if(static).alias("static_hits"))
        .withColumn("static_share", F.col("static_hits") / F.col("hits"))
    )


def is_crawler(agent: Column) -> Column:
    lowered = F.lower(agent)
    cond = F.lit(False)
    for mark in CRAWLER_MARKS:
        cond = cond | lowered.contains(mark)
    return F.coalesce(cond, F.lit(False))


def crawler_share_daily(hits: DataFrame) -> DataFrame:
    crawler = is_crawler(F.col("user_agent"))
    return (
        with_day(hits)
        .groupBy("datestr")
        .agg(
            _n().alias("hits"),
            F.count_if(crawler).alias("crawler_hits"),
            F.count_distinct(F.when(crawler, F.col("ip"))).alias("crawler_ips"),
        )
        .withColumn("crawler_share", F.col("crawler_hits") / F.col("hits"))
        .select("datestr", "hits", "crawler_hits", "crawler_share", "crawler_ips")
    )


def top_addresses_daily(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest addresses per day with their share of the day's hits.

    Day totals come from their own aggregation (one row per day) and are
    joined to the at most ``k`` rows per day that survive the top-k cut.
    """
    dated = with_day(hits)
    counts = dated.groupBy("datestr", "ip").agg(_n().alias("hits"))
    totals = dated.groupBy("datestr").agg(_n().alias("_day_hits"))
    top = top_k_per_group(counts, ["datestr"], [F.desc("hits"), F.asc("ip")], k, spread_by="ip")
    return top.join(totals, "datestr").select(
        "datestr", F.col("rank").cast("int"), "ip", "hits", (F.col("hits") / F.col("_day_hits")).alias("share")
    )


def peak_hour_daily(hits: DataFrame) -> DataFrame:
    counts = (
        with_day(hits).withColumn("hour", F.date_format("ts", "HH"))
        .groupBy("datestr", "hour").agg(_n().alias("pvs"))
    )
    # At most 24 rows per day.
    w = Window.partitionBy("datestr").orderBy(F.desc("pvs"), F.asc("hour"))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("datestr", "hour", "pvs")


def browser_os_cube(hits: DataFrame) -> DataFrame:
    classified = client.with_client(hits)
    return (
        classified.cube("browser", "os")
        .agg(
            _n().alias("pvs"),
            F.grouping("browser").cast("boolean").alias("all_browsers"),
            F.grouping("os").cast("boolean").alias("all_os"),
        )
        .select("browser", "os", "all_browsers", "all_os", "pvs")
    )


def hourly_counts(hits: DataFrame) -> DataFrame:
    """Pageviews per calendar hour start."""
    return hits.groupBy(hour_of(F.col("ts")).alias("hour_start")).agg(_n().alias("pvs"))


def hourly_change(hits: DataFrame) -> DataFrame:
    """Every hour of the observed span, empty hours as 0, with the change."""
    counts = hourly_counts(hits)
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    # One row per hour of the span: bounded by the span, not by the data.
    filled = hours.join(counts, "hour_start", "left").withColumn("pvs", F.coalesce("pvs", F.lit(0)))
    w = Window.orderBy("hour_start")
    return filled.withColumn("prev_pvs", F.lag("pvs").over(w)).withColumn(
        "change", F.col("pvs") - F.col("prev_pvs")
    ).select("hour_start", F.col("pvs").cast("bigint"), F.col("prev_pvs").cast("bigint"), F.col("change").cast("bigint"))


def hourly_traffic_anomalies(hits: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Hours whose pageviews lie over ``threshold`` standard deviations from
    the mean of the same hour of day over the observed dates."""
    counts = hourly_counts(hits)
    span = counts.agg(F.to_date(F.min("hour_start")).alias("lo"), F.to_date(F.max("hour_start")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    # 24 rows per date of the span.
    grid = days.select("d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    grid = grid.select(
        F.make_timestamp_ntz(F.year("d"), F.month("d"), F.dayofmonth("d"), F.col("h"), F.lit(0), F.lit(0)).alias("hour_start"),
        "h",
    )
    filled = grid.join(counts, "hour_start", "left").withColumn("pvs", F.coalesce("pvs", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("h")
    stats = filled.withColumns({
        "mean_pvs": F.avg("pvs").over(w).cast("double"),
        "std_pvs": F.stddev_pop("pvs").over(w).cast("double"),
    })
    flagged = stats.where(
        (F.col("std_pvs") > 0) & (F.abs(F.col("pvs") - F.col("mean_pvs")) > threshold * F.col("std_pvs"))
    )
    return flagged.select(
        "hour_start", "pvs", "mean_pvs", "std_pvs",
        ((F.col("pvs") - F.col("mean_pvs")) / F.col("std_pvs")).alias("z"),
    )


def ip_days(hits: DataFrame) -> DataFrame:
    """Distinct (ip, date) pairs of hits, with the date as DATE."""
    return hits.select("ip", F.to_date(F.col("ts")).alias("d")).distinct()


def new_vs_returning_ips(hits: DataFrame) -> DataFrame:
    pairs = ip_days(hits)
    first = pairs.groupBy("ip").agg(F.min("d").alias("first_d"))
    tagged = pairs.join(first, "ip")
    return (
        tagged.groupBy("d")
        .agg(
            F.count_if(F.col("d") == F.col("first_d")).alias("new_ips"),
            F.count_if(F.col("d") > F.col("first_d")).alias("returning_ips"),
        )
        .select(F.date_format("d", "yyyy-MM-dd").alias("datestr"), "new_ips", "returning_ips")
    )


def ip_retention_cohorts(hits: DataFrame) -> DataFrame:
    pairs = ip_days(hits)
    first = pairs.groupBy("ip").agg(F.min("d").alias("cohort_date"))
    tagged = pairs.join(first, "ip").withColumn("day_offset", F.date_diff("d", "cohort_date"))
    counts = tagged.groupBy("cohort_date", "day_offset").agg(_n().alias("ips"))
    sizes = first.groupBy("cohort_date").agg(_n().alias("size"))
    last = pairs.agg(F.max("d")).collect()[0][0]
    # One row per cohort and day offset: bounded by the number of dates squared.
    grid = sizes.select(
        "cohort_date", "size",
        F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(last), "cohort_date"))).alias("day_offset"),
    )
    return (
        grid.join(counts, ["cohort_date", "day_offset"], "left")
        .withColumn("ips", F.coalesce("ips", F.lit(0)).cast("bigint"))
        .select(
            "cohort_date", F.col("day_offset").cast("int"), "ips",
            (F.col("ips") / F.col("size")).alias("share"),
        )
    )


def rolling_7day_ips(hits: DataFrame, days: int = 7) -> DataFrame:
    """Distinct addresses over the ``days`` days ending on each date.

    Each (ip, date) pair covers the dates from itself up to ``days - 1``
    later, stopping before the ip's next active date; every (ip, date in
    window) is then counted exactly once without a distinct over the
    expanded rows.
    """
    pairs = ip_days(hits)
    w = Window.partitionBy("ip").orderBy("d")  # one row per active date of an ip
    covered = pairs.withColumn("next_d", F.lead("d").over(w)).select(
        "d",
        F.explode(
            F.sequence(
                F.col("d"),
                F.least(F.date_add("d", days - 1), F.coalesce(F.date_sub("next_d", 1), F.date_add("d", days - 1))),
            )
        ).alias("window_end"),
    )
    rolling = covered.groupBy("window_end").agg(_n().alias("ips_7d"))
    daily = pairs.groupBy("d").agg(_n().alias("ips_1d"))
    return daily.join(rolling, daily["d"] == rolling["window_end"], "left").select(
        F.date_format("d", "yyyy-MM-dd").alias("datestr"), "ips_1d", F.col("ips_7d").cast("bigint")
    )


# ---- reports over the weblog detail ---------------------------------------------

def top_pages_daily(detail: DataFrame, k: int = 10) -> DataFrame:
    counts = detail.groupBy("datestr", F.col("request").alias("page")).agg(_n().alias("pvs"))
    top = top_k_per_group(counts, ["datestr"], [F.desc("pvs"), F.asc("page")], k, spread_by="page")
    return top.select("datestr", F.col("rank").cast("int"), "page", "pvs")


def thread_views_daily(hits: DataFrame) -> DataFrame:
    """Daily views and distinct reader addresses of every forum thread.

    Views are first counted per address, so a busy thread is spread over its readers.
    """
    per_reader = (
        hits.select(day_of(F.col("ts")).alias("datestr"), urls.thread(F.col("request_url")).alias("thread"), "ip")
        .where(F.col("thread").isNotNull())
        .groupBy("datestr", "thread", "ip").agg(_n().alias("n"))
    )
    return per_reader.groupBy("datestr", "thread").agg(F.sum("n").alias("views"), _n().alias("readers"))


def referer_hosts_daily(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("ref_host").isNotNull())
        .groupBy("datestr", F.lower("ref_host").alias("host"))
        .agg(_n().alias("pvs"), F.count_distinct("remote_user").alias("sessions"))
    )


def search_keywords_daily(detail: DataFrame) -> DataFrame:
    kw = urls.search_keyword(F.col("ref_query"))
    return (
        detail.where(F.col("ref_query").isNotNull())
        .select("datestr", kw.alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("datestr", "keyword")
        .agg(_n().alias("pvs"))
    )


def region_rollup_daily(detail: DataFrame) -> DataFrame:
    rolled = detail.rollup("datestr", "province", "city").agg(
        _n().alias("pvs"), F.grouping_id("datestr", "province", "city").alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").when(F.col("_gid") == 3, "total")
    return (
        rolled.where(F.col("_gid") < 7)
        .select("datestr", level.alias("level"), "province", "city", "pvs")
    )


def visitors_by_province_daily(detail: DataFrame) -> DataFrame:
    return detail.groupBy("datestr", "province").agg(
        _n().alias("pvs"),
        F.count_distinct("remote_user").alias("sessions"),
        F.count_distinct("remote_addr").alias("ips"),
    )


def broken_links_daily(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("status") == 404)
        .groupBy("datestr", "request", "http_referer")
        .agg(_n().alias("hits"))
    )


def daily_kpis(detail: DataFrame) -> DataFrame:
    """Headline figures per load date."""
    null_user = F.max(F.when(F.col("remote_user").isNull(), 1).otherwise(0))
    return detail.groupBy("datestr").agg(
        _n().alias("pvs"),
        (F.count_distinct("remote_user") + null_user).cast("bigint").alias("uv"),
        F.count_distinct("remote_addr").alias("ips"),
        F.try_divide(_n(), F.count_distinct("remote_user")).cast("double").alias("avgpv"),
        F.sum(F.col("body_bytes_sent").cast("bigint")).alias("bytes"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.count_if(F.col("province") == UNKNOWN_REGION).alias("unknown_region"),
    )

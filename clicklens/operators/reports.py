"""The four dimensions and nine traffic reports of the weblog warehouse.

All read the weblog detail.  Each report is one aggregation with map-side
partial aggregation, so a hot group (one busy hour, one crawler) is combined
before the shuffle.  Distinct counts are a distinct followed by a count, so
a NULL key counts as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import urls

DAY = ["year", "month", "day"]
HOUR = ["year", "month", "day", "hour"]

# The keys of the cube of pageview counts, and the reports that it answers as well as the detail does.
CUBE_KEYS = [*HOUR, "browser", "os", "province", "city"]
FROM_CUBE = ["pvs_by_hour", "pvs_by_day", "pvs_by_browser", "pvs_by_os", "pvs_by_region"]

# Report name → (warehouse table, column order).
REPORT_TABLES = {
    "pvs_by_hour": ("dw_pvs_hour", ["year", "month", "day", "hour", "pvs"]),
    "pvs_by_day": ("dw_pvs_day", ["pvs", "year", "month", "day"]),
    "pvs_by_browser": ("dw_pvs_browser", ["pvs", "browser", "year", "month", "day"]),
    "pvs_by_os": ("dw_pvs_os", ["pvs", "os", "year", "month", "day"]),
    "pvs_by_region": ("dw_pvs_region", ["pvs", "province", "city", "year", "month", "day"]),
    "daily_visitors": ("dw_uv", ["uv", "year", "month", "day"]),
    "daily_ips": ("dw_ip", ["ip", "year", "month", "day"]),
    "avg_pvs_per_visitor": ("dw_avgpv_user_d", ["day", "avgpv"]),
    "pvs_by_referer_hour": (
        "dw_pvs_referer_h",
        ["referer_url", "referer_host", "year", "month", "day", "hour", "pv_referer_cnt"],
    ),
}

# Report tables with a fixed row order; counts come largest first.
REPORT_ORDER = {
    "dw_pvs_browser": ["pvs", "browser", *DAY],
    "dw_pvs_os": ["pvs", "os", *DAY],
    "dw_pvs_region": ["pvs", "province", "city", *DAY],
    "dw_pvs_referer_h": ["hour", "day", "month", "year", "pv_referer_cnt", "referer_url"],
}
LARGEST_FIRST = ["pvs", "pv_referer_cnt"]


# ---- dimensions -------------------------------------------------------------

def dim_time(detail: DataFrame) -> DataFrame:
    """Distinct (year, month, day, hour) with traffic."""
    return detail.select(*HOUR).distinct()


def dim_browser(detail: DataFrame) -> DataFrame:
    return detail.select("browser").distinct()


def dim_os(detail: DataFrame) -> DataFrame:
    return detail.select("os").distinct()


def dim_region(detail: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Distinct (province, city) with a province, optionally for some load dates."""
    d = detail if days is None else detail.where(F.col("datestr").isin(days))
    return d.where(F.col("province").isNotNull()).select("province", "city").distinct()


def join_dimension(detail: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Restrict the fact to the members of a dimension.

    A semi join: it adds no columns and never multiplies rows.  The members
    are distinct values of low-cardinality columns, so they are broadcast.
    Shuffled by such a column, the fact would land in a few tasks.
    """
    return detail.join(F.broadcast(dim.select(*keys).distinct()), keys, "left_semi")


# ---- reports ----------------------------------------------------------------

def _count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pageviews per group: rows of a detail, or the sum of a cube's counts."""
    pvs = F.sum("pvs") if "pvs" in df.columns else F.count(F.lit(1))
    return df.groupBy(*keys).agg(pvs.alias("pvs"))


def traffic_cube(detail: DataFrame) -> DataFrame:
    """Pageview counts that add up to every pageview report, and hold every dimension's members."""
    return _count(detail, CUBE_KEYS)


def pvs_by_hour(detail: DataFrame) -> DataFrame:
    """Pageviews per hour; hours without hits have no row."""
    return _count(detail, HOUR).select(*REPORT_TABLES["pvs_by_hour"][1])


def pvs_by_day(detail: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Pageviews per day, each row counted once."""
    d = detail if dim is None else join_dimension(detail, dim.select(*DAY).distinct(), DAY)
    return _count(d, DAY).select(*REPORT_TABLES["pvs_by_day"][1])


def _ranked(df: DataFrame, group: list[str], name: str) -> DataFrame:
    cols = REPORT_TABLES[name][1]
    return _count(df, group).select(*cols).orderBy(F.desc("pvs"), *group)


def pvs_by_browser(detail: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Daily pageviews per browser, largest first."""
    d = detail if dim is None else join_dimension(detail, dim, ["browser"])
    return _ranked(d, ["browser", *DAY], "pvs_by_browser")


def pvs_by_os(detail: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Daily pageviews per operating system, largest first."""
    d = detail if dim is None else join_dimension(detail, dim, ["os"])
    return _ranked(d, ["os", *DAY], "pvs_by_os")


def pvs_by_region(detail: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Daily pageviews per province and city, largest first."""
    d = detail if dim is None else join_dimension(detail, dim, ["province", "city"])
    return _ranked(d, ["province", "city", *DAY], "pvs_by_region")


def daily_visitors(detail: DataFrame, key: str = "remote_user") -> DataFrame:
    """Distinct sessions per day; a NULL session counts as one value."""
    return (
        detail.select(key, *DAY).distinct()
        .groupBy(*DAY).agg(F.count(F.lit(1)).alias("uv"))
        .select("uv", *DAY)
    )


def daily_ips(detail: DataFrame) -> DataFrame:
    """Distinct client addresses per day, invalid addresses included."""
    return (
        detail.select("remote_addr", *DAY).distinct()
        .groupBy(*DAY).agg(F.count(F.lit(1)).alias("ip"))
        .select("ip", *DAY)
    )


def avg_pvs_per_visitor(detail: DataFrame, key: str = "remote_user") -> DataFrame:
    """Pageviews divided by distinct non-NULL sessions, per load date."""
    per_user = detail.groupBy("datestr", key).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("datestr").agg(
        F.try_divide(F.sum("n"), F.count(key)).cast("double").alias("avgpv")
    ).select(F.col("datestr").alias("day"), "avgpv")


def pvs_by_referer_hour(detail: DataFrame, merge_queries: bool = False) -> DataFrame:
    """Hourly pageviews per referer URL, for referers with a host.

    Groups are the full referer; ``referer_url`` shows it without its query,
    so referers that differ only in query give rows that look alike.  With
    ``merge_queries`` such rows are merged.
    """
    d = detail.where(F.col("ref_host").isNotNull())
    if merge_queries:
        d = d.withColumn("http_referer", urls.page(F.col("http_referer")))
    counted = d.groupBy("http_referer", "ref_host", *HOUR).agg(F.count(F.lit(1)).alias("pv_referer_cnt"))
    out = counted.select(
        urls.page(F.col("http_referer")).alias("referer_url"),
        F.col("ref_host").alias("referer_host"),
        *HOUR,
        "pv_referer_cnt",
    )
    if merge_queries:
        return out
    return out.orderBy("hour", "day", "month", "year", F.desc("pv_referer_cnt"), "referer_url")


REPORTS = {
    "pvs_by_hour": pvs_by_hour,
    "pvs_by_day": pvs_by_day,
    "pvs_by_browser": pvs_by_browser,
    "pvs_by_os": pvs_by_os,
    "pvs_by_region": pvs_by_region,
    "daily_visitors": daily_visitors,
    "daily_ips": daily_ips,
    "avg_pvs_per_visitor": avg_pvs_per_visitor,
    "pvs_by_referer_hour": pvs_by_referer_hour,
}

DIMENSIONS = {
    "dim_time": dim_time,
    "dim_browser": dim_browser,
    "dim_os": dim_os,
    "dim_region": dim_region,
}

# The report that holds all members of each dimension.
DIMENSION_SOURCES = {
    "dim_time": "pvs_by_hour",
    "dim_browser": "pvs_by_browser",
    "dim_os": "pvs_by_os",
    "dim_region": "pvs_by_region",
}


def select_days(df: DataFrame, days: list[str]) -> DataFrame:
    """Restrict a job to given load dates; on a date-partitioned table the
    filter prunes partitions, so only those dates are read."""
    return df.where(F.col("datestr").isin(list(days)))

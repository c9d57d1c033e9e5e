"""Hit detail, pageviews and the weblog detail fact table.

Each is one projection over its input (plus the IP range join for the
weblog detail); none shuffles on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import client, urls
from clicklens.functions.logline import HIT_FIELDS, HIT_TYPES
from clicklens.functions.timeparts import day_of, time_parts
from clicklens.operators.geo import with_geo

HIT_DETAIL_COLUMNS = ["ip", "request_url", "refer", "year", "month", "day", "hour", "min", "browser", "os"]

PAGEVIEW_COLUMNS = [
    "session", "remote_addr", "time_local", "request", "status", "body_bytes_sent",
    "http_referer", "http_user_agent", "step", "stay_seconds", "datestr",
]

WEBLOG_DETAIL_COLUMNS = [
    "remote_addr", "remote_user", "time_local", "daystr", "timestr", "year", "month", "day", "hour",
    "request", "status", "body_bytes_sent", "http_referer", "ref_host", "ref_path", "ref_query",
    "browser", "os", "province", "city", "datestr",
]


def hit_detail(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ten-column hit detail of cleaned hits.

    ``request_url`` is the page (before the first '?'), ``refer`` the
    decoded referer path, time parts are zero-padded text and ``browser``,
    ``os`` classify the agent.  Columns in ``keep`` are carried in front.
    """
    parts = time_parts(F.col("ts"), ["year", "month", "day", "hour", "min"])
    agent = F.col("user_agent")
    cols = {
        "ip": F.col("ip"),
        "request_url": urls.page(F.col("request_url")),
        "refer": urls.referer_path(F.col("from_url")),
        **parts,
        "browser": client.browser(agent),
        "os": client.operating_system(agent),
    }
    return hits.select(*(keep or []), *[c.alias(n) for n, c in cols.items()])


def pageviews(visits: DataFrame) -> DataFrame:
    """Sessionized hits renamed into the pageviews staging layout.

    Input columns: ``session, ip, ts, request_url, status, bytes, from_url,
    user_agent, step, stay_seconds`` and optionally ``datestr`` (the hit's
    date when absent).  Extra key columns listed first are kept.
    """
    datestr = F.col("datestr") if "datestr" in visits.columns else day_of(F.col("ts"))
    return visits.select(
        *[c for c in ("source_file", "line_no") if c in visits.columns],
        "session",
        F.col("ip").alias("remote_addr"),
        F.col("ts").alias("time_local"),
        F.col("request_url").alias("request"),
        "status",
        F.col("bytes").alias("body_bytes_sent"),
        F.col("from_url").alias("http_referer"),
        F.col("user_agent").alias("http_user_agent"),
        "step",
        "stay_seconds",
        datestr.alias("datestr"),
    )


def without_visits(hits: DataFrame) -> DataFrame:
    """Hits with empty visit columns, and NULL for fields that were not read."""
    missing = {c: F.lit(None).cast(HIT_TYPES.get(c, "string")) for c in HIT_FIELDS if c not in hits.columns}
    none = {"session": "string", "step": "int", "stay_seconds": "bigint"}
    return hits.withColumns(missing | {c: F.lit(None).cast(kind) for c, kind in none.items()})


def derived_columns(pv: DataFrame) -> DataFrame:
    """The columns of the weblog detail but for province and city."""
    parts = time_parts(F.col("time_local"), ["daystr", "timestr", "year", "month", "day", "hour"])
    agent = F.col("http_user_agent")
    keys = [c for c in ("source_file", "line_no") if c in pv.columns]
    return pv.select(
        *keys,
        "remote_addr",
        F.col("session").alias("remote_user"),
        "time_local",
        *[c.alias(n) for n, c in parts.items()],
        urls.page(F.col("request")).alias("request"),
        "status",
        "body_bytes_sent",
        "http_referer",
        *[c.alias(n) for n, c in urls.referer_parts(F.col("http_referer")).items()],
        client.browser(agent).alias("browser"),
        client.operating_system(agent).alias("os"),
        "datestr",
    )


def weblog_detail(pageviews_df: DataFrame, ranges: DataFrame, **geo_options) -> DataFrame:
    """The 21-column weblog detail: one row per pageview.

    ``remote_user`` holds the session.  Time parts, page, referer parts,
    client classes and geography are derived; ``datestr`` is carried.
    """
    projected = derived_columns(pageviews_df)
    keys = [c for c in ("source_file", "line_no") if c in projected.columns]
    located = with_geo(projected, ranges, ip_col="remote_addr", **geo_options)
    return located.select(*keys, *WEBLOG_DETAIL_COLUMNS)


def plain_detail(hits: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Detail rows without visits, from any hit fields; province and city only with ``ranges``."""
    rows = derived_columns(pageviews(without_visits(hits)))
    return rows if ranges is None else with_geo(rows, ranges, ip_col="remote_addr")

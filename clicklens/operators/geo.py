"""IP ranges and the range join that attaches province and city to hits.

Spark has no range join, and a plain ``between`` condition plans as a nested
loop.  Each range is therefore listed under every address bucket
(``ip_number >> shift``) it touches, and hits join on the bucket with
``between`` as the residual condition: an equi-join that Spark can hash.
Disjoint ranges add at most ``2**(32 - shift)`` bucket rows beyond one per
range, and a hit matches at most one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.ip import ip_number
from clicklens.functions.urls import UNKNOWN

MAX_IPV4 = 4294967295
DEFAULT_SHIFT = 16
# Bucket rows up to this count are broadcast to every task.  At about 60
# bytes a row, the default stays under 200 MB.
DEFAULT_BROADCAST_ROWS = 3_000_000


class OverlappingRangesError(ValueError):
    """Two ranges of an IP range file share an address."""


def parse_ip_range_lines(lines: DataFrame) -> DataFrame:
    """Split range lines and mark each valid or with a skip reason.

    Fields are '|'-separated; zero-based 2 and 3 are the first and last
    address (both inclusive), 6 the province and 7 the city, kept exactly as
    written.  A trailing carriage return is dropped.
    """
    text = F.regexp_replace(F.col("value"), "\r$", "")
    fields = F.split(text, r"\|")
    start_txt, end_txt = F.get(fields, 2), F.get(fields, 3)
    start = F.when(start_txt.rlike("^[0-9]+$"), start_txt.try_cast("bigint"))
    end = F.when(end_txt.rlike("^[0-9]+$"), end_txt.try_cast("bigint"))
    n = F.size(fields)
    reason = (
        F.when(text.startswith("#"), F.lit("header"))
        .when(F.trim(text) == "", F.lit("empty"))
        .when(n < 8, F.lit("short"))
        .when(start.isNull() | end.isNull(), F.lit("not_numeric"))
        .when((start > end) | (end > MAX_IPV4), F.lit("bad_bounds"))
    )
    return lines.select(
        "line_no", "value",
        start.alias("ip_start"), end.alias("ip_end"),
        F.get(fields, 6).alias("province"), F.get(fields, 7).alias("city"),
        reason.alias("skip_reason"),
    )


def range_buckets(ranges: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Each range once per address bucket it touches."""
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("ip_start", shift), F.shiftright("ip_end", shift))),
    )


def find_overlaps(ranges: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Pairs of ranges that share an address.

    Two overlapping ranges share a bucket, and among the ranges of a bucket
    sorted by start some neighbouring pair overlaps, so checking neighbours
    per bucket finds every overlapping file.  The check is distributed by
    bucket.
    """
    w = Window.partitionBy("bucket").orderBy("ip_start", "ip_end")
    return (
        range_buckets(ranges, shift)
        .select(
            "bucket", "ip_start", "ip_end",
            F.lag("ip_start").over(w).alias("prev_start"),
            F.lag("ip_end").over(w).alias("prev_end"),
        )
        .where(F.col("prev_end") >= F.col("ip_start"))
        .select("prev_start", "prev_end", "ip_start", "ip_end")
        .distinct()
    )


def load_ip_ranges(lines: DataFrame, shift: int = DEFAULT_SHIFT, check: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(ranges, skipped)`` from a table of range-file lines.

    ``ranges`` holds ``ip_start, ip_end, province, city`` of valid lines;
    ``skipped`` the other lines with their reason.  With ``check`` the call
    raises :class:`OverlappingRangesError` naming a range that overlaps
    another.
    """
    parsed = parse_ip_range_lines(lines)
    ranges = parsed.where(F.col("skip_reason").isNull()).select("ip_start", "ip_end", "province", "city")
    skipped = parsed.where(F.col("skip_reason").isNotNull()).select("line_no", "value", "skip_reason")
    if check:
        bad = find_overlaps(ranges, shift).limit(1).collect()
        if bad:
            r = bad[0]
            raise OverlappingRangesError(
                f"IP range [{r.ip_start}, {r.ip_end}] overlaps range [{r.prev_start}, {r.prev_end}]"
            )
    return ranges, skipped


def with_geo(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    shift: int = DEFAULT_SHIFT,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep_number: bool = False,
) -> DataFrame:
    """Add ``province`` and ``city`` of the range holding each address.

    Addresses that are not valid dotted quads, or that no range holds, get
    '未知' for both.  The row count is unchanged.

    The bucketed range table is broadcast when its row count, checked here,
    is at most ``broadcast_rows``; hits are then never shuffled.  A larger
    range table is joined to the distinct addresses instead (a shuffle by
    bucket, whose size per bucket is bounded by the addresses in it), and the
    result joins back to the hits by address, where adaptive execution
    splits a hot address.
    """
    buckets = range_buckets(ranges, shift).select(
        "bucket", F.col("ip_start").alias("_g_start"), F.col("ip_end").alias("_g_end"),
        F.col("province").alias("_g_province"), F.col("city").alias("_g_city"),
    )
    with_num = df.withColumn("_g_num", ip_number(F.col(ip_col)))
    n_bucket_rows = buckets.count()
    small = n_bucket_rows <= broadcast_rows
    if small or df.isStreaming:
        # A stream can't be joined with what is derived from it, so it meets a large table directly.
        joined = with_num.join(
            F.broadcast(buckets) if small else buckets,
            (F.shiftright(with_num["_g_num"], shift) == buckets["bucket"])
            & with_num["_g_num"].between(buckets["_g_start"], buckets["_g_end"]),
            "left",
        ).drop("bucket", "_g_start", "_g_end")
    else:
        addresses = with_num.select("_g_num").where(F.col("_g_num").isNotNull()).distinct()
        located = addresses.join(
            buckets,
            (F.shiftright(addresses["_g_num"], shift) == buckets["bucket"])
            & addresses["_g_num"].between(buckets["_g_start"], buckets["_g_end"]),
        ).select("_g_num", "_g_province", "_g_city")
        joined = with_num.join(located, "_g_num", "left")
    out = joined.withColumns({
        "province": F.coalesce(F.col("_g_province"), F.lit(UNKNOWN)),
        "city": F.coalesce(F.col("_g_city"), F.lit(UNKNOWN)),
    })
    if keep_number:
        out = out.withColumnRenamed("_g_num", "ip_number")
    else:
        out = out.drop("_g_num")
    return out.drop("_g_province", "_g_city")

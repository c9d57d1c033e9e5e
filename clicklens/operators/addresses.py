"""Exact counts of distinct client addresses over any dates, from stored bitmaps.

Each date's IPv4 addresses are bits of bitmaps, one per block of 32,768
addresses.  Bitmaps of several dates are merged bit by bit, so an address
counts once however many dates it was seen on.  Texts that aren't addresses in
plain form (names, IPv6, leading zeros) are few and stored as they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.ip import ip_number
from clicklens.session import cut_lineage


def address_bitmaps(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(date, block, bitmap)`` of plain IPv4 addresses, and ``(date, ip)`` of all other texts."""
    seen = hits.select(F.col("ts").cast("date").alias("date"), "ip").distinct().withColumn("number", ip_number(F.col("ip")))
    # Stored, as both results read it.  All dates of a block lie together, so that bitmaps, which are much larger, are never shuffled here.
    seen = cut_lineage(seen).withColumn("block", F.bitmap_bucket_number("number"))
    octets = [F.shiftright("number", shift) % 256 for shift in (24, 16, 8, 0)]
    plain = F.coalesce(F.concat_ws(".", *octets) == F.col("ip"), F.lit(False))
    bits = seen.where(plain).repartition("block").groupBy("date", "block").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    )
    return bits, seen.where(~plain).select("date", "ip")


def calendar_ranges(dates: DataFrame) -> DataFrame:
    """Every week (Monday to Sunday) and month that holds one of the dates, and the whole span."""
    week = F.trunc("date", "week")
    ranges = [
        dates.select(week.alias("from_date"), F.date_add(week, 6).alias("to_date")),
        dates.select(F.trunc("date", "month").alias("from_date"), F.last_day("date").alias("to_date")),
        dates.agg(F.min("date").alias("from_date"), F.max("date").alias("to_date")).where("from_date is not null"),
    ]
    return ranges[0].union(ranges[1]).union(ranges[2]).distinct()


def addresses_in_ranges(bitmaps: DataFrame, others: DataFrame, ranges: list[tuple[date, date]] | None = None) -> DataFrame:
    """``from_date, to_date, ips``: distinct addresses seen in each range, both dates included.

    Without ``ranges``, those of :func:`calendar_ranges` count.  A range without hits has 0.
    """
    dates = bitmaps.select("date").union(others.select("date")).distinct()
    if ranges is None:
        wanted = calendar_ranges(dates)
    else:
        wanted = bitmaps.sparkSession.createDataFrame(ranges, "from_date date, to_date date").distinct()
    # Dates and ranges are few: one row per day of the log, and per range asked for.
    span = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    begin, end = F.greatest("from_date", "first"), F.least("to_date", "last")
    days = wanted.join(F.broadcast(span)).where(begin <= end).select("from_date", "to_date", F.explode(F.sequence(begin, end)).alias("date"))
    keys = ["from_date", "to_date"]
    merged = bitmaps.join(F.broadcast(days), "date").groupBy(*keys, "block").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    texts = others.join(F.broadcast(days), "date").select(*keys, "ip").distinct().select(*keys, F.lit(1).cast("bigint").alias("n"))
    counts = merged.select(*keys, "n").unionByName(texts).groupBy(*keys).agg(F.sum("n").alias("ips"))
    return wanted.join(counts, keys, "left").select(*keys, F.coalesce("ips", F.lit(0)).alias("ips"))

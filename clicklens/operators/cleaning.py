"""Parse raw access-log lines into typed hits and quarantine the rest.

The parse is a single projection of built-in expressions; accepted and
rejected lines are two filters over it.  Neither side repeats the parse when
both are written from one cached or written result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.logline import HIT_FIELDS, parse_lines
from clicklens.sources.lines import LINE_KEY, dedupe_lines

HIT_COLUMNS = LINE_KEY + HIT_FIELDS


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the nine parsed fields and ``reject_reason`` to every line.

    Other input columns pass through.  On a rejected line the parsed fields
    are NULL.
    """
    return parse_lines(lines, value_col)


def parsed_lines(lines: DataFrame, fields: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """Every line with its parsed ``fields`` and ``reject_reason``.

    The fields come out of a generator, where filters on them stop.  Pushed
    further into the scan, each would parse every line again.
    """
    parsed = F.struct(*fields, "reject_reason")
    return parse_access_log(lines).select(*lines.columns, F.inline(F.array(parsed)))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(hits, rejects)``: lines without and with a reject reason."""
    hits = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = parsed.where(F.col("reject_reason").isNotNull())
    return hits, rejects


def distinct_parsed_lines(access_log: DataFrame) -> DataFrame:
    """Each distinct line of an access log, parsed; repeats count once.

    The text is read as an output of the deduplicating aggregation (guarded
    by its copy count, which is never zero).  A filter on the parse result
    then stays after the shuffle, where the parse runs once per distinct
    line in every partition, instead of being pushed into the scan of the
    raw rows and evaluated a second time there.
    """
    distinct = dedupe_lines(access_log)
    distinct = distinct.withColumn("value", F.when(F.col("copies") > 0, F.col("value")))
    return parse_access_log(distinct)


def clean_hits(access_log: DataFrame, fields: Sequence[str] = HIT_FIELDS) -> DataFrame:
    """Accepted hits of an access log: one row per distinct accepted line.

    Lines are parsed where they are read, so only the line key and ``fields``
    are shuffled to find repeats, not the text.  The fields are read under a
    condition on an output of that aggregation.  Filters on them then stay
    above it; pushed into the scan, each would parse every line again.
    """
    parsed = parse_access_log(access_log)
    distinct = parsed.groupBy(*LINE_KEY, *fields).agg(F.max(F.col("reject_reason").isNotNull()).alias("rejected"))
    accepted = ~F.col("rejected")
    return distinct.where(accepted).select(*LINE_KEY, *[F.when(accepted, F.col(c)).alias(c) for c in fields])


def rejected_lines(access_log: DataFrame) -> DataFrame:
    """Quarantine: ``source_file, line_no, value, reject_reason`` of rejected lines.

    Lines are parsed where they are read, so only the text of rejected ones is
    shuffled to find repeats.  What is left of them is parsed again for the reason.
    """
    rejected = parsed_lines(access_log, []).where("reject_reason is not null").select(access_log.columns)
    _, rejects = split_rejects(distinct_parsed_lines(rejected))
    return rejects.select(*LINE_KEY, "value", "reject_reason")


def reject_reason_counts(access_log: DataFrame) -> DataFrame:
    """Rejected lines per reason and their share of all distinct lines."""
    parsed = distinct_parsed_lines(access_log).select("reject_reason")
    per_reason = parsed.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    # per_reason has at most six rows, so one window over all of it is cheap.
    total = F.sum("lines").over(Window.partitionBy())
    return (
        per_reason.withColumn("share", F.col("lines") / total)
        .where(F.col("reject_reason").isNotNull())
        .select("reject_reason", "lines", "share")
    )


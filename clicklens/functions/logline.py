"""Column expressions that turn one combined-log-format line into typed fields.

A line looks like::

    ip - - [dd/MMM/yyyy:HH:mm:ss ZONE] "METHOD target PROTO" status size "referer" "agent"

It is split on single spaces after trailing spaces are dropped; interior empty
tokens count.  Every expression here is a built-in Spark expression, so the
whole parse is one codegen'd projection with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The reject reasons, in the order they are tested.
REJECT_REASONS = ["short_line", "bad_time", "bad_status", "bad_bytes", "bad_field"]

MIN_TOKENS = 12
DEFAULT_PROTOCOL = "HTTP/1.1"

# Parsed fields of a hit, in output order.
HIT_FIELDS = ["ts", "ip", "method", "protocol", "status", "bytes", "user_agent", "request_url", "from_url"]
# Types of the fields that are not text.
HIT_TYPES = {"ts": "timestamp_ntz", "status": "int", "bytes": "int"}


def split_line(value: Column) -> Column:
    """Split a line on single spaces; trailing spaces are dropped first."""
    return F.split(F.rtrim(value), " ")


CLOCK_FORMAT = "d/MMM/yyyy:HH:mm:ss"


def clock_time(text: Column, fmt: str = CLOCK_FORMAT) -> Column:
    """Parse a clock time such as ``03/Nov/2025:00:05:27`` into TIMESTAMP_NTZ.

    NULL when the text is not a valid time in ``fmt`` (impossible dates such
    as 31/Nov included).  ``try_to_timestamp`` only guards the parse, so junk
    never reaches ``to_timestamp_ntz``, which yields the logged wall-clock
    time whatever the session time zone.
    """
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def plain_int(tok: Column) -> Column:
    """0 for an empty token, the number for plain digits that fit INT, else NULL."""
    return F.when(tok == "", F.lit(0)).when(tok.rlike("^[0-9]+$"), tok.try_cast("int"))


def drop_first(tok: Column) -> Column:
    return tok.substr(F.lit(2), F.greatest(F.length(tok) - 1, F.lit(0)))


def drop_last(tok: Column) -> Column:
    return tok.substr(F.lit(1), F.greatest(F.length(tok) - 1, F.lit(0)))


def drop_ends(tok: Column) -> Column:
    """Drop the first and the last character (the quotes of referer and agent)."""
    return tok.substr(F.lit(2), F.greatest(F.length(tok) - 2, F.lit(0)))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the nine typed fields and ``reject_reason`` to a table of lines.

    The reject reason is the first that applies of short_line (under 12
    tokens), bad_time, bad_status, bad_bytes and bad_field; on a rejected line
    every parsed field is NULL.  The work is staged in stacked projections
    (tokens, then typed values, then the reason, then the fields) so each
    expression refers to the columns of the stage below instead of repeating
    it, which keeps the generated code small.
    """
    extra = [c for c in lines.columns]
    toks = lines.withColumn("_toks", split_line(F.col(value_col)))

    def tok(i: int) -> Column:
        return F.get(F.col("_toks"), i)  # zero-based, NULL past the end

    typed = toks.withColumns({
        "_n": F.coalesce(F.size("_toks"), F.lit(0)),
        "_ts": clock_time(drop_first(tok(3))),
        "_status": plain_int(tok(8)),
        "_bytes": plain_int(tok(9)),
        "_agent": F.array_join(F.slice(F.col("_toks"), 12, F.greatest(F.size("_toks") - 11, F.lit(1))), ""),
    })
    reason = (
        F.when(F.col("_n") < MIN_TOKENS, F.lit("short_line"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_status").isNull(), F.lit("bad_status"))
        .when(F.col("_bytes").isNull(), F.lit("bad_bytes"))
        .when((tok(5) == "") | (F.length(tok(10)) == 1) | (F.length("_agent") == 1), F.lit("bad_field"))
    )
    reasoned = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    fields = {
        "ts": F.col("_ts"),
        "ip": tok(0),
        "method": drop_first(tok(5)),
        "protocol": F.when(tok(7) == "", F.lit(DEFAULT_PROTOCOL)).otherwise(drop_last(tok(7))),
        "status": F.col("_status"),
        "bytes": F.col("_bytes"),
        "user_agent": drop_ends(F.col("_agent")),
        "request_url": tok(6),
        "from_url": drop_ends(tok(10)),
    }
    out = reasoned.select(*extra, *[F.when(ok, v).alias(k) for k, v in fields.items()], "reject_reason")
    return out

"""Visits: group hits into sessions by inactivity, number them, time the stays.

A session of one client (by default its address) starts at its first hit and
at every hit more than ``gap_seconds`` after the client's previous hit; hits
in the same second share a session.  A session's id is the client key and
its first time, joined by '@'.

Ordering all hits of one client in one task fails when one client (a
crawler, say) makes a large share of the traffic.  The hits are therefore
ordered within (client, time bucket) groups, and a small per-bucket summary,
one row per client and bucket, carries the state across bucket boundaries:
the previous bucket's last hit, the latest session start and the running
hit count.  No task holds more than one client-bucket of hits, the summary
scan per client holds one row per active bucket, and the result equals a
plain per-client ordering exactly.

Buckets are hours by default.  Where one client makes very many hits within
an hour, :func:`with_slices` measures that and cuts its busy hours finer;
the same scan carries the state over these uneven slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.logline import HIT_FIELDS
from clicklens.operators.cleaning import parsed_lines
from clicklens.sources.lines import LINE_KEY

DEFAULT_GAP_SECONDS = 1800
DEFAULT_BUCKET_SECONDS = 3600
ORDER_TIEBREAK = ("source_file", "line_no")
# Most hits of one client that are ordered together, if they fall in several seconds.
DEFAULT_SLICE_HITS = 1_000_000
SLICE = "slice"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zoneless timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _key_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_keys: bool = True) -> Column:
    cond = None
    for lc, rc in pairs:
        part = left[lc].eqNullSafe(right[rc]) if null_keys else left[lc] == right[rc]
        cond = part if cond is None else cond & part
    return cond


def with_slices(
    hits: DataFrame, keys: Sequence[str] = ("ip",), ts_col: str = "ts", most_hits: int = DEFAULT_SLICE_HITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``slice``, the second at which the hit's slice of its client's time begins.

    A slice is a whole bucket, unless the client makes more than ``most_hits``
    in it.  Such a bucket is cut between seconds into parts of up to that many
    hits, or of one busier second.  The hits are read several times, so give
    stored ones.
    """
    keys = list(keys)
    second = epoch_seconds(F.col(ts_col))
    base = hits.withColumns({SLICE: F.floor(second / F.lit(bucket_seconds)) * bucket_seconds, "_w_second": second})
    names = {c: f"_w_key{i}" for i, c in enumerate([*keys, SLICE])}
    count = F.count(F.lit(1)).alias("_w_n")
    # At most one row for every ``most_hits`` hits, here and in ``cuts``.
    busy = base.groupBy(*keys, SLICE).agg(count).where(F.col("_w_n") > most_hits).drop("_w_n").withColumnsRenamed(names)
    seconds = base.join(F.broadcast(busy), _key_join(base, busy, list(names.items())), "left_semi").groupBy(*keys, SLICE, "_w_second").agg(count)
    before = Window.partitionBy(*keys, SLICE).orderBy("_w_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = seconds.withColumn("_w_part", F.floor((F.sum("_w_n").over(before) - 1) / most_hits))
    starts = parts.groupBy(*keys, SLICE, "_w_part").agg(F.min("_w_second").alias("_w_start"))
    cuts = starts.groupBy(*keys, SLICE).agg(F.collect_list("_w_start").alias("_w_starts")).withColumnsRenamed(names)
    found = base.join(F.broadcast(cuts), _key_join(base, cuts, list(names.items())), "left")
    own = F.array_max(F.filter("_w_starts", lambda start: start <= F.col("_w_second")))
    return found.withColumn(SLICE, F.coalesce(own, SLICE)).select(*hits.columns, SLICE)


def neighbor_gaps(
    hits: DataFrame,
    keys: Sequence[str] = ("ip",),
    ts_col: str = "ts",
    tiebreak: Sequence[str] = ORDER_TIEBREAK,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    gap_seconds: int | None = None,
    carry_next: Sequence[str] = (),
    null_keys: bool = True,
) -> DataFrame:
    """Per hit: seconds since the client's previous hit and until its next.

    Adds ``gap_before`` and ``gap_after`` (NULL at the client's first and
    last hit), the 1-based ``client_rank`` of the hit in its client's
    ordering by time and ``tiebreak``, and, when ``gap_seconds`` is given,
    the start of its session as ``session_start`` and the rank of that start
    as ``session_first_rank``.  For each column ``c`` in ``carry_next`` the
    value of the client's next hit is added as ``next_c``.

    Hits that have a ``slice`` column are ordered within slices instead of
    buckets.  Keys that are never null (``null_keys=False``) spare hits stored
    by them a shuffle.
    """
    keys = list(keys)
    order = [ts_col, *tiebreak]
    b = "_s_bucket"
    base = hits.withColumn("_s_secs", epoch_seconds(F.col(ts_col)))
    if SLICE in hits.columns:
        b = SLICE
    else:
        base = base.withColumn(b, F.floor(F.col("_s_secs") / F.lit(bucket_seconds)))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = base.withColumns({
        "_s_rank": F.row_number().over(w),
        "_s_gap_before": F.col("_s_secs") - F.lag("_s_secs").over(w),
        "_s_gap_after": F.lead("_s_secs").over(w) - F.col("_s_secs"),
        **{f"_s_next_{c}": F.lead(c).over(w) for c in carry_next},
    })
    aggs = [
        F.min("_s_secs").alias("_s_first_secs"),
        F.min(ts_col).alias("_s_first_ts"),
        F.max("_s_secs").alias("_s_last_secs"),
        F.count(F.lit(1)).alias("_s_n"),
        *[F.min_by(c, "_s_rank").alias(f"_s_head_{c}") for c in carry_next],
    ]
    if gap_seconds is not None:
        is_new_local = F.col("_s_gap_before") > F.lit(gap_seconds)
        local = local.withColumns({
            "_s_new_ts": F.max(F.when(is_new_local, F.col(ts_col))).over(running),
            "_s_new_rank": F.max(F.when(is_new_local, F.col("_s_rank"))).over(running),
        })
        aggs += [
            F.max(F.when(is_new_local, F.col(ts_col))).alias("_s_last_new_ts"),
            F.max(F.when(is_new_local, F.col("_s_rank"))).alias("_s_last_new_rank"),
        ]

    # One row per client and bucket; grouped on the window's own keys, so no
    # new shuffle of the hits.
    summary = local.groupBy(*keys, b).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(b)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({
        "_s_prev_last": F.lag("_s_last_secs").over(ws),
        "_s_next_first": F.lead("_s_first_secs").over(ws),
        "_s_prefix": F.coalesce(F.sum("_s_n").over(before), F.lit(0)),
        **{f"_s_nexthead_{c}": F.lead(f"_s_head_{c}").over(ws) for c in carry_next},
    })
    if gap_seconds is not None:
        first_new = F.col("_s_prev_last").isNull() | (
            F.col("_s_first_secs") - F.col("_s_prev_last") > F.lit(gap_seconds)
        )
        summary = summary.withColumn("_s_first_new", first_new)
        bucket_new_ts = F.coalesce(F.col("_s_last_new_ts"), F.when(F.col("_s_first_new"), F.col("_s_first_ts")))
        bucket_new_rank = F.coalesce(
            F.col("_s_last_new_rank") + F.col("_s_prefix"),
            F.when(F.col("_s_first_new"), F.col("_s_prefix") + 1),
        )
        summary = summary.withColumns({
            "_s_carry_ts": F.max(bucket_new_ts).over(before),
            "_s_carry_rank": F.max(bucket_new_rank).over(before),
        })
    summary = summary.drop("_s_n", "_s_last_new_ts", "_s_last_new_rank", "_s_last_secs")
    # Renamed keys keep the join unambiguous: the summary derives from ``local``.
    renamed = {c: f"_s_key{i}" for i, c in enumerate([*keys, b])}
    summary = summary.withColumnsRenamed(renamed)
    joined = local.join(summary, _key_join(local, summary, list(renamed.items()), null_keys), "inner")
    joined = joined.drop(*renamed.values())
    first_row = F.col("_s_rank") == 1
    last_row = F.col("_s_gap_after").isNull()
    out = joined.withColumns({
        "gap_before": F.when(first_row, F.col("_s_first_secs") - F.col("_s_prev_last")).otherwise(F.col("_s_gap_before")),
        "gap_after": F.when(last_row, F.col("_s_next_first") - F.col("_s_secs")).otherwise(F.col("_s_gap_after")),
        "client_rank": F.col("_s_prefix") + F.col("_s_rank"),
        **{
            f"next_{c}": F.when(last_row, F.col(f"_s_nexthead_{c}")).otherwise(F.col(f"_s_next_{c}"))
            for c in carry_next
        },
    })
    if gap_seconds is not None:
        out = out.withColumns({
            "session_start": F.coalesce(
                F.col("_s_new_ts"), F.when(F.col("_s_first_new"), F.col("_s_first_ts")), F.col("_s_carry_ts")
            ),
            "session_first_rank": F.coalesce(
                F.col("_s_new_rank") + F.col("_s_prefix"),
                F.when(F.col("_s_first_new"), F.col("_s_prefix") + 1),
                F.col("_s_carry_rank"),
            ),
        })
    return out.drop(*[c for c in out.columns if c.startswith("_s_")])


def session_id(keys: Sequence[str], start: Column) -> Column:
    """Client key values and the session's first time, joined by '@'."""
    parts = [F.col(k) for k in keys] + [F.date_format(start, "yyyy-MM-dd HH:mm:ss")]
    return F.concat_ws("@", *parts)


def sessionize(
    hits: DataFrame,
    keys: Sequence[str] = ("ip",),
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    ts_col: str = "ts",
    tiebreak: Sequence[str] = ORDER_TIEBREAK,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carry_next: Sequence[str] = (),
    null_keys: bool = True,
) -> DataFrame:
    """Add ``session``, ``session_start``, ``step`` and ``stay_seconds`` to every hit.

    ``step`` is the 1-based position in the session ordered by time and then
    ``tiebreak``; ``stay_seconds`` the whole seconds to the session's next
    hit, NULL on its last.  Sessions are not cut at midnight.  For each
    column ``c`` in ``carry_next``, ``next_c`` is its value on the session's
    next hit (NULL on the last).
    """
    keys = list(keys)
    g = neighbor_gaps(hits, keys, ts_col, tiebreak, bucket_seconds, gap_seconds, carry_next, null_keys)
    stays = F.col("gap_after") <= F.lit(gap_seconds)
    return g.withColumns({
        "session": session_id(keys, F.col("session_start")),
        "step": (F.col("client_rank") - F.col("session_first_rank") + 1).cast("int"),
        "stay_seconds": F.when(stays, F.col("gap_after")).cast("bigint"),
        **{f"next_{c}": F.when(stays, F.col(f"next_{c}")) for c in carry_next},
    }).drop("gap_before", "gap_after", "client_rank", "session_first_rank")


def hits_by_client(access_log: DataFrame, fields: Sequence[str] = HIT_FIELDS, keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Accepted hits of an access log, one per distinct line, lying together by client and hour.

    ``fields`` must hold ``ts`` and the client's ``keys``.  The hour is added
    as ``slice``.  Lines are dealt out before repeats are dropped, so one
    shuffle serves both that and :func:`sessionize` with ``null_keys=False``.
    """
    hour = F.floor(epoch_seconds(F.col("ts")) / F.lit(DEFAULT_BUCKET_SECONDS)) * DEFAULT_BUCKET_SECONDS
    hits = parsed_lines(access_log, fields).where("reject_reason is null").select(*LINE_KEY, *fields, hour.alias(SLICE))
    # True of every hit.  Joins on these columns would add it on one side only, and shuffle each side for itself.
    for key in [*keys, SLICE]:
        hits = hits.where(F.col(key).isNotNull())
    return hits.repartition(*keys, SLICE).groupBy(*hits.columns).agg(F.count(F.lit(1)).alias("copies")).drop("copies")

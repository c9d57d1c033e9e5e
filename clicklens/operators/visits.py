"""Visit analytics over sessionized hits.

Input is the output of :func:`clicklens.operators.sessions.sessionize` with
``carry_next=("page",)`` where transitions are needed: each hit knows its
session, session start, step, stay and the next page of its session.  Most
reports need no regrouping by session at all: a session's first hit has step
1 and its last hit has a NULL stay, so per-session facts are read off those
rows.  Aggregations that do group by session combine map-side, so a very
long session is not collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import urls
from clicklens.functions.timeparts import day_of
from clicklens.operators.sessions import DEFAULT_GAP_SECONDS, neighbor_gaps, sessionize
from clicklens.operators.traffic import is_crawler
from clicklens.session import cut_lineage
from clicklens.sources.lines import LINE_KEY

# Session length buckets of the histogram: (label, lowest hits, highest hits).
LENGTH_BUCKETS = [
    ("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4", 4, 4), ("5", 5, 5),
    ("6-10", 6, 10), ("11-20", 11, 20), ("21-50", 21, 50), ("51+", 51, None),
]

DEFAULT_FUNNEL = ["/forum-", "/thread-", "/member.php"]
DEFAULT_GAP_SWEEP = [300, 600, 900, 1200, 1800, 2700, 3600, 7200]


def _n():
    return F.count(F.lit(1))


def with_page(visits: DataFrame, request_col: str = "request_url") -> DataFrame:
    return visits.withColumn("page", urls.page(F.col(request_col)))


def first_hits(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("step") == 1)


def last_hits(visits: DataFrame) -> DataFrame:
    """The last hit of each session (the only hit without a stay)."""
    return visits.where(F.col("stay_seconds").isNull())


def session_summary(visits: DataFrame) -> DataFrame:
    """One row per session: address, start, end, hits, duration, entry and exit page."""
    v = visits if "page" in visits.columns else with_page(visits)
    return (
        v.groupBy("session")
        .agg(
            F.min("ip").alias("ip"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            _n().alias("hits"),
            F.min_by("page", "step").alias("entry_page"),
            F.max_by("page", "step").alias("exit_page"),
        )
        .withColumn("duration_seconds", F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")))
        .withColumn("datestr", day_of(F.col("start_ts")))
        .select("session", "ip", "start_ts", "end_ts", "hits", "duration_seconds", "entry_page", "exit_page", "datestr")
    )


def session_summary_by_agent(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, null_keys: bool = True) -> DataFrame:
    """One row per session of an address and agent, with the address-only session it lies in.

    All hits of such a session lie in one address-only session, since a gap
    between hits of the address is never longer than one between hits of the agent.
    """
    by_address = sessionize(hits, gap_seconds=gap_seconds, null_keys=null_keys).select(
        *hits.columns, F.col("session").alias("address_session")
    )
    by_agent = with_page(sessionize(by_address, keys=("ip", "user_agent"), gap_seconds=gap_seconds, null_keys=null_keys))
    return (
        by_agent.groupBy("ip", "user_agent", "session_start")
        .agg(
            F.min("session").alias("session"),
            F.min("address_session").alias("address_session"),
            F.max("ts").alias("end_ts"),
            _n().alias("hits"),
            F.min_by("page", "step").alias("entry_page"),
            F.max_by("page", "step").alias("exit_page"),
        )
        .select(
            "session", "ip", "user_agent", "address_session", F.col("session_start").alias("start_ts"), "end_ts", "hits",
            F.timestamp_diff("SECOND", F.col("session_start"), F.col("end_ts")).alias("duration_seconds"),
            "entry_page", "exit_page", day_of(F.col("session_start")).alias("datestr"),
        )
    )


def referer_search_engines_daily(visits: DataFrame, names: Sequence[str] = urls.KEYWORD_PARAMETERS) -> DataFrame:
    """Visits per day and search engine host: their first hit's referer has a keyword parameter."""
    parts = urls.referer_parts(F.col("from_url"))
    searched = F.exists(F.split(parts["ref_query"], "&"), lambda p: F.substring_index(p, "=", 1).isin(*names) & p.contains("="))
    return (
        first_hits(visits)
        .where(searched)
        .groupBy(day_of(F.col("ts")).alias("datestr"), F.lower(parts["ref_host"]).alias("host"))
        .agg(_n().alias("sessions"))
    )


def entry_pages_daily(visits: DataFrame) -> DataFrame:
    return (
        first_hits(with_page(visits))
        .groupBy(day_of(F.col("ts")).alias("datestr"), "page")
        .agg(_n().alias("sessions"))
    )


def exit_pages_daily(visits: DataFrame) -> DataFrame:
    return (
        last_hits(with_page(visits))
        .groupBy(day_of(F.col("session_start")).alias("datestr"), "page")
        .agg(_n().alias("sessions"))
    )


def bounce_rate_daily(visits: DataFrame) -> DataFrame:
    return (
        first_hits(visits)
        .groupBy(day_of(F.col("ts")).alias("datestr"))
        .agg(_n().alias("sessions"), F.count_if(F.col("stay_seconds").isNull()).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def session_length_histogram(visits: DataFrame) -> DataFrame:
    lengths = last_hits(visits).select(F.col("step").cast("bigint").alias("n"))
    label = None
    for name, lo, hi in LENGTH_BUCKETS:
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    counts = lengths.groupBy(label.alias("bucket")).agg(_n().alias("sessions"), F.sum("n").alias("hits"))
    spark = visits.sparkSession
    # The nine fixed bucket labels, so empty buckets still get a row.
    labels = spark.createDataFrame([(i, b[0]) for i, b in enumerate(LENGTH_BUCKETS)], "ord INT, bucket STRING")
    return (
        labels.join(F.broadcast(counts), "bucket", "left")
        .orderBy("ord")
        .select(
            "bucket",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        )
    )


def session_duration_daily(visits: DataFrame) -> DataFrame:
    last = last_hits(visits).withColumn(
        "duration", F.timestamp_diff("SECOND", F.col("session_start"), F.col("ts"))
    )
    return last.groupBy(day_of(F.col("session_start")).alias("datestr")).agg(
        _n().alias("sessions"),
        F.avg("step").cast("double").alias("avg_hits"),
        F.avg("duration").cast("double").alias("avg_duration_seconds"),
        F.max("duration").cast("bigint").alias("max_duration_seconds"),
    )


def page_transitions(visits: DataFrame) -> DataFrame:
    """Moves from a page to the session's next page, self moves included."""
    moves = with_page(visits).where(F.col("next_page").isNotNull())
    return moves.groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page")).agg(
        _n().alias("moves"), F.count_distinct("session").alias("sessions")
    )


def next_page_probabilities(transitions: DataFrame) -> DataFrame:
    leaving = transitions.groupBy("from_page").agg(F.sum("moves").alias("_out"))
    return transitions.join(leaving, "from_page").select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("_out")).alias("probability")
    )


def page_dwell_time(visits: DataFrame) -> DataFrame:
    return (
        with_page(visits).where(F.col("stay_seconds").isNotNull())
        .groupBy("page")
        .agg(
            _n().alias("views"),
            F.avg("stay_seconds").cast("double").alias("avg_stay_seconds"),
            F.max("stay_seconds").alias("max_stay_seconds"),
        )
    )


def referer_landing_flows(visits: DataFrame) -> DataFrame:
    host = urls.referer_parts(F.col("from_url"))["ref_host"]
    return (
        first_hits(with_page(visits))
        .groupBy(F.coalesce(F.lower(host), F.lit("(none)")).alias("source"), "page")
        .agg(_n().alias("sessions"))
    )


def page_funnel(visits: DataFrame, prefixes: Sequence[str] = DEFAULT_FUNNEL) -> DataFrame:
    """Sessions reaching each step of an ordered series of page prefixes.

    A session reaches step i when hits matching prefixes 1..i occur at
    strictly increasing steps.  The earliest qualifying step is found stage
    by stage: matching hits join the sessions that reached the previous
    stage (one row per session) and keep the first later match.  Matching
    hits are stored first, so the visits are formed once for all steps.
    """
    in_funnel = reduce(or_, [F.col("page").startswith(prefix) for prefix in prefixes])
    v = cut_lineage(with_page(visits).where(in_funnel).select("session", "step", "page"))
    reached = None
    counts = []
    for i, prefix in enumerate(prefixes, start=1):
        matching = v.where(F.col("page").startswith(prefix)).select("session", "step")
        if reached is not None:
            matching = matching.join(reached, "session").where(F.col("step") > F.col("_prev")).drop("_prev")
        reached = matching.groupBy("session").agg(F.min("step").alias("_prev"))
        counts.append(reached.agg(_n().alias("sessions")).select(F.lit(i).alias("step"), F.lit(prefix).alias("prefix"), "sessions"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    first = F.first(F.when(F.col("step") == 1, F.col("sessions")), ignorenulls=True).over(Window.partitionBy())
    # One row per funnel step.
    return out.withColumn("rate", F.try_divide(F.col("sessions"), first).cast("double")).select(
        F.col("step").cast("int"), "prefix", F.col("sessions").cast("bigint"), "rate"
    )


def page_pair_rules(visits: DataFrame, min_support: float = 0.001, min_count: int = 2) -> DataFrame:
    """Page pairs seen in the same session, with support, confidence and lift.

    Only pages in at least ``max(min_count, min_support * N)`` sessions can
    be in a qualifying pair, so sessions are cut to those pages before pairs
    are formed (the a-priori rule).  The sessions' pages are stored first,
    since several steps read them.
    """
    sp = cut_lineage(with_page(visits).select("session", "page").distinct())
    n_sessions = sp.select("session").distinct().count()
    threshold = max(float(min_count), min_support * n_sessions)
    page_counts = sp.groupBy("page").agg(_n().alias("n_page"))
    frequent = page_counts.where(F.col("n_page") >= threshold)
    kept = sp.join(frequent.select("page"), "page", "left_semi")
    a = kept.select("session", F.col("page").alias("page_a"))
    b = kept.select("session", F.col("page").alias("page_b"))
    pairs = a.join(b, "session").where(F.col("page_a") != F.col("page_b"))
    both = pairs.groupBy("page_a", "page_b").agg(_n().alias("both")).where(F.col("both") >= threshold)
    ca = frequent.select(F.col("page").alias("page_a"), F.col("n_page").alias("n_a"))
    cb = frequent.select(F.col("page").alias("page_b"), F.col("n_page").alias("n_b"))
    n = F.lit(float(n_sessions))
    return (
        both.join(ca, "page_a").join(cb, "page_b")
        .select(
            "page_a", "page_b", "both",
            (F.col("both") / n).alias("support"),
            (F.col("both") / F.col("n_a")).alias("confidence"),
            ((F.col("both") / F.col("n_a")) / (F.col("n_b") / n)).alias("lift"),
        )
    )


def session_gap_sweep(hits: DataFrame, gaps: Sequence[int] = DEFAULT_GAP_SWEEP, keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Sessions, mean hits per session and one-hit sessions for each gap limit.

    A hit starts a session when its gap to the client's previous hit exceeds
    the limit; it is a one-hit session when the gap to the next hit does too.
    One pass over the hits serves every limit.
    """
    g = neighbor_gaps(hits, keys)
    aggs = [_n().alias("hits")]
    for gap in gaps:
        starts = F.col("gap_before").isNull() | (F.col("gap_before") > gap)
        ends = F.col("gap_after").isNull() | (F.col("gap_after") > gap)
        aggs += [F.count_if(starts).alias(f"s{gap}"), F.count_if(starts & ends).alias(f"b{gap}")]
    totals = g.agg(*aggs)
    rows = [
        F.struct(F.lit(gap).alias("gap_seconds"), F.col(f"s{gap}").alias("sessions"), F.col(f"b{gap}").alias("bounce_sessions"))
        for gap in gaps
    ]
    return totals.select("hits", F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.gap_seconds").cast("int").alias("gap_seconds"),
        F.col("r.sessions").cast("bigint").alias("sessions"),
        (F.col("hits") / F.col("r.sessions")).alias("avg_hits"),
        F.col("r.bounce_sessions").cast("bigint").alias("bounce_sessions"),
    )


def forum_search_outcomes(visits: DataFrame, page: str = "/search.php", parameter: str = "srchtxt") -> DataFrame:
    """``keyword, searches, sessions, successes, success_rate`` of searches inside the forum.

    A search succeeds when its visit views a thread before it searches again.
    Only searches and thread views are ordered within a visit.
    """
    url = F.col("request_url")
    given = F.filter(F.split(F.substring(url, len(page) + 2, 1 << 30), "&"), lambda part: part.startswith(f"{parameter}="))
    text = urls.normalize_keyword(urls.decode_query_value(F.substring(F.get(given, 0), len(parameter) + 2, 1 << 30)))
    keyword = F.when((urls.page(url) == page) & (text != ""), text)
    marked = visits.select("ip", "session_start", "session", "step", keyword.alias("keyword"), urls.thread(url).alias("thread"))
    order = Window.partitionBy("ip", "session_start").orderBy("step")
    # The next search or thread view decides.
    outcome = marked.where("keyword is not null or thread is not null").withColumn("succeeds", F.lead("thread").over(order).isNotNull())
    return (
        outcome.where("keyword is not null").groupBy("keyword")
        .agg(_n().alias("searches"), F.count_distinct("session").alias("sessions"), F.count_if("succeeds").alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("searches"))
    )


def crawler_sessions_daily(visits: DataFrame) -> DataFrame:
    """Visits and pageviews of crawler agents against all, per day of session start.

    Input sessions should be keyed by address and agent, so a crawler that
    shares an address with people forms visits of its own.  Each session is
    read off its last hit, whose step is the session's hit count.
    """
    last = last_hits(visits).withColumn("_crawler", is_crawler(F.col("user_agent")))
    return (
        last.groupBy(day_of(F.col("session_start")).alias("datestr"))
        .agg(
            _n().alias("sessions"),
            F.count_if("_crawler").alias("crawler_sessions"),
            F.sum("step").cast("bigint").alias("pvs"),
            F.coalesce(F.sum(F.when(F.col("_crawler"), F.col("step"))), F.lit(0)).cast("bigint").alias("crawler_pvs"),
        )
        .withColumn("crawler_session_share", F.col("crawler_sessions") / F.col("sessions"))
        .withColumn("crawler_pv_share", F.col("crawler_pvs") / F.col("pvs"))
    )

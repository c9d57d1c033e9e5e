"""Hits stored by client, for session reports that don't shuffle them again.

Each client's time is cut into slices of bounded size, and a slice lies in one
file.  Sessions are formed slice by slice where the hits are; only one summary
row per slice travels.  A client that makes half of all hits within an hour is
spread over many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import urls
from clicklens.functions.timeparts import day_of
from clicklens.operators import visits
from clicklens.operators.sessions import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_HITS, SLICE, sessionize, with_slices
from clicklens.plans import jobs
from clicklens.session import new_work_dir
from clicklens.sources import sinks
from clicklens.sources.lines import LINE_KEY


def store_hits(hits: DataFrame, root: str, most_hits: int = DEFAULT_SLICE_HITS) -> DataFrame:
    """Store hits by address and slice under ``root``; the hits have ``ip``, ``ts`` and the line key."""
    spark = hits.sparkSession
    hits.write.mode("overwrite").parquet(f"{root}/hits")
    sliced = with_slices(spark.read.schema(hits.schema).parquet(f"{root}/hits"), most_hits=most_hits)
    return sinks.write_grouped(sliced, f"client_hits_{uuid.uuid4().hex[:12]}", f"{root}/client_hits", ["ip", SLICE])


def sessions(stored: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visits of hits stored by :func:`store_hits`, whose addresses are never null."""
    return sessionize(stored, gap_seconds=gap_seconds, carry_next=("page",), null_keys=False)


def stored_visits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """All visits of the access log, numbered and timed, from hits stored by client."""
    hits = jobs.hits(spark, base, "ip", "ts", "request_url").withColumn("page", urls.page(F.col("request_url")))
    return sessions(store_hits(hits, root or new_work_dir(spark, "client-hits")))


def visits_from_stored_hits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each hit's visit, step and stay, from hits stored by client."""
    return stored_visits(spark, base, root).select(*LINE_KEY, "session", "step", "stay_seconds", day_of(F.col("ts")).alias("datestr"))


def session_summary_from_stored_hits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One row per visit, from hits stored by client."""
    return visits.session_summary(stored_visits(spark, base, root))

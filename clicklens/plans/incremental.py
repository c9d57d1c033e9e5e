"""Incremental cleaning of log lines by arrival, resumable after a stop.

Progress is a small Parquet table next to the output: the newest
``ingested_at`` read so far.  A run cleans the lines that arrived at that
time or later, drops lines already written (a line
delivered again later), appends the new hits and then records the new
bound.  The hits are written before the bound, so a crash between the two
only repeats work that the duplicate check then skips.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cleaning
from clicklens.session import cut_lineage
from clicklens.sources.lines import LINE_KEY


def _progress_path(root: str) -> str:
    return f"{root.rstrip('/')}/_progress"


def _hits_path(root: str) -> str:
    return f"{root.rstrip('/')}/hits"


def _rejects_path(root: str) -> str:
    return f"{root.rstrip('/')}/rejects"


def read_progress(spark: SparkSession, root: str):
    """The recorded bound, or None before the first run."""
    if not _exists(spark, _progress_path(root)):
        return None
    rows = spark.read.parquet(_progress_path(root)).agg(F.max("bound").alias("b")).collect()
    return rows[0].b if rows else None


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def ingest_once(access_log: DataFrame, root: str, stop_at: str | None = None) -> int:
    """Clean lines arriving from the recorded bound on and before ``stop_at``.

    Returns the number of new hits appended.
    """
    spark = access_log.sparkSession
    start = read_progress(spark, root)
    batch = access_log
    if start is not None:
        batch = batch.where(F.col("ingested_at") >= F.lit(start))
    if stop_at is not None:
        batch = batch.where(F.col("ingested_at") < F.lit(stop_at).cast("timestamp_ntz"))
    parsed = cleaning.distinct_parsed_lines(batch)
    if _exists(spark, _hits_path(root)):
        seen = spark.read.parquet(_hits_path(root)).select(*LINE_KEY)
        if _exists(spark, _rejects_path(root)):
            seen = seen.unionByName(spark.read.parquet(_rejects_path(root)).select(*LINE_KEY))
        # Only files in this batch can hold repeats; the semi join keeps the
        # lookup to those files.
        files = parsed.select("source_file").distinct()
        seen = seen.join(files, "source_file", "left_semi")
        parsed = parsed.join(seen, LINE_KEY, "left_anti")
    parsed = cut_lineage(parsed)
    hits, rejects = cleaning.split_rejects(parsed)
    hits = hits.select(*cleaning.HIT_COLUMNS)
    n = hits.count()
    hits.write.mode("append").parquet(_hits_path(root))
    rejects.select(*LINE_KEY, "value", "reject_reason").write.mode("append").parquet(_rejects_path(root))
    new_bound = batch.agg(F.max("ingested_at").alias("bound")).where(F.col("bound").isNotNull())
    new_bound.write.mode("append").parquet(_progress_path(root))
    return n


def accumulated_hits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_hits_path(root))

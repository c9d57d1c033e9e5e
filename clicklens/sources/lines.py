"""Raw line inputs: access logs, cleaned-hit files, visit files, range files.

Each input is a table of text lines identified by ``(source_file, line_no)``.
They can come from a Parquet table of lines or straight from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ["source_file", "line_no"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, read lazily; later filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as ``source_file, line_no, ingested_at, value``.

    ``line_no`` is the 1-based line number within its file and
    ``ingested_at`` the file's modification time.  Numbering needs the lines
    of one file in order, so rows are grouped by file; a log file is one
    rotation period of one server, which bounds that group.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
        "value",
    )
    order = Window.partitionBy("source_file").orderBy("_block", "_seq")
    return raw.select(
        "source_file",
        F.row_number().over(order).cast("bigint").alias("line_no"),
        "ingested_at",
        "value",
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Repeated deliveries of a line carry the same text, so the text is part
    of the grouping key: the aggregation then runs hash-based (no string
    buffers) and no key is hot (a line has few copies).  Lines are shuffled
    before that: a task would otherwise hold all texts of the well-packed file
    it reads, to save the few copies.  They go to a set number of parts, which
    adaptive execution does not merge into one per core: well-packed lines need
    many times their shuffled size in memory.  The earliest ``ingested_at`` is
    kept as ``first_ingested_at`` and ``copies`` counts the rows.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "ingested_at" in lines.columns:
        aggs.insert(0, F.min("ingested_at").alias("first_ingested_at"))
    return lines.repartition(parts, *LINE_KEY).groupBy(*LINE_KEY, "value").agg(*aggs)


def read_access_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Log lines from a Parquet table of lines (``*.parquet``) or from text files."""
    single = paths if isinstance(paths, str) else None
    if single is not None and single.rstrip("/").endswith(".parquet"):
        return read_table(spark, single)
    return read_text_lines(spark, paths)

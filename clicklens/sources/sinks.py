"""Writers: date-partitioned tables, replaced tables, delimited text, JDBC.

Warehouse tables are Parquet folders.  Date-partitioned tables are written
with dynamic partition overwrite, so a write replaces exactly the dates
present in its input and leaves other dates alone; rerunning a write gives
the same table, never duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Hive's default field separator, used by some report exports.
HIVE_SEPARATOR = "\x01"
NULL_TEXT = "\\N"


def write_partitions(
    df: DataFrame,
    path: str,
    partition_col: str = "datestr",
    max_records_per_file: int = 5_000_000,
    spread: bool = True,
) -> None:
    """Replace the partitions of the dates present in ``df``; keep the rest.

    Rows are gathered by date first, since every task writes a file for each
    date that it holds.  Adaptive execution gives a busy date several tasks and
    small dates one together, so the number of files follows the size of the
    data.  Rows that lie in few tasks already are written where they are,
    without ``spread``.
    """
    rows = df.hint("rebalance", partition_col) if spread else df
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType | None = None, days: list[str] | None = None) -> DataFrame:
    """Read a date-partitioned table, optionally only some dates.

    With ``schema`` the partition column keeps its declared type (a date
    label stays text).  A filter on the partition column prunes folders, so
    only the listed dates are read.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if days is not None:
        df = df.where(F.col("datestr").isin(list(days)))
    return df


def write_grouped(df: DataFrame, name: str, path: str, keys: list[str], rows_per_file: int = 2_000_000) -> DataFrame:
    """Store rows grouped by ``keys`` as a table of the session and return it.

    Rows with equal keys lie in one file, and Spark knows it: windows,
    aggregations and joins on these keys read the table without a shuffle.
    ``df`` is counted first, so give stored rows.
    """
    files = max(1, -(-df.count() // rows_per_file), df.sparkSession.sparkContext.defaultParallelism)
    df.repartition(files, *keys).write.mode("overwrite").option("path", path).bucketBy(files, *keys).saveAsTable(name)
    return df.sparkSession.table(name)


def refresh_table(df: DataFrame, path: str) -> None:
    """Replace a whole (unpartitioned) table."""
    df.write.mode("overwrite").parquet(path)


def export_delimited(df: DataFrame, path: str, sep: str = ",", quote_all: bool = False, quote_empty: bool = False) -> None:
    """Headerless delimited text: NULL as ``\\N``, empty text left empty.

    Fields holding the separator, a quote or a line break are quoted, so
    commas inside agents survive a round trip.  Values are written as text
    exactly (leading zeros kept).  With ``quote_empty`` an empty text is
    written as ``""`` so that :func:`read_delimited` tells it from NULL.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", '""' if quote_empty else "")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", str(quote_all).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read text written by :func:`export_delimited` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def count_lines(spark: SparkSession, path: str) -> int:
    return spark.read.text(path).count()


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    columns: list[str],
    properties: dict[str, str] | None = None,
    truncate_first: bool = False,
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Append the named columns to a database table that generates its own id.

    Connection address and login come in ``url`` and ``properties``.  With
    ``truncate_first`` the table is emptied first with TRUNCATE, which keeps
    its definition (and the id column).  Appends commit per partition, so a
    retried task can repeat rows; a full refresh with ``truncate_first`` is
    the safe rerun.
    """
    props = dict(properties or {})
    out = df.select(*columns).coalesce(num_partitions)
    if truncate_first:
        (
            out.limit(0).write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(url, table, properties=props)
        )
    out.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=props)

"""Warehouse runs: detail, dimensions and reports written as tables.

The detail is written once, partitioned by ``datestr``, and read back, so
the four dimensions and nine reports all scan the stored Parquet (with
column pruning) instead of recomputing parse, sessions and the range join.
Tables live under one warehouse folder, one sub-folder per table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators import cleaning, detail as detail_ops, reports
from clicklens.operators.sessions import DEFAULT_GAP_SECONDS, hits_by_client, session_id, sessionize
from clicklens.session import cut_lineage
from clicklens.sources import sinks
from clicklens.sources.delimited import load_visits
from clicklens.sources.lines import LINE_KEY

DETAIL_TABLE = "weblog_detail"
PAGEVIEWS_TABLE = "pageviews"
CUBE_TABLE = "traffic_cube"
REJECTS_TABLE = "rejects"
# Up to so many changed visits, at about 100 bytes each, are broadcast to the rows that hold them.
BROADCAST_VISITS = 1_000_000

# Report table → separator of its text export: tab for four, Hive's default
# separator for the other five.
EXPORT_SEPARATORS = {
    "dw_pvs_hour": "\t",
    "dw_pvs_day": "\t",
    "dw_pvs_browser": "\t",
    "dw_pvs_region": "\t",
    "dw_pvs_os": sinks.HIVE_SEPARATOR,
    "dw_uv": sinks.HIVE_SEPARATOR,
    "dw_ip": sinks.HIVE_SEPARATOR,
    "dw_avgpv_user_d": sinks.HIVE_SEPARATOR,
    "dw_pvs_referer_h": sinks.HIVE_SEPARATOR,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def detail_from_log(access_log: DataFrame, ranges: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Weblog detail from raw log lines: clean, sessionize, enrich."""
    visits = sessionize(hits_by_client(access_log), gap_seconds=gap_seconds, null_keys=False)
    return detail_ops.weblog_detail(detail_ops.pageviews(visits), ranges)


def build_reports(detail: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and nine reports, keyed by table name.

    The dimensions and the five pageview reports come from one cube of counts,
    which is computed here; only the other four read the detail again.
    """
    cube = cut_lineage(reports.traffic_cube(detail))
    out = {name: fn(cube) for name, fn in reports.DIMENSIONS.items()}
    for name, fn in reports.REPORTS.items():
        table, _ = reports.REPORT_TABLES[name]
        out[table] = fn(cube if name in reports.FROM_CUBE else detail)
    return out


def store_cube(detail: DataFrame, root: str) -> None:
    """Store the pageview counts of a detail by date, in place of those that are there."""
    days = F.concat_ws("-", *reports.DAY).alias("datestr")
    sinks.write_partitions(reports.traffic_cube(detail).select("*", days), table_path(root, CUBE_TABLE))


def stored_cube(spark: SparkSession, root: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in reports.CUBE_KEYS) + ", pvs bigint, datestr string"
    return spark.read.schema(schema).parquet(table_path(root, CUBE_TABLE))


def add_to_cube(detail: DataFrame, root: str) -> None:
    """Add the pageview counts of new detail rows to the stored ones.

    Only dates with new rows are read and written.  Rows that were counted
    before would count again, so leave them out.
    """
    added = cut_lineage(reports.traffic_cube(detail).withColumn("datestr", F.concat_ws("-", *reports.DAY)))
    days = [r.datestr for r in added.select("datestr").distinct().collect()]
    known = stored_cube(detail.sparkSession, root).where(F.col("datestr").isin(days))
    total = known.unionByName(added).groupBy(*reports.CUBE_KEYS, "datestr").agg(F.sum("pvs").alias("pvs"))
    # Checkpointed, since it replaces what it is read from.
    sinks.write_partitions(cut_lineage(total), table_path(root, CUBE_TABLE))


def row_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` read back from the stored tables."""
    # Counting reads no column; naming one lets a table without any files count as empty.
    parts = [
        spark.read.schema("datestr string").parquet(table_path(root, n)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def write_detail(detail: DataFrame, root: str, spread: bool = True) -> DataFrame:
    """Write the detail by date (replacing only dates present) and read it back.

    A detail from :func:`detail_from_log` needs no ``spread``: its rows lie by client and hour.
    """
    path = table_path(root, DETAIL_TABLE)
    sinks.write_partitions(detail, path, spread=spread)
    return sinks.read_partitions(detail.sparkSession, path, schema=detail.schema)


def write_reports(detail: DataFrame, root: str, parallel: int = 4) -> list[str]:
    """Write the dimensions and reports; up to ``parallel`` Spark jobs at once.

    Each table is a small job over the stored detail; submitting several
    from threads keeps the cluster busy instead of waiting on each job's
    last task.
    """
    tables = build_reports(detail)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda item: sinks.refresh_table(item[1], table_path(root, item[0])), tables.items()))
    return list(tables)


def replaced_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace one dimension or report table and return it read back, in its order."""
    path = table_path(root, name)
    sinks.refresh_table(df, path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    order = reports.REPORT_ORDER.get(name)
    return stored.orderBy(*[F.desc(c) if c in reports.LARGEST_FIRST else c for c in order]) if order else stored


def visit_changes(stored: DataFrame, added: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``visit, session, begin, end`` of the visits that get another session when two details are put together.

    Visits of an address that overlap, or lie at most ``gap_seconds`` apart,
    become one.  Only each visit's first and last time are compared, so the
    work of an address is bounded by its visits, not by its hits.  Addresses
    without added rows keep their sessions.
    """
    spans = [
        rows.groupBy("remote_addr", "remote_user").agg(
            F.min("time_local").alias("begin"), F.max("time_local").alias("end"), F.lit(new).alias("new")
        )
        for rows, new in ((stored, False), (added, True))
    ]
    client = Window.partitionBy("remote_addr")
    until = client.orderBy("begin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.max("end").over(until.rowsBetween(Window.unboundedPreceding, -1))
    apart = ended.isNull() | (F.timestamp_diff("SECOND", ended, F.col("begin")) > gap_seconds)
    joined = spans[0].unionByName(spans[1]).withColumns({"apart": apart, "grows": F.max("new").over(client)})
    start = F.max(F.when(F.col("apart"), F.col("begin"))).over(until)
    renewed = joined.withColumn("start", start).withColumn("session", session_id(["remote_addr"], F.col("start")))
    changed = renewed.where(F.col("grows") & ~F.col("remote_user").eqNullSafe(F.col("session")))
    return changed.groupBy(F.col("remote_user").alias("visit"), "session").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))


def add_to_detail(hits: DataFrame, ranges: DataFrame, root: str, source: str | None = None, gap_seconds: int = DEFAULT_GAP_SECONDS,
                  null_keys: bool = True) -> list[str]:
    """Add hits to the stored detail and return the dates that changed.

    The new hits form visits, which may join or extend stored visits of their
    address.  Only dates that hold a new row or a changed visit are written.
    Hits that are already stored are skipped, so adding them again changes
    nothing.  ``source`` marks the new rows in a table with a ``source``
    column.  ``null_keys=False`` tells that no hit lacks its address.
    """
    path = table_path(root, DETAIL_TABLE)

    def detail(visits: DataFrame) -> DataFrame:
        rows = detail_ops.weblog_detail(detail_ops.pageviews(visits), ranges)
        return rows if source is None else rows.select(F.lit(source).alias("source"), *rows.columns)

    stored = stored_detail(detail(detail_ops.without_visits(hits)), root)
    known = stored if source is None else stored.where(F.col("source") == source)
    new = hits.join(known.select(LINE_KEY), LINE_KEY, "left_anti")
    added = cut_lineage(detail(sessionize(new, gap_seconds=gap_seconds, null_keys=null_keys)))
    changes = cut_lineage(visit_changes(stored, added, gap_seconds))
    touched = changes.select(F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))).alias("day")).select(F.col("day").cast("string").alias("datestr"))
    days = sorted(r.datestr for r in added.select("datestr").union(touched).distinct().collect())
    if days:
        sessions = changes.select("visit", "session")
        if changes.count() <= BROADCAST_VISITS:
            sessions = F.broadcast(sessions)
        rows = stored.where(F.col("datestr").isin(days)).unionByName(added)
        renewed = rows.join(sessions, F.col("remote_user") == F.col("visit"), "left")
        renewed = renewed.withColumn("remote_user", F.coalesce("session", "remote_user")).select(stored.columns)
        # Dates are replaced when all rows are written, so they can be read until then.
        sinks.write_partitions(renewed, path)
    return days


def stored_detail(detail: DataFrame, root: str) -> DataFrame:
    """The stored rows of a detail with the columns of ``detail``; there may be none yet."""
    return sinks.read_partitions(detail.sparkSession, table_path(root, DETAIL_TABLE), schema=detail.schema)


def warehouse_refresh(access_log: DataFrame, ranges: DataFrame, root: str) -> DataFrame:
    """Build detail, dimensions and reports from raw log lines under ``root``.

    Returns one row per table with the rows it holds after the run.
    Rerunning replaces the same tables and detail dates.
    """
    stored = write_detail(detail_from_log(access_log, ranges), root, spread=False)
    names = write_reports(stored, root)
    return row_counts(access_log.sparkSession, root, [DETAIL_TABLE, *names])


def warehouse_refresh_from_visits(visit_lines: DataFrame, ranges: DataFrame, root: str) -> DataFrame:
    """The warehouse from sessionized visit files, keeping their sessions."""
    spark = visit_lines.sparkSession
    pageviews, _ = load_visits(visit_lines)
    pv_path = table_path(root, PAGEVIEWS_TABLE)
    sinks.write_partitions(pageviews, pv_path)
    stored_pv = sinks.read_partitions(spark, pv_path, schema=pageviews.schema)
    stored = write_detail(detail_ops.weblog_detail(stored_pv, ranges), root)
    names = write_reports(stored, root)
    return row_counts(spark, root, [PAGEVIEWS_TABLE, DETAIL_TABLE, *names])


def export_reports_delimited(root: str, export_root: str, spark: SparkSession) -> DataFrame:
    """Write the nine stored reports as headerless text folders.

    Returns ``table_name, lines`` counted by reading the folders back.
    """
    parts = []
    for name, _ in reports.REPORT_TABLES.items():
        table, cols = reports.REPORT_TABLES[name]
        df = spark.read.parquet(table_path(root, table)).select(*cols)
        out = table_path(export_root, table)
        sinks.export_delimited(df, out, sep=EXPORT_SEPARATORS[table])
        parts.append(
            spark.read.text(out).agg(F.count(F.lit(1)).alias("lines")).select(F.lit(table).alias("table_name"), "lines")
        )
    return reduce(DataFrame.unionByName, parts)


def split_by_arrival(access_log: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    late = F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz")
    return access_log.where(~late), access_log.where(late)


def rerun_late_dates(access_log: DataFrame, ranges: DataFrame, root: str, cutoff: str) -> DataFrame:
    """Build the detail from lines that arrived before ``cutoff``, then add the later ones.

    Only late lines are parsed again, and only dates that they change are
    written.  Returns ``datestr, rows`` of the final table.
    """
    before, late = split_by_arrival(access_log, cutoff)
    first = write_detail(detail_from_log(before, ranges), root, spread=False)
    add_to_detail(cleaning.clean_hits(late), ranges, root, null_keys=False)
    return stored_detail(first, root).groupBy("datestr").agg(F.count(F.lit(1)).alias("rows"))


def _report_day(table: str) -> F.Column:
    if table == "dw_avgpv_user_d":
        return F.col("day")
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def merge_late_report_rows(access_log: DataFrame, ranges: DataFrame, root: str, cutoff: str) -> DataFrame:
    """Build the nine reports from lines before ``cutoff``, then replace only
    the rows of the days that later lines change.

    Rows of other days are kept as stored; rows of affected days are
    replaced by the recomputed rows, so stale rows vanish.  Each merged
    table is checkpointed before it overwrites its source folder.
    """
    spark = access_log.sparkSession
    before, late = split_by_arrival(access_log, cutoff)
    first_detail = write_detail(detail_from_log(before, ranges), root, spread=False)
    tables = {name: reports.REPORT_TABLES[name][0] for name in reports.REPORTS}
    built = build_reports(first_detail)
    for table in tables.values():
        sinks.refresh_table(built[table], table_path(root, table))

    days = add_to_detail(cleaning.clean_hits(late), ranges, root, null_keys=False)
    renew_report_days(stored_detail(first_detail, root), root, days)
    return row_counts(spark, root, list(tables.values()))


def renew_report_days(detail: DataFrame, root: str, days: list[str]) -> None:
    """Replace the rows of some days in the nine stored reports by those of the stored detail.

    Rows of other days stay as stored, and only the named dates of the detail are read.
    """
    built = build_reports(reports.select_days(detail, days))
    for name in reports.REPORTS:
        table, _ = reports.REPORT_TABLES[name]
        fresh = built[table]
        path = table_path(root, table)
        kept = detail.sparkSession.read.schema(fresh.schema).parquet(path).where(~_report_day(table).isin(days))
        # Checkpointed, since it replaces what it is read from.
        sinks.refresh_table(cut_lineage(kept.unionByName(fresh)), path)


def renew_dimensions(spark: SparkSession, root: str) -> None:
    """Store the four dimensions anew from the stored reports, which hold all their members."""
    for name, source in reports.DIMENSION_SOURCES.items():
        report = spark.read.parquet(table_path(root, reports.REPORT_TABLES[source][0]))
        sinks.refresh_table(reports.DIMENSIONS[name](report), table_path(root, name))


def erase_addresses(detail: DataFrame, root: str, addresses: list[str]) -> DataFrame:
    """Erase client addresses from all tables of a stored warehouse.

    ``detail`` is the stored detail, beside which lie the dimensions, the
    reports and the rejected lines.  Addresses compare as exact text; in a
    rejected line, the address is what stands before the first space.  Only
    dates with erased rows are written.  Visits are formed per address, so
    those of other clients stay as they are.

    Returns ``table_name, rows_before, rows_after`` for every table.  Erasing
    again, or erasing nothing, changes nothing.
    """
    spark = detail.sparkSession
    names = [*reports.DIMENSIONS, *[table for table, _ in reports.REPORT_TABLES.values()], REJECTS_TABLE]
    before = cut_lineage(row_counts(spark, root, names).withColumnRenamed("row_count", "rows_before"))

    rejects_path = table_path(root, REJECTS_TABLE)
    rejects = spark.read.parquet(rejects_path)
    in_reject = F.substring_index("value", " ", 1).isin(addresses)
    if not rejects.where(in_reject).isEmpty():
        sinks.refresh_table(cut_lineage(rejects.where(~F.coalesce(in_reject, F.lit(False)))), rejects_path)

    erased = F.coalesce(F.col("remote_addr").isin(addresses), F.lit(False))
    # One row for each date, which also tells how many rows the detail holds before and after.
    dates = detail.groupBy("datestr").agg(F.count_if(erased).alias("erased"), F.count_if(~erased).alias("kept")).collect()
    found = [r for r in dates if r.erased]
    if found:
        days = [r.datestr for r in found]
        path = table_path(root, DETAIL_TABLE)
        # Dates are replaced when all rows are written, so they can be read until then.
        sinks.write_partitions(reports.select_days(detail, days).where(~erased), path)
        for day in [r.datestr for r in found if not r.kept]:
            # Writing by date leaves dates without rows alone, so an emptied one is replaced by itself.
            detail.where("false").drop("datestr").write.mode("overwrite").parquet(f"{path}/datestr={day}")
        renew_report_days(stored_detail(detail, root), root, days)
        renew_dimensions(spark, root)
    after = row_counts(spark, root, names).withColumnRenamed("row_count", "rows_after")
    kept = sum(r.kept for r in dates)
    detail_rows = [(DETAIL_TABLE, kept + sum(r.erased for r in dates), kept)]
    counts = before.join(after, "table_name")
    return spark.createDataFrame(detail_rows, counts.schema).unionByName(counts)

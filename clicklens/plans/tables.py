"""Jobs that store what they compute: staging tables, dimensions, reports and text files.

Each takes the session, the folder of input tables and optionally ``root``,
the warehouse folder.  Without one, a new folder under the session's
``spark.checkpoint.dir`` is used.  All return the stored rows.  Running a job
again replaces what it stored.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import addresses, cleaning, detail as detail_ops, geo, sharing
from clicklens.plans import jobs, warehouse
from clicklens.session import new_work_dir
from clicklens.sources import delimited, sinks
from clicklens.sources.lines import LINE_KEY, read_table

log = logging.getLogger(__name__)


def _root(spark: SparkSession, root: str | None) -> str:
    return root or new_work_dir(spark, "warehouse")


def _report(counts: DataFrame, what: str) -> None:
    """Log the number of rows set aside per reason, a handful of figures."""
    for reason, n in counts.collect():
        log.warning("%s: %s, %d", what, reason, n)


# ---- cleaning -------------------------------------------------------------------

def clean_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write accepted hits as quoted CSV and rejects to a quarantine folder.

    Returns the rejected lines per reason, read back from the quarantine.
    """
    spark = lines.sparkSession
    parsed = cleaning.distinct_parsed_lines(lines)
    stored = f"{output}/_parsed"
    parsed.select(*cleaning.HIT_COLUMNS, "value", "reject_reason").write.mode("overwrite").parquet(stored)
    hits, rejects = cleaning.split_rejects(spark.read.parquet(stored))
    sinks.export_delimited(hits.select(*cleaning.HIT_COLUMNS), f"{output}/hits", sep=",", quote_empty=True)
    rejects.select(*LINE_KEY, "value", "reject_reason").write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine").groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def clean_access_log(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Accepted hits, stored as quoted text beside a quarantine of rejected lines."""
    root = _root(spark, root)
    _report(clean_lines(jobs.access_log(spark, base), root), "rejected log lines")
    hits, _ = cleaning.split_rejects(spark.read.parquet(f"{root}/_parsed"))
    return hits.select(*cleaning.HIT_COLUMNS)


def write_hit_detail(lines: DataFrame, output: str) -> DataFrame:
    """Write the ten-column hit detail of cleaned-hit rows as quoted CSV.

    Malformed rows go to ``output/malformed``; returns them per reason.
    """
    spark = lines.sparkSession
    hits, malformed = delimited.read_cleaned_hits(lines)
    detail_ops.hit_detail(hits, keep=LINE_KEY).write.mode("overwrite").parquet(f"{output}/_detail")
    detail = spark.read.parquet(f"{output}/_detail")
    sinks.export_delimited(detail.drop(*LINE_KEY), f"{output}/detail", sep=",", quote_empty=True)
    malformed.write.mode("overwrite").parquet(f"{output}/malformed")
    return spark.read.parquet(f"{output}/malformed").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def hit_detail_export(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The hit detail of cleaned hit files, stored as quoted text."""
    root = _root(spark, root)
    _report(write_hit_detail(read_table(spark, f"{base}/hit_lines.parquet"), root), "malformed cleaned hits")
    return spark.read.parquet(f"{root}/_detail")


def load_ip_ranges(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Valid address ranges; skipped lines are stored beside them and reported."""
    root = _root(spark, root)
    ranges, skipped = geo.load_ip_ranges(read_table(spark, f"{base}/ip_range_lines.parquet"))
    left_out = warehouse.replaced_table(skipped, root, "ip_ranges_skipped")
    _report(left_out.groupBy("skip_reason").count(), "skipped range lines")
    return warehouse.replaced_table(ranges, root, "ip_ranges")


def load_visit_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Pageviews of visit files, stored by load date; malformed rows are set aside."""
    root = _root(spark, root)
    pageviews, malformed = delimited.load_visits(read_table(spark, f"{base}/visit_lines.parquet"))
    set_aside = warehouse.replaced_table(malformed, root, "pageviews_malformed")
    _report(set_aside.groupBy("reason").count(), "malformed visit rows")
    path = warehouse.table_path(root, warehouse.PAGEVIEWS_TABLE)
    sinks.write_partitions(pageviews, path)
    return sinks.read_partitions(spark, path, schema=pageviews.schema)


# ---- weblog detail --------------------------------------------------------------

def build_weblog_detail(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The weblog detail of the raw log, stored by date."""
    return warehouse.write_detail(jobs.weblog_detail(spark, base), _root(spark, root), spread=False)


def weblog_detail_from_visits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The weblog detail of visit files, stored by load date."""
    return warehouse.write_detail(jobs.weblog_detail_from_visits(spark, base), _root(spark, root))


def backfill_cleaned_hits(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The stored weblog detail of the raw log with an archive of cleaned hits added."""
    root = _root(spark, root)
    detail = jobs.weblog_detail(spark, base)
    stored = warehouse.write_detail(detail.select(F.lit("log").alias("source"), *detail.columns), root, spread=False)
    hits, malformed = delimited.read_cleaned_hits(read_table(spark, f"{base}/hit_lines.parquet"))
    set_aside = warehouse.replaced_table(malformed, root, "archive_malformed")
    _report(set_aside.groupBy("reason").count(), "malformed archive rows")
    warehouse.add_to_detail(hits, jobs.ip_ranges(spark, base), root, source="archive")
    return warehouse.stored_detail(stored, root)


def shareable_detail(spark: SparkSession, base: str, secret: bytes | None = None, root: str | None = None) -> DataFrame:
    """A stored copy of the weblog detail that reveals no client address.

    Copies made with the same ``secret`` have the same stand-ins.  Without
    one, a new random secret is used and forgotten, so no other copy matches.
    """
    shared = sharing.shareable_detail(jobs.weblog_detail(spark, base), secret or secrets.token_bytes(32))
    path = warehouse.table_path(_root(spark, root), "shareable_detail")
    sinks.write_partitions(shared, path, spread=False)
    return sinks.read_partitions(spark, path, schema=shared.schema)


def detail_by_address(detail: DataFrame, root: str) -> DataFrame:
    """Store a detail in the order of its addresses, for lookups that read little of it.

    Files and their row groups hold a narrow span of addresses each, and a
    Bloom filter tells which addresses of the span are there.  A busy address
    takes several files.
    """
    spark, path = detail.sparkSession, warehouse.table_path(root, "detail_by_address")
    stored = warehouse.write_detail(detail, root, spread=False)
    files = max(1, -(-stored.count() // 1_000_000), spark.sparkContext.defaultParallelism)
    (
        stored.repartitionByRange(files, "remote_addr", *LINE_KEY).sortWithinPartitions("remote_addr")
        .write.mode("overwrite").option("parquet.bloom.filter.enabled#remote_addr", "true").option("parquet.block.size", 16 << 20)
        .parquet(path)
    )
    return spark.read.schema(detail.schema).parquet(path)


def hits_of_addresses(spark: SparkSession, base: str, wanted: list[str] | None = None, root: str | None = None) -> DataFrame:
    """All detail rows of the given client addresses, by default the ten with most missing pages."""
    stored = detail_by_address(jobs.weblog_detail(spark, base), _root(spark, root))
    return stored.where(F.col("remote_addr").isin(_with_missing_pages(stored) if wanted is None else wanted))


def _with_missing_pages(detail: DataFrame) -> list[str]:
    """The ten client addresses that asked for missing pages most often."""
    missing = detail.where("status = 404").groupBy("remote_addr").count()
    return [r.remote_addr for r in missing.orderBy(F.desc("count"), "remote_addr").limit(10).collect()]


def erase_addresses(spark: SparkSession, base: str, wanted: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Build the warehouse of the raw log and erase client addresses from all its tables.

    The addresses are by default the ten with most missing pages.  Returns
    the rows of each table before and after.  The raw log stays as it is.
    """
    root, lines = _root(spark, root), jobs.access_log(spark, base)
    warehouse.warehouse_refresh(lines, jobs.ip_ranges(spark, base), root)
    warehouse.replaced_table(cleaning.rejected_lines(lines), root, warehouse.REJECTS_TABLE)
    detail = warehouse.stored_detail(jobs.weblog_detail(spark, base), root)
    return warehouse.erase_addresses(detail, root, _with_missing_pages(detail) if wanted is None else wanted)


def ips_by_date_range(spark: SparkSession, base: str, ranges: list | None = None, root: str | None = None) -> DataFrame:
    """Distinct client addresses in ranges of dates, from bitmaps stored for each date."""
    root = _root(spark, root)
    # An address counts once a date, so repeats of its lines make no difference.
    hits = cleaning.parsed_lines(jobs.access_log(spark, base), ["ts", "ip"]).where("reject_reason is null")
    bitmaps, others = addresses.address_bitmaps(hits)
    bitmaps, others = warehouse.replaced_table(bitmaps, root, "address_bitmaps"), warehouse.replaced_table(others, root, "address_texts")
    return addresses.addresses_in_ranges(bitmaps, others, ranges)


def traffic_cube(spark: SparkSession, base: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    """Stored pageview counts of the lines that arrived before ``cutoff``, with those of later lines added."""
    root, ranges = _root(spark, root), jobs.ip_ranges(spark, base)
    before, late = warehouse.split_by_arrival(jobs.access_log(spark, base), cutoff or jobs.default_cutoff(spark, base))

    def detail(lines: DataFrame) -> DataFrame:
        return detail_ops.plain_detail(cleaning.clean_hits(lines, ["ts", "ip", "user_agent"]), ranges)

    warehouse.store_cube(detail(before), root)
    warehouse.add_to_cube(detail(late.join(before.select(LINE_KEY), LINE_KEY, "left_anti")), root)
    return warehouse.stored_cube(spark, root).drop("datestr")


# ---- dimensions and reports -----------------------------------------------------

def dim_time(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.dim_time(spark, base), _root(spark, root), "dim_time")


def dim_browser(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.dim_browser(spark, base), _root(spark, root), "dim_browser")


def dim_os(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.dim_os(spark, base), _root(spark, root), "dim_os")


def dim_region(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.dim_region(spark, base), _root(spark, root), "dim_region")


def pvs_by_hour(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_hour(spark, base), _root(spark, root), "dw_pvs_hour")


def pvs_by_day(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_day(spark, base), _root(spark, root), "dw_pvs_day")


def pvs_by_browser(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_browser(spark, base), _root(spark, root), "dw_pvs_browser")


def pvs_by_os(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_os(spark, base), _root(spark, root), "dw_pvs_os")


def pvs_by_region(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_region(spark, base), _root(spark, root), "dw_pvs_region")


def daily_visitors(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.daily_visitors(spark, base), _root(spark, root), "dw_uv")


def daily_ips(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.daily_ips(spark, base), _root(spark, root), "dw_ip")


def avg_pvs_per_visitor(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.avg_pvs_per_visitor(spark, base), _root(spark, root), "dw_avgpv_user_d")


def pvs_by_referer_hour(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return warehouse.replaced_table(jobs.pvs_by_referer_hour(spark, base), _root(spark, root), "dw_pvs_referer_h")

"""Command-line entry points (``spark-submit -m`` or ``python -m clicklens.plans.cli``).

    clean       raw log files or a table of lines -> quoted CSV hits,
                quarantined rejects, counts per reject reason
    hit-detail  cleaned-hit files or a table of lines -> quoted CSV hit detail,
                malformed rows set aside
    warehouse   raw log + IP range file -> detail, dimensions, nine reports
    export      stored reports -> headerless text folders

Inputs ending in ``.parquet`` are read as tables of lines; anything else as
text files (one row per line).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.geo import load_ip_ranges
from clicklens.plans import tables, warehouse
from clicklens.session import get_spark
from clicklens.sources.lines import read_table, read_text_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path)
    return read_text_lines(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicklens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("clean")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("hit-detail")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("warehouse")
    p.add_argument("log")
    p.add_argument("ranges")
    p.add_argument("root")
    p = sub.add_parser("export")
    p.add_argument("root")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = get_spark("clicklens-" + args.command)
    if args.command == "clean":
        result = tables.clean_lines(read_lines(spark, args.input), args.output)
    elif args.command == "hit-detail":
        result = tables.write_hit_detail(read_lines(spark, args.input), args.output)
    elif args.command == "warehouse":
        ranges, _ = load_ip_ranges(read_lines(spark, args.ranges))
        result = warehouse.warehouse_refresh(read_lines(spark, args.log), ranges, args.root)
    else:
        result = warehouse.export_reports_delimited(args.root, args.output, spark)
    result.show(truncate=False)


if __name__ == "__main__":
    main()

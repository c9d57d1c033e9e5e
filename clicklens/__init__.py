"""clicklens: web access-log (clickstream) analytics on Spark DataFrames.

Raw server log lines are parsed and cleaned into hits, grouped into visits,
enriched with time parts, browser, operating system, referer parts and
IP-range geography, and loaded into a date-partitioned warehouse with
traffic reports.
"""

__version__ = "0.1.0"

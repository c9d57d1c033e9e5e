"""Browser and operating system of a user agent.

The browser is the product token before the first '/', so most agents are
'Mozilla'.  The operating system is the first of a fixed list found in the
agent, case-insensitively and ignoring spaces.  Agents with no '/' followed
by another character are 'others' on both counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating system names, in match priority and output spelling.
OS_NAMES = ["Windows", "macos", "linux"]

UNKNOWN_CLIENT = "others"


def _has_product(agent: Column) -> Column:
    return F.coalesce(agent.rlike("/[^/]"), F.lit(False))


def browser(agent: Column) -> Column:
    return F.when(_has_product(agent), F.substring_index(agent, "/", 1)).otherwise(F.lit(UNKNOWN_CLIENT))


def operating_system(agent: Column) -> Column:
    squeezed = F.lower(F.replace(agent, F.lit(" "), F.lit("")))
    expr = F.when(~_has_product(agent), F.lit(UNKNOWN_CLIENT))
    for name in OS_NAMES:
        expr = expr.when(squeezed.contains(name.lower()), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_CLIENT))


def with_client(df, agent_col: str = "user_agent"):
    """Add ``browser`` and ``os`` classified from ``agent_col``."""
    agent = F.col(agent_col)
    return df.withColumns({"browser": browser(agent), "os": operating_system(agent)})

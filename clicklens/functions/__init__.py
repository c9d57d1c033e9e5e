"""Column-level building blocks: every function returns built-in Spark Columns."""

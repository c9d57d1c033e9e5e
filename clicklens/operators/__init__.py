"""Table-to-table operators of the clickstream warehouse."""

"""Jobs that compose operators over input tables, and warehouse runs."""

"""Jobs over one directory of telemetry tables.

Each job reads the tables it needs from ``base_dir`` with their declared schemas, calls the operators and
returns a DataFrame. Parameters default to the report moment the fleet reports are built for.
Reference SQL (DuckDB dialect, over views named like the tables) sits beside the jobs it checks.
"""

DEFAULT_AS_OF = "2026-12-31 00:00:00"

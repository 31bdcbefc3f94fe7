"""fleetlens: telemetry analytics and data retention for a fleet of database servers, on Spark.

Collectors deliver counters, waits, sessions, backups, job runs, logs and storage sizes as tables.
The operators in :mod:`fleetlens.operators` turn them into graded health summaries, blocking and wait
analyses, capacity trends and per-server reports; :mod:`fleetlens.plans` wires the operators to the
tables of one directory; :mod:`fleetlens.streaming` runs the same logic on arriving rows.
"""

__version__ = "0.1.0"

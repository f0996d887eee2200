"""wardline: turn duplicated, late and amended hospital events into analysis-ready tables.

Subpackages:

* ``functions``  - scalar column expressions (event-time parsing, minute waits, keys)
* ``operators``  - reusable DataFrame operators (latest per key, ordered scans,
  type-2 history, point-in-time joins, validation, quality checks, file ledgers)
* ``sources``    - readers and writers for landing files, converted Parquet,
  the raw table, ledgers and quarantine
* ``plans``      - the emergency-department model and the batch jobs built on it
* ``streaming``  - Structured Streaming ingest and per-micro-batch mart refresh
"""

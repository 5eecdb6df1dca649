"""tideline: incremental analytics over late, revised and unevenly published feeds, on Spark.

The package is organised the way a data team would read it:

* ``functions``  - Column builders: tolerant JSON/number/time parsing, borough rules, minute arithmetic.
* ``sources``    - Readers for fetched feeds, source configuration and failed attempts, batch and stream,
                   plus a Python Data Source that pages a JSON API in parallel time slices.
* ``operators``  - DataFrame operators: landing and upsert, interval filters, gates, exact aggregates,
                   spine and coverage joins, keyed replacement, paging and data checks.
* ``plans``      - The jobs: staging, the daily complaints mart, the cross-source mart, refreshes,
                   ingest runs, monitoring and quality reports.
* ``streaming``  - Structured Streaming versions of landing, mart refresh, alerts and source status.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

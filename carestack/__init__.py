"""carestack: Spark jobs that turn raw health-record exports into versioned,
query-ready tables and a star schema.

Subpackages:

* ``functions`` - column expressions (trimming, pattern tests, timestamp parsing).
* ``sources``   - scans and sinks: CSV exports, snapshots, file listings, catalog.
* ``operators`` - DataFrame -> DataFrame operators: cleanse, keys, SCD2, star
  schema, data quality and analytics.
* ``plans``     - whole-stage jobs: ingest, cleanse, publish, mart, refresh.
* ``streaming`` - Structured Streaming variants of ingest, counts and upserts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""tickwise: event-stream and market-data analytics on Spark.

The package is organised by role:

* ``sources``   - declared schemas, table reads, feed and click ingest, file formats and sinks
* ``functions`` - scalar column helpers (half-up rounding, local exchange time, parsing)
* ``operators`` - reusable DataFrame operators: event-time windows, joins, running
  aggregates, late-data handling and event-sequence detection
* ``plans``     - the jobs built from them: the quote pipeline, dashboards, click-stream
  reports, account pattern detection, rack and camera analytics
* ``streaming`` - Structured Streaming forms of the ingest and stateful jobs

Every job is a plain function from DataFrames (or a table folder) to a DataFrame, so
Catalyst sees the whole plan and can push filters and prune columns down to the scans.
"""

__version__ = "0.1.0"

"""tripflow: taxi-trip warehouse, ingestion and message-feed jobs on Spark.

The package is organised by role:

* ``sources``   - readers: warehouse tables, landing CSV files (with exact
                  file line numbers), message topics (batch or stream).
* ``functions`` - column expressions: message field splitting, lenient
                  casts, timestamp parsing, month labels.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: trip
                  aggregations, dimension joins, integrity checks, message
                  encode/decode, CSV type inference.
* ``plans``     - end-to-end jobs that read a folder of tables (or landing
                  files) and return a DataFrame.
* ``streaming`` - Structured Streaming sources, sinks and running counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

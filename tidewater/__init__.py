"""tidewater: Spark-native analytics for web logs, presence events, keyed-store
write logs, document stores and text.

Every job is a plain function from DataFrames to DataFrames, so Catalyst sees the
whole plan: filters reach the Parquet scan, aggregations combine map-side, and
shuffles happen only where a key demands one.  Modules:

* ``sources``   -- readers with declared schemas (Parquet tables, text, delimited,
                   JSON lines, JDBC, catalog tables)
* ``sinks``     -- writers (text, JSON lines, partitioned folders, SequenceFile,
                   snapshots, JDBC, per-partition callbacks)
* ``functions`` -- column expressions (URL host, IPv4 numbers, packed times,
                   tokenizers)
* ``operators`` -- reusable operators (ranking, range join, cogroup, zip,
                   two-level aggregation, sampling, custom Python hooks)
* ``plans``     -- the analyses, one module per domain
* ``streaming`` -- Structured Streaming jobs
"""

__version__ = "0.1.0"

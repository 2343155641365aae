"""logweave: analytics over keyed event logs on Apache Spark.

A keyed event log is a table of records, each with a key, a value and its
position in the log (``partition``, ``offset``) plus an append ``timestamp``.
The package turns such logs into tables and reports with the Spark DataFrame
and Structured Streaming APIs:

* ``functions``  -- column builders: the seeded validity draw, message keys,
  the default partitioner hash, Avro and JSON record encoders and decoders.
* ``operators``  -- DataFrame -> DataFrame building blocks: changelog
  snapshots and as-of lookups, compaction and retention, consumer offsets,
  skew-safe ordered scans, windows and partition reports.
* ``sources``    -- readers for log tables with declared schemas and writers
  that publish logs and tables atomically.
* ``plans``      -- the batch jobs (order revenue, people feeds, log reports).
* ``streaming``  -- the continuous versions of those jobs, with checkpoints
  and idempotent sinks.
"""

__version__ = "0.1.0"

"""rowsmith: batch and streaming ETL for keyed joins, cogroups, strict lookups and
delimited-text ingest, written as Spark DataFrame plans.

Layout:

* ``functions`` - column expressions (the line split rule, labels, value parsers, line formats).
* ``sources`` / ``sinks`` - reading tables and text, writing named text files and appending to tables.
* ``operators`` - reusable DataFrame -> DataFrame building blocks (joins with fills, strict lookups,
  cogroups, connected components, sampling, user-function hooks).
* ``plans`` - the jobs and reports, each a function over DataFrames plus a runner that reads a
  folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the datashare jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "session"]

"""flatlog: turn delimited application logs with nested JSON payloads into flat tables on Spark.

A log line is ``<serialNumber>|#$<bizCode>|#$<JSON object>``.  The library splits and
validates such lines, infers or applies a payload schema, expands nested arrays into rows
and objects into columns, applies a caller's SQL select list, and writes daily ORC
partitions.  It also provides the reports a data team runs over the landed logs and the
flattened history, and streaming variants of the jobs.

Every public function takes and returns Spark DataFrames (or writes with Spark), so the
work is distributed; Python only walks schemas on the driver to build column expressions.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

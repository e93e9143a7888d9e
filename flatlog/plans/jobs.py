"""The daily overwrite job and the append job.

Both read one table's lines for one day, drop lines without three envelope parts, send
lines whose payload is not a JSON object to the day's reject folder, flatten the rest,
apply the table's SELECT list and write the day's ORC partition:

* ``run_daily_job`` replaces ``<output>/<table>/dt=<date>``; rerunning it gives the same
  partition, and other days are untouched;
* ``run_append_job`` adds one new file to that folder per run; a rerun adds the rows again.

The lines come from any source: text files (``sources.scan_daily_logs`` /
``sources.scan_log_path``) or a table of landed lines filtered by the scan rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.operators.select import select_fields
from flatlog.plans.flatten import flatten_payloads, resolve_schema, split_envelope, usable_lines, with_validity
from flatlog.session import prepare_session
from flatlog.sinks.partitions import (
    read_partition,
    write_partition_append,
    write_partition_overwrite,
    write_rejects,
)


@dataclass
class JobResult:
    """Where a job wrote, and the output schema (to read an empty partition back)."""

    partition: str
    rejects: str | None
    schema: T.StructType
    payload_schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return read_partition(spark, self.partition, self.schema)


def build_output(spark: SparkSession, lines: DataFrame, table_name: str, fields: str,
                 schema: T.StructType | str | None = None) -> tuple[DataFrame, T.StructType]:
    """The table's output rows for ``lines`` (lazy) and the payload schema used."""
    prepare_session(spark)
    return _output_of_usable(spark, usable_lines(lines), table_name, fields, schema)


def _output_of_usable(spark: SparkSession, usable: DataFrame, table_name: str, fields: str,
                      schema: T.StructType | str | None) -> tuple[DataFrame, T.StructType]:
    resolved = resolve_schema(usable, schema)
    flat = flatten_payloads(usable, resolved)
    # A declared schema has every column, so a name that it lacks is misspelled.
    return select_fields(spark, flat, table_name, fields, fill_missing=schema is None), resolved


def run_job(spark: SparkSession, lines: DataFrame, output_root: str, table_name: str, date: str,
            fields: str, schema: T.StructType | str | None = None, mode: str = "overwrite",
            rejects: bool = True, num_files: int | None = 1) -> JobResult:
    """Run the daily (``mode="overwrite"``) or append (``mode="append"``) job for one day.

    The day's lines are split and checked once and kept on executor disk while the schema
    is inferred, the partition written and the rejects saved; a lost executor's share is
    recomputed from the source, and the copy is released when the job ends.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    prepare_session(spark)
    checked = with_validity(split_envelope(lines)).persist(StorageLevel.DISK_ONLY)
    try:
        out, resolved = _output_of_usable(spark, checked.where("valid"), table_name, fields, schema)
        if mode == "overwrite":
            path = write_partition_overwrite(out, output_root, table_name, date)
        else:
            path = write_partition_append(out, output_root, table_name, date, num_files)
        reject_path = None
        if rejects:
            reject_path = write_rejects(
                checked.where(~F.col("valid")).select("value"), output_root, table_name, date,
                mode="overwrite" if mode == "overwrite" else "append",
            )
    finally:
        checked.unpersist()
    return JobResult(path, reject_path, out.schema, resolved)


def run_daily_job(spark: SparkSession, lines: DataFrame, output_root: str, table_name: str,
                  date: str, fields: str, schema: T.StructType | str | None = None,
                  rejects: bool = True) -> JobResult:
    """Rebuild one table's day partition (safe to rerun)."""
    return run_job(spark, lines, output_root, table_name, date, fields, schema, "overwrite", rejects)


def run_append_job(spark: SparkSession, lines: DataFrame, output_root: str, table_name: str,
                   date: str, fields: str, schema: T.StructType | str | None = None,
                   rejects: bool = True, num_files: int | None = 1) -> JobResult:
    """Append one batch of lines to a table's day partition as ``num_files`` new files."""
    return run_job(spark, lines, output_root, table_name, date, fields, schema, "append", rejects, num_files)


__all__ = ["JobResult", "build_output", "run_job", "run_daily_job", "run_append_job"]

"""Shared inputs of the reports: landed lines as each configured table's daily scans see them.

A *tables directory* holds the landed data as Parquet tables: ``log_lines`` (one row per
raw line with its file path), ``log_files`` (the landing manifest), ``table_specs`` (job
arguments per output table) and ``mktread_flat`` (earlier days of the flat MktRead table).
File paths in the manifest are relative to the landing root folder ``logs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.functions.payload import parse_payload
from flatlog.plans.flatten import split_envelope, usable_lines
from flatlog.session import prepare_session
from flatlog.sources.landed import assign_daily_scans, select_daily_scan
from flatlog.sources.specs import TableSpec, load_table_specs, spec_by_name
from flatlog.sources.text_logs import join_path

# Folder the landing manifest's file paths are relative to.
LANDED_ROOT = "logs"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def table_specs(spark: SparkSession, tables_dir: str) -> list[TableSpec]:
    return load_table_specs(spark, join_path(tables_dir, "table_specs.parquet"))


def table_spec(spark: SparkSession, tables_dir: str, table_name: str) -> TableSpec:
    return spec_by_name(table_specs(spark, tables_dir), table_name)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, spread over at least the cluster's default parallelism.

    Parsing a line costs far more than reading it, so a landed-lines table stored as a few
    large row groups would otherwise leave most cores idle; a large table already scans into
    many partitions and is left alone.
    """
    prepare_session(spark)
    return with_parallelism_floor(read_table(spark, tables_dir, "log_lines"))


def with_parallelism_floor(df: DataFrame) -> DataFrame:
    """Round-robin repartition only when the scan gives fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scanned_lines(spark: SparkSession, tables_dir: str, table_names: Sequence[str] | None = None) -> DataFrame:
    """Lines each configured table's scan reads on any day, with ``table_name``, ``log_type``, ``dt``."""
    names = list(table_names) if table_names else [s.table_name for s in table_specs(spark, tables_dir)]
    lines = landed_lines(spark, tables_dir)
    return assign_daily_scans(lines, LANDED_ROOT, names).withColumn("log_type", F.upper("table_name"))


def day_lines(spark: SparkSession, tables_dir: str, table_name: str, day: str) -> DataFrame:
    """Lines of one table's scan of one day (a pushed-down prefix filter on the file path)."""
    return select_daily_scan(landed_lines(spark, tables_dir), LANDED_ROOT, table_name, day)


def kept(lines: DataFrame) -> DataFrame:
    """Lines with three envelope parts, split into serialNumber, bizCode and payload."""
    return split_envelope(lines).where("kept")


def usable(lines: DataFrame) -> DataFrame:
    """Kept lines whose payload is one JSON object."""
    return usable_lines(lines)


def with_fields(lines: DataFrame, ddl: str, name: str = "f") -> DataFrame:
    """Add the payload parsed with a narrow schema (only the fields a report needs) as ``name``.

    The parse is its own projection, so the report can use several fields of it while each
    payload is parsed once.
    """
    return lines.withColumn(name, parse_payload(F.col("payload"), ddl))


# Reference SQL (DuckDB) for the shared inputs above, used to test the reports.  The views
# ``log_lines``, ``log_files``, ``table_specs`` and ``mktread_flat`` are the tables of a tables
# directory.  ``lines`` splits envelopes; ``checked`` marks usable payloads (single quotes are
# read as double quotes, which holds for payloads whose texts carry no apostrophe);
# ``scans`` assigns lines to each configured table's daily scans; ``usable_scans`` keeps the
# usable ones.
LANDED_LINES_SQL = r"""
WITH specs AS (SELECT table_name FROM table_specs),
split AS (
  SELECT line_id, file_name, value,
         string_split(regexp_replace(value, '(\|#\$)+$', ''), '|#$') AS parts
  FROM log_lines),
lines AS (
  SELECT line_id, file_name, value, len(parts) = 3 AS kept,
         CASE WHEN len(parts) = 3 THEN parts[1] END AS serialNumber,
         CASE WHEN len(parts) = 3 THEN parts[2] END AS bizCode,
         CASE WHEN len(parts) = 3 THEN parts[3] END AS payload,
         CASE WHEN len(parts) = 3
              THEN replace(trim(parts[3], ' ' || chr(9) || chr(10) || chr(13)), '''', '"') END AS j
  FROM split),
checked AS (
  SELECT *, kept AND coalesce(CASE WHEN json_valid(j) THEN json_type(j::JSON) = 'OBJECT' END, false) AS valid
  FROM lines),
named AS (
  SELECT *, regexp_extract(file_name, '^logs/([0-9]{8})/[^/]*$', 1) AS folder_day,
         regexp_extract(file_name, '^logs/[0-9]{8}/([^/]*)$', 1) AS base_name
  FROM checked),
scans AS (
  SELECT n.*, s.table_name, upper(s.table_name) AS log_type, n.folder_day AS dt
  FROM named n JOIN specs s
    ON n.folder_day <> '' AND starts_with(n.base_name, upper(s.table_name) || n.folder_day)
   AND ends_with(n.base_name, '.log')),
usable_scans AS (SELECT * FROM scans WHERE valid),
timed AS (
  SELECT *,
    CASE
      WHEN json_type(j, '$.ts') = 'VARCHAR'
           AND regexp_full_match(j ->> '$.ts', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(j ->> '$.ts', '%Y-%m-%d %H:%M:%S')
      WHEN json_type(j, '$.ts') = 'VARCHAR'
           AND regexp_full_match(j ->> '$.ts', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\+08:00')
        THEN try_strptime(substr(j ->> '$.ts', 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
      WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
        THEN make_timestamp(((j ->> '$.ts')::BIGINT + 28800000) * 1000)
    END AS event_ts
  FROM usable_scans)
"""

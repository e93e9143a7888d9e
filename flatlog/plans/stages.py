"""Each stage of the flattening pipeline as its own query over every landed line of a table.

These expose the building blocks the jobs chain together, run over all days of a table's
scans, so a stage can be inspected or reused on the whole landed history:

* MktClick (declared schema): ``filter_well_formed``, ``parse_payload``, ``inject_envelope``,
  ``qualify_keys``, ``select_fields``, ``write_partition_overwrite``;
* MktRead (inferred schema): ``infer_json_table``, ``write_rejects``;
* Orders (branch arrays): ``explode_branches``, ``explode_branches_plain``,
  ``drop_empty_records``, ``write_partition_append``;
* BillQry (arrays beneath an object): ``flatten_structs``, ``explode_arrays_outer``,
  ``normalize_nested``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.payload import parse_payload as parse_payload_column
from flatlog.operators import nested
from flatlog.operators.select import select_fields as select_fields_op
from flatlog.plans.commerce import ORDERS_PAYLOAD_SCHEMA
from flatlog.plans.flatten import (
    ENVELOPE_FIELDS,
    infer_schema,
    parse_schema,
    records,
    rejected_lines,
    split_envelope,
    without_envelope,
)
from flatlog.plans.daily import CLICK_DAY_ROWS_SQL, one_file_a_day
from flatlog.plans.landed import LANDED_LINES_SQL, landed_lines, scanned_lines, table_spec, usable
from flatlog.session import fresh_folder
from flatlog.sinks.partitions import read_table_root

CLICKS, READS, ORDERS, BILLS = "MktClick", "MktRead", "Orders", "BillQry"


def _usable(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return usable(scanned_lines(spark, tables_dir, [table]))


def _click_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    return parse_schema(spark, table_spec(spark, tables_dir, CLICKS).payload_schema)


def filter_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with exactly three envelope parts, split into their parts."""
    lines = split_envelope(landed_lines(spark, tables_dir).select("line_id", "value")).where("kept")
    return lines.select("line_id", "serialNumber", "bizCode", "payload")


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable MktClick payloads parsed with the table's declared schema, one column per key."""
    schema = _click_schema(spark, tables_dir)
    parsed = _usable(spark, tables_dir, CLICKS).select("line_id", parse_payload_column(F.col("payload"), schema).alias("p"))
    return parsed.select("line_id", "p.*")


def inject_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed MktClick payloads with the envelope's serialNumber and bizCode at the root."""
    schema = _click_schema(spark, tables_dir)
    lines = _usable(spark, tables_dir, CLICKS)
    parsed = lines.select("line_id", *ENVELOPE_FIELDS,
                          parse_payload_column(F.col("payload"), without_envelope(schema)).alias("p"))
    return parsed.select("line_id", *ENVELOPE_FIELDS, "p.*")


def qualify_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MktClick records whose nested keys carry their parent's key (``page.pos.row`` -> ``page.page_pos.pos_row``)."""
    return records(_usable(spark, tables_dir, CLICKS), _click_schema(spark, tables_dir), keep=["line_id"])


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MktClick SELECT list over the flat table of all days, exposed under its table name."""
    spec = table_spec(spark, tables_dir, CLICKS)
    flat = nested.normalize_nested(nested.explode_branches(qualify_keys(spark, tables_dir), ["line_id"]))
    return select_fields_op(spark, flat, spec.table_name, spec.fields)


def infer_json_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable MktRead payloads of all days typed by one schema inferred over all of them."""
    lines = _usable(spark, tables_dir, READS)
    schema = infer_schema(lines)
    return lines.select("line_id", parse_payload_column(F.col("payload"), schema).alias("p")).select("line_id", "p.*")


def _order_records(spark: SparkSession, tables_dir: str, qualify: bool = True) -> DataFrame:
    return records(_usable(spark, tables_dir, ORDERS), ORDERS_PAYLOAD_SCHEMA, keep=["line_id"], qualify=qualify)


def explode_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lines expanded into their leaf rows (sibling arrays add rows), objects kept whole."""
    return nested.explode_branches(_order_records(spark, tables_dir), ["line_id"])


def explode_branches_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same expansion on unprefixed keys; a child's value wins over its ancestor's unless NULL."""
    return nested.explode_branches(_order_records(spark, tables_dir, qualify=False), ["line_id"])


def drop_empty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lines that expand to at least one row, with their row counts."""
    counts = nested.branch_row_counts(_order_records(spark, tables_dir), ["line_id"])
    return counts.where(F.col("rows") > 0).select("line_id", "rows")


def _bill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _usable(spark, tables_dir, BILLS)
    return nested.explode_branches(records(lines, infer_schema(lines), keep=["line_id"]), ["line_id"])


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BillQry rows with every struct turned into path-named columns; arrays stay arrays."""
    return nested.flatten_structs(_bill_rows(spark, tables_dir))


def explode_arrays_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened BillQry rows with their top-level arrays outer-exploded (siblings multiply)."""
    return nested.explode_arrays_outer(flatten_structs(spark, tables_dir))


def normalize_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BillQry rows flattened and exploded until no struct or array column remains."""
    return nested.normalize_nested(_bill_rows(spark, tables_dir))


def write_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat MktClick rows of every day written over their day partitions, read back with ``dt``."""
    spec = table_spec(spark, tables_dir, CLICKS)
    flat = nested.normalize_nested(nested.explode_branches(
        records(_usable(spark, tables_dir, CLICKS), _click_schema(spark, tables_dir), keep=["dt"]), ["dt"]))
    out = select_fields_op(spark, flat, spec.table_name, spec.fields + ", dt")
    root = f"{fresh_folder(spark, 'tables')}/{spec.folder}"
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").orc(root)
    return read_table_root(spark, root, out.schema)


def write_partition_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat Orders rows of every day appended to their day partitions (one file per day, several for large ones), read back."""
    spec = table_spec(spark, tables_dir, ORDERS)
    flat = nested.normalize_nested(nested.explode_branches(
        records(_usable(spark, tables_dir, ORDERS), ORDERS_PAYLOAD_SCHEMA, keep=["dt"]), ["dt"]))
    out = select_fields_op(spark, flat, spec.table_name, spec.fields + ", dt")
    root = f"{fresh_folder(spark, 'tables')}/{spec.folder}"
    one_file_a_day(out).write.mode("append").partitionBy("dt").orc(root)
    return read_table_root(spark, root, out.schema)


def write_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable MktRead lines of every day saved unchanged beside the table, read back with their day."""
    root = fresh_folder(spark, "tables")
    bad = rejected_lines(scanned_lines(spark, tables_dir, [READS])).select("dt", "value")
    target = f"{root}/{READS.lower()}/_rejects/run-{uuid.uuid4().hex[:8]}"
    bad.write.partitionBy("dt").text(target)
    return spark.read.schema("value string, dt string").text(target)


# Reference SQL (DuckDB) of the stages above; see ``plans.landed.LANDED_LINES_SQL``.
WELL_FORMED_LINES_SQL = LANDED_LINES_SQL + """
SELECT line_id, serialNumber, bizCode, payload FROM lines WHERE kept
"""

READ_REJECTS_ALL_DAYS_SQL = LANDED_LINES_SQL + """
SELECT value, dt FROM scans WHERE table_name = 'MktRead' AND NOT valid
"""

CLICK_ROWS_ALL_DAYS_SQL = CLICK_DAY_ROWS_SQL.replace(
    "WHERE dt = '20260305' AND table_name = 'MktClick'", "WHERE table_name = 'MktClick'"
).replace("j ->> '$.tags' AS tags\nFROM day", "j ->> '$.tags' AS tags, dt\nFROM day")

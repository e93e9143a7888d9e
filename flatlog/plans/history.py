"""The whole history of a table under one schema, although each day's payloads differ."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.operators.inference import PathTree, grouped_trees
from flatlog.operators.types import col
from flatlog.plans.flatten import flat_schema, flatten_payloads
from flatlog.plans.landed import scanned_lines, table_specs, usable
from flatlog.session import fresh_folder, prepare_session, stored
from flatlog.sinks.partitions import read_table_root
from flatlog.sources.specs import TableSpec
from flatlog.sources.text_logs import join_path


def merged(trees: list[PathTree]) -> PathTree:
    """One profile for the payloads of several: its schema holds all their values."""
    return PathTree((path, stats) for tree in trees for path, stats in tree.stats.items())


def write_history(usable_lines: DataFrame, schema: T.StructType, table_root: str) -> DataFrame:
    """Write flat rows of all days (``dt``) below one root, all with the columns of ``schema``; the table as read back.

    Days that are present are replaced.
    """
    rows = flatten_payloads(usable_lines, schema, keep=["dt"])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").orc(table_root)
    return read_table_root(usable_lines.sparkSession, table_root, rows.schema)


def align_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each table's whole history under one schema; report every day's own type and filled rows per column."""
    prepare_session(spark)
    found = usable(scanned_lines(spark, tables_dir)).select("table_name", "dt", "serialNumber", "bizCode", "payload")
    # Stored, so that lines are split and checked once, and not again for each table.
    lines = stored(found, "lines", by=["table_name"])
    trees = grouped_trees(lines, "payload", ["table_name", "dt"])
    root = fresh_folder(spark, "tables")

    def run(spec: TableSpec) -> list[tuple]:
        days = {dt: tree for (table, dt), tree in trees.items() if table == spec.table_name}
        if not days:
            return []
        schema = merged(list(days.values())).payload_schema()
        types = {field.name: field.dataType.simpleString() for field in flat_schema(schema).fields}
        table = write_history(lines.where(F.col("table_name") == spec.table_name), schema, join_path(root, spec.folder))
        filled = table.groupBy("dt").agg(*(F.count(col(name)).alias(str(i)) for i, name in enumerate(types)))
        counts = {row.dt: row[1:] for row in filled.collect()}
        found = []
        for dt, tree in days.items():
            own = {field.name: field.dataType.simpleString() for field in flat_schema(tree.payload_schema()).fields}
            for (name, data_type), n in zip(types.items(), counts.get(dt, [0] * len(types)), strict=True):
                found.append((spec.table_name, dt, name, own.get(name), data_type, n))
        return found

    specs = table_specs(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        rows = [row for found in pool.map(run, specs) for row in found]
    columns = "table_name string, dt string, column_name string, day_type string, data_type string, filled bigint"
    return spark.createDataFrame(rows, columns)

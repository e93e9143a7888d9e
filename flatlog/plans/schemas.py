"""Schema reports: payload paths and types per log type, shape conflicts, flat columns, drift.

All of them start from one distributed path profile of the usable payloads (see
``operators.profile``).  The profile has one row per distinct path and group, so only that
summary reaches the driver, where the schema rules are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.operators.computed import with_computed
from flatlog.operators.inference import PathTree, grouped_trees
from flatlog.operators.nested import clean_key
from flatlog.functions.payload import JSON_OPTIONS
from flatlog.plans.flatten import flat_schema
from flatlog.plans.landed import scanned_lines, table_specs, usable
from flatlog.session import prepare_session

def _usable_scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return usable(scanned_lines(spark, tables_dir))


def _trees(lines: DataFrame, group_cols: list[str]) -> dict[tuple, PathTree]:
    return grouped_trees(lines, "payload", group_cols)


def _render_path(path: tuple) -> str:
    out = ""
    for step in path:
        out = out + "[]" if step is None else (out + "." + step if out else step)
    return out


def infer_payload_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log type, every leaf path of the usable payloads and the type holding all its values."""
    lines = _usable_scanned(spark, tables_dir)
    trees = _trees(lines, ["log_type"])
    rows = [
        (key[0], _render_path(path), dt.simpleString())
        for key, tree in sorted(trees.items())
        for path, dt in tree.leaves()
    ]
    schema = "log_type string, path string, data_type string"
    return spark.createDataFrame(rows, schema)


def _values_at(v: Column, path: tuple) -> Column:
    """array<variant> of the values at ``path`` in one payload (array steps take every element)."""
    values = F.array(v)
    empty = F.array().cast("array<variant>")
    for step in path:
        if step is None:
            values = F.flatten(F.transform(
                values, lambda x: F.coalesce(F.try_variant_get(x, "$", "array<variant>"), empty)))
        else:
            values = F.filter(
                F.transform(values, _member(step)), lambda x: x.isNotNull())
    return values


def _member(key: str):
    def get(x: Column) -> Column:
        return F.try_element_at(F.try_variant_get(x, "$", "map<string,variant>"), F.lit(key))
    return get


def _is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def _is_array(x: Column) -> Column:
    return F.try_variant_get(x, "$", "array<variant>").isNotNull()


def _is_scalar(x: Column) -> Column:
    return ~F.is_variant_null(x) & ~_is_object(x) & ~_is_array(x)


def shape_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log type, paths holding at least two of objects, arrays and scalars, with counts.

    Which paths conflict is exact from the per-shape kind profile; only those paths are then
    counted over every payload, in one aggregation whose state is three numbers per path.
    """
    lines = _usable_scanned(spark, tables_dir)
    trees = _trees(lines, ["log_type"])
    conflicts = [
        (key[0], path) for key, tree in sorted(trees.items()) for path, st in sorted(tree.stats.items(), key=repr)
        if path and sum(1 for n in (st.objects, st.arrays, st.scalars) if n) >= 2
    ]
    schema = "log_type string, path string, objects bigint, arrays bigint, scalars bigint"
    if not conflicts:
        return spark.createDataFrame([], schema)
    # Lines of other log types have nothing to count, so they aren't parsed again.
    found_in = {log_type for log_type, _ in conflicts}
    tables = [spec.table_name for spec in table_specs(spark, tables_dir) if spec.table_name.upper() in found_in]
    lines = usable(scanned_lines(spark, tables_dir, tables))
    parsed = lines.select("log_type", F.from_json(F.col("payload"), "variant", JSON_OPTIONS).alias("v"))
    # The values at each path are looked up once for all three counts.
    values = {f"v{i}": F.when(F.col("log_type") == log_type, _values_at(F.col("v"), path))
              for i, (log_type, path) in enumerate(conflicts)}
    parsed = with_computed(parsed, values)
    sums = [
        F.coalesce(F.sum(F.size(F.filter(name, test))), F.lit(0)).alias(kind + name[1:])
        for name in values for kind, test in (("o", _is_object), ("a", _is_array), ("s", _is_scalar))
    ]
    totals = parsed.agg(*sums).first()
    rows = [
        (log_type, _render_path(path), totals[f"o{i}"], totals[f"a{i}"], totals[f"s{i}"])
        for i, (log_type, path) in enumerate(conflicts)
    ]
    return spark.createDataFrame(rows, schema)


def flat_name(tree: PathTree, path: tuple) -> str:
    """The flat column name of the value at ``path`` (names qualified by their parent's key)."""
    name = ""
    parent = None
    branch = True
    for i, step in enumerate(path):
        if step is None:
            continue
        qualified = clean_key(step) if parent is None else clean_key(parent) + "_" + clean_key(step)
        name = qualified if branch else name + "_" + qualified
        parent = step
        here = tree.stats.get(path[: i + 1])
        is_array = here is not None and here.arrays and not here.objects
        branch = branch and is_array
    return name


def flat_name_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys containing ``.`` per configured table, with the flat name they receive."""
    lines = _usable_scanned(spark, tables_dir)
    trees = _trees(lines, ["table_name"])
    rows = sorted({
        (key[0], [s for s in path if s is not None][-1], flat_name(tree, path))
        for key, tree in trees.items()
        for path in tree.stats
        if [s for s in path if s is not None] and "." in [s for s in path if s is not None][-1]
        and path[-1] is not None
    })
    return spark.createDataFrame(rows, "table_name string, key string, flat_name string")


def _flat_columns(tree: PathTree) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in flat_schema(tree.payload_schema()).fields]


def flat_schema_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured table, the flat columns and types its payloads of all days flatten to."""
    lines = _usable_scanned(spark, tables_dir)
    trees = _trees(lines, ["table_name"])
    rows = []
    for spec in table_specs(spark, tables_dir):
        tree = trees.get((spec.table_name,), PathTree([]))
        for name, dtype in _flat_columns(tree):
            rows.append((spec.table_name, name, dtype))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def schema_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and day, flat columns that appear, vanish or change type against the previous day.

    Each day's schema is inferred from that day's usable payloads only (one profile job for
    all tables and days).  The first day of a table reports nothing.
    """
    lines = _usable_scanned(spark, tables_dir)
    trees = _trees(lines, ["table_name", "dt"])
    rows = []
    by_table: dict[str, list[str]] = {}
    for table, dt in trees:
        by_table.setdefault(table, []).append(dt)
    for table, days in sorted(by_table.items()):
        previous = None
        for dt in sorted(days):
            cols = dict(_flat_columns(trees[(table, dt)]))
            if previous is not None:
                prev_day, prev_cols = previous
                for name in sorted(set(cols) | set(prev_cols)):
                    old, new = prev_cols.get(name), cols.get(name)
                    if old == new:
                        continue
                    change = "appeared" if old is None else "vanished" if new is None else "type_changed"
                    rows.append((table, dt, prev_day, name, change, old, new))
            previous = (dt, cols)
    schema = ("table_name string, dt string, previous_dt string, column_name string, change string, "
              "previous_type string, data_type string")
    return spark.createDataFrame(rows, schema)


__all__ = [
    "infer_payload_schema_report",
    "shape_conflicts",
    "flat_name_issues",
    "flat_schema_by_type",
    "schema_drift_by_day",
]

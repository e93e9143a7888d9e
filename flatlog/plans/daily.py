"""Job-level queries: the daily and append jobs run over landed lines, and what they write.

Each function takes a tables directory (see ``plans.landed``), runs a job into a fresh
folder below the session's shared checkpoint root and returns what the job wrote, read back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.operators.repeats import drop_duplicate_texts
from flatlog.operators.select import select_fields
from flatlog.plans.commerce import ORDERS_PAYLOAD_SCHEMA
from flatlog.plans.flatten import flatten_payloads, parse_schema, rejected_lines
from flatlog.plans.jobs import build_output, run_append_job, run_daily_job
from flatlog.plans.landed import (
    LANDED_LINES_SQL,
    LANDED_ROOT,
    day_lines,
    landed_lines,
    read_table,
    table_spec,
    table_specs,
    usable,
)
from flatlog.operators.inference import PathTree, grouped_trees
from flatlog.session import fresh_folder, prepare_session
from flatlog.sinks.partitions import (
    compact_partition,
    partition_path,
    read_partition,
    read_table_root,
)
from flatlog.sources.landed import assign_daily_scans, daily_scan_condition

DAY = "20260305"


def daily_table_job(spark: SparkSession, tables_dir: str, table_name: str, day: str = DAY,
                    output_root: str | None = None) -> DataFrame:
    """Rebuild ``table_name``'s day from the landed lines with its configured fields and schema."""
    spec = table_spec(spark, tables_dir, table_name)
    root = output_root or fresh_folder(spark, "tables")
    lines = day_lines(spark, tables_dir, table_name, day)
    result = run_daily_job(spark, lines, root, table_name, day, spec.fields, spec.payload_schema)
    return result.read(spark)


def daily_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MktClick day rebuilt under its declared payload schema."""
    return daily_table_job(spark, tables_dir, "MktClick")


def daily_log_job_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MktRead day rebuilt with its payload schema inferred from the day's payloads."""
    return daily_table_job(spark, tables_dir, "MktRead")


def daily_log_job_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BillQry day, whose arrays beneath an object multiply into rows."""
    return daily_table_job(spark, tables_dir, "BillQry")


def daily_log_job_pkgchg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PkgChg day with every flat column of its declared schema."""
    return daily_table_job(spark, tables_dir, "PkgChg")


def daily_log_job_dedup(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """The MktClick day with byte-identical raw lines taken once (resent files do not double rows)."""
    spec = table_spec(spark, tables_dir, "MktClick")
    lines = drop_duplicate_texts(day_lines(spark, tables_dir, "MktClick", day), "value")
    root = fresh_folder(spark, "tables")
    return run_daily_job(spark, lines, root, "MktClick", day, spec.fields, spec.payload_schema).read(spark)


# Columns of the plain-name order expansion: leaf keys without their parents' prefixes.
PLAIN_ORDER_FIELDS = "serialNumber, bizCode, orderId, sku, qty, price, code, amt"


def daily_log_job_plain_names(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """One day of Orders expanded with unprefixed leaf names; a child's value wins over its ancestor's."""
    prepare_session(spark)
    lines = usable(day_lines(spark, tables_dir, "Orders", day))
    flat = flatten_payloads(lines, ORDERS_PAYLOAD_SCHEMA, qualify=False)
    return select_fields(spark, flat, "Orders", PLAIN_ORDER_FIELDS)


def daily_rejects(spark: SparkSession, tables_dir: str, table_name: str = "MktRead", day: str = DAY) -> DataFrame:
    """Raw lines of the day the job cannot use, as saved beside the table by the daily job."""
    spec = table_spec(spark, tables_dir, table_name)
    root = fresh_folder(spark, "tables")
    lines = day_lines(spark, tables_dir, table_name, day)
    result = run_daily_job(spark, lines, root, table_name, day, spec.fields, spec.payload_schema)
    return spark.read.schema("value string").text(result.rejects)


def selected_paths(spark: SparkSession, tables_dir: str, table_name: str, day: str) -> DataFrame:
    """Manifest file paths that ``table_name``'s scan of ``day`` selects."""
    files = read_table(spark, tables_dir, "log_files").select("file_name")
    return files.where(daily_scan_condition(F.col("file_name"), LANDED_ROOT, table_name, day))


def lines_of_paths(spark: SparkSession, tables_dir: str, paths: DataFrame) -> DataFrame:
    """Landed lines of exactly the given file paths (a semi-join on the path)."""
    return landed_lines(spark, tables_dir).join(paths, "file_name", "left_semi")


def append_log_job(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """Append the Orders files of one day, named as explicit paths, to an empty day partition."""
    spec = table_spec(spark, tables_dir, "Orders")
    lines = lines_of_paths(spark, tables_dir, selected_paths(spark, tables_dir, "Orders", day))
    root = fresh_folder(spark, "tables")
    schema = spec.payload_schema or ORDERS_PAYLOAD_SCHEMA
    return run_append_job(spark, lines, root, "Orders", day, spec.fields, schema).read(spark)


def compact_day_partition(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """Append each Orders file of the day as its own run, then compact the partition to one file.

    All runs share the senders' order schema, so their files and those of other days agree on types.
    """
    spec = table_spec(spark, tables_dir, "Orders")
    paths = selected_paths(spark, tables_dir, "Orders", day)
    names = [r.file_name for r in paths.orderBy("file_name").collect()]
    schema = spec.payload_schema or ORDERS_PAYLOAD_SCHEMA
    root = fresh_folder(spark, "tables")
    result = None
    for name in names:
        one = landed_lines(spark, tables_dir).where(F.col("file_name") == name)
        result = run_append_job(spark, one, root, "Orders", day, spec.fields, schema)
    part = partition_path(root, "Orders", day)
    if result is None:
        out, _ = build_output(spark, day_lines(spark, tables_dir, "Orders", day).limit(0), "Orders",
                              spec.fields, schema)
        return out
    compact_partition(spark, part, fresh_folder(spark, "scratch"))
    return read_partition(spark, part, result.schema)


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flat MktClick row of the day as JSON text that keeps null-valued keys."""
    rows = daily_log_job(spark, tables_dir)
    return rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json"))


def _click_day(spark: SparkSession, tables_dir: str, fields: str, day: str = DAY) -> DataFrame:
    spec = table_spec(spark, tables_dir, "MktClick")
    flat, _ = build_output(spark, day_lines(spark, tables_dir, "MktClick", day), "MktClick",
                           spec.fields, spec.payload_schema)
    return select_fields(spark, flat, "MktClick", fields)


def select_fields_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's aggregate SELECT list over the day's flat MktClick table."""
    return _click_day(spark, tables_dir,
                      "count(*) AS n, count(DISTINCT serialNumber) AS serials, count(DISTINCT bizCode) AS codes")


def select_fields_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's SELECT list with a window expression over the day's flat MktClick table."""
    return _click_day(spark, tables_dir,
                      "serialNumber, bizCode, count(*) OVER (PARTITION BY serialNumber) AS per_serial")


def select_fields_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's DISTINCT SELECT list over the day's flat MktClick table."""
    return _click_day(spark, tables_dir, "DISTINCT bizCode, chan")


def replace_history_day(spark: SparkSession, tables_dir: str, table_root: str, day: str = DAY,
                        runs: int = 2) -> DataFrame:
    """Rebuild one MktRead day inside an existing table root (``runs`` times), then read the root.

    Only ``mktread/dt=<day>`` is replaced; earlier days stay as they are.
    """
    spec = table_spec(spark, tables_dir, "MktRead")
    lines = day_lines(spark, tables_dir, "MktRead", day)
    result = None
    for _ in range(runs):
        result = run_daily_job(spark, lines, table_root, "MktRead", day, spec.fields, spec.payload_schema)
    return read_table_root(spark, f"{table_root.rstrip('/')}/{spec.folder}", result.schema)


def _day_schemas(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[tuple, PathTree]:
    if not names:
        return {}
    lines = usable(assign_daily_scans(landed_lines(spark, tables_dir), LANDED_ROOT, names))
    return grouped_trees(lines, "payload", ["table_name", "dt"])


def _group_days_by_schema(days: list[str], schema_of) -> list[tuple[T.StructType, list[str]]]:
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for day in days:
        schema = schema_of(day)
        groups.setdefault(schema.json(), (schema, []))[1].append(day)
    return list(groups.values())


def one_file_a_day(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out so that each day ``dt`` gives one file, or several if it is large.

    Spark splits days beyond its advisory partition size among several tasks.
    """
    return rows.hint("rebalance", "dt")


def backfill_table(spark: SparkSession, lines: DataFrame, root: str, spec, days: list[str],
                   schema_of) -> dict[str, int]:
    """Rebuild ``days`` of one table from its scanned ``lines`` (with ``dt``); rows per day.

    Days that share a payload schema are written by one job: overwrite tables replace only
    the days present (dynamic partition overwrite), append tables add one file per day, or several to large ones.
    Rejects of all days are written by one job, then moved to ``<table>/_rejects/<D>``.  A
    selected day without rows gets an empty partition.  A rerun replaces overwritten days, even
    those that have no rows any more, and their rejects; it appends to the others.
    """
    table_root = f"{root.rstrip('/')}/{spec.folder}"
    earlier = _day_files(spark, table_root, days)
    for schema, group in _group_days_by_schema(days, schema_of):
        part = lines.where(F.col("dt").isin(group))
        flat = flatten_payloads(usable(part), schema, keep=["dt"])
        out = select_fields(spark, flat, spec.table_name, spec.fields, fill_missing=True)
        if "dt" not in out.columns:
            out = select_fields(spark, flat, spec.table_name, spec.fields + ", dt", fill_missing=True)
        if spec.write_mode == "append":
            one_file_a_day(out).write.mode("append").partitionBy("dt").orc(table_root)
        else:
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("dt").orc(table_root))
    staging = f"{table_root}/_rejects/_staging-{uuid.uuid4().hex[:12]}"
    rejected_lines(lines.where(F.col("dt").isin(days))).select("dt", "value").write.partitionBy("dt").text(staging)
    _move_day_folders(spark, staging, f"{table_root}/_rejects", spec.write_mode)
    present = _day_files(spark, table_root, days)
    emptied = {d for d in days if spec.write_mode != "append" and present[d] and present[d] == earlier[d]}
    counts = {}
    if any(present.values()):
        written = spark.read.schema("dt string").orc(table_root).where(F.col("dt").isin(days))
        counts = {r.dt: r["count"] for r in written.groupBy("dt").count().collect()}
    for day in days:
        if day in emptied or day not in counts:
            empty = flatten_payloads(usable(lines.limit(0)), schema_of(day), keep=[])
            select_fields(spark, empty, spec.table_name, spec.fields, fill_missing=True).write.mode(
                "overwrite").orc(partition_path(root, spec.table_name, day))
            counts[day] = 0
    return {d: counts[d] for d in days}


def _day_files(spark: SparkSession, table_root: str, days: list[str]) -> dict[str, set[str]]:
    """Names of the data files in each day's partition folder."""
    jvm = spark.sparkContext._jvm
    found = {}
    for day in days:
        path = jvm.org.apache.hadoop.fs.Path(f"{table_root}/dt={day}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        found[day] = {name for name in names if name.startswith("part-")}
    return found


def _move_day_folders(spark: SparkSession, staging: str, target: str, mode: str) -> None:
    """Move ``staging/dt=<D>`` folders (made by this run) to ``target/<D>``, then drop staging.

    Where an earlier run left rejects, they are overwritten or appended to, as ``mode`` says.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("dt="):
            dest = jvm.org.apache.hadoop.fs.Path(f"{target}/{name[3:]}")
            if fs.exists(dest):
                lines = spark.read.schema("value string").text(status.getPath().toString())
                lines.write.mode(mode).text(dest.toString())
            else:
                fs.rename(status.getPath(), dest)
    fs.delete(src, True)


def daily_backfill(spark: SparkSession, tables_dir: str, first_day: str = "20260301",
                   last_day: str = "20260314", parallel_tables: int = 5) -> DataFrame:
    """Run every configured table's job for every day with landed files; report rows per partition.

    Schemas left to inference are inferred per table and day in one profile job.  Each
    table is then rebuilt with a few jobs over all its days (see ``backfill_table``), and
    tables run from a few driver threads so the cluster stays busy.
    """
    specs = table_specs(spark, tables_dir)
    files = read_table(spark, tables_dir, "log_files").select("file_name")
    selected = assign_daily_scans(files, LANDED_ROOT, [s.table_name for s in specs], first_day, last_day)
    pairs = sorted({(r.table_name, r.dt) for r in selected.select("table_name", "dt").distinct().collect()})
    trees = _day_schemas(spark, tables_dir, [s.table_name for s in specs if not s.payload_schema])
    root = fresh_folder(spark, "tables")
    lines = assign_daily_scans(landed_lines(spark, tables_dir), LANDED_ROOT, [s.table_name for s in specs],
                               first_day, last_day)

    def run(spec):
        days = sorted(d for t, d in pairs if t == spec.table_name)
        if not days:
            return []

        def schema_of(day: str) -> T.StructType:
            if spec.payload_schema:
                return parse_schema(spark, spec.payload_schema)
            return trees.get((spec.table_name, day), PathTree([])).payload_schema()

        table_lines = lines.where(F.col("table_name") == spec.table_name).drop("table_name")
        counts = backfill_table(spark, table_lines, root, spec, days, schema_of)
        return [(spec.folder, d, counts[d]) for d in days]

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        rows = [row for result in pool.map(run, specs) for row in result]
    return spark.createDataFrame(rows, "table string, dt string, rows bigint")


__all__ = [
    "daily_log_job",
    "daily_log_job_inferred",
    "daily_log_job_bill",
    "daily_log_job_pkgchg",
    "daily_log_job_dedup",
    "daily_log_job_plain_names",
    "daily_rejects",
    "append_log_job",
    "compact_day_partition",
    "rows_to_json",
    "select_fields_aggregate",
    "select_fields_window",
    "select_fields_distinct",
    "replace_history_day",
    "daily_backfill",
    "backfill_table",
]


# Reference SQL (DuckDB) of the day jobs whose rows need no array expansion.

_DAY_SCAN = LANDED_LINES_SQL + """,
day AS (SELECT * FROM scans WHERE dt = '20260305' AND table_name = '{table}')
"""


def _bigint(path: str, obj: str = "j") -> str:
    return f"CASE WHEN json_type({obj}, '{path}') IN ('BIGINT', 'UBIGINT') THEN ({obj} ->> '{path}')::BIGINT END"


CLICK_DAY_ROWS_SQL = _DAY_SCAN.replace("{table}", "MktClick") + f"""
SELECT serialNumber, bizCode, j ->> '$.ts' AS ts, j ->> '$.chan' AS chan,
       {_bigint('$.page.id')} AS page_page_id, j ->> '$.page.name' AS page_page_name,
       {_bigint('$.page.pos.row')} AS page_page_pos_pos_row, {_bigint('$.page.pos.col')} AS page_page_pos_pos_col,
       j ->> '$.adId' AS adId, j ->> '$.tags' AS tags
FROM day WHERE valid
"""

CLICK_DAY_DEDUP_ROWS_SQL = CLICK_DAY_ROWS_SQL.replace(
    "FROM day WHERE valid",
    "FROM (SELECT DISTINCT ON (value) * FROM day) WHERE valid")

READ_DAY_ROWS_SQL = _DAY_SCAN.replace("{table}", "MktRead") + f"""
SELECT serialNumber, bizCode, j ->> '$.ts' AS ts, {_bigint('$.article.id')} AS article_article_id,
       j ->> '$.article.tags' AS article_article_tags, j ->> '$.durSec' AS durSec,
       j ->> '$.dev.os' AS dev_dev_os, j ->> '$.dev.ver' AS dev_dev_ver
FROM day WHERE valid
"""

PACKAGE_DAY_ROWS_SQL = _DAY_SCAN.replace("{table}", "PkgChg") + """
SELECT serialNumber, bizCode, j ->> '$.ts' AS ts, j ->> '$.from.pkg' AS from_from_pkg,
       j ->> '$.to.pkg' AS to_to_pkg, j ->> '$.flowKb' AS flowKb, j ->> '$.reason' AS reason
FROM day WHERE valid
"""

READ_DAY_REJECTS_SQL = _DAY_SCAN.replace("{table}", "MktRead") + "SELECT value FROM day WHERE NOT valid"

CLICK_DAY_AGGREGATE_SQL = """
SELECT count(*) AS n, count(DISTINCT serialNumber) AS serials, count(DISTINCT bizCode) AS codes
FROM (""" + CLICK_DAY_ROWS_SQL + ")"

CLICK_DAY_WINDOW_SQL = """
SELECT serialNumber, bizCode, count(*) OVER (PARTITION BY serialNumber) AS per_serial
FROM (""" + CLICK_DAY_ROWS_SQL + ")"

CLICK_DAY_DISTINCT_SQL = "SELECT DISTINCT bizCode, chan FROM (" + CLICK_DAY_ROWS_SQL + ")"

# Orders rows of the day: each root array (head when it is an array, items, coupons) adds
# the rows of its elements; an item with a gifts array gives one row per gift, otherwise
# one row; a line with no root array gives one row.
_ORDER_DAY = _DAY_SCAN.replace("{table}", "Orders") + """,
o AS (SELECT serialNumber, bizCode, j, j ->> '$.orderId' AS orderId FROM day WHERE valid),
flags AS (
  SELECT *, json_type(j, '$.head') = 'ARRAY' AS head_arr,
         json_type(j, '$.items') = 'ARRAY' AS items_arr, json_type(j, '$.coupons') = 'ARRAY' AS coupons_arr,
         CASE WHEN json_type(j, '$.head') = 'OBJECT' AND json_type(j, '$.head.cust') IN ('BIGINT', 'UBIGINT')
              THEN (j ->> '$.head.cust')::BIGINT END AS head_cust
  FROM o),
items AS (SELECT f.*, unnest(json_extract(j, '$.items[*]')) AS it FROM flags f WHERE items_arr),
gifts AS (SELECT i.*, unnest(json_extract(it, '$.gifts[*]')) AS g FROM items i WHERE json_type(it, '$.gifts') = 'ARRAY'),
coupons AS (SELECT f.*, unnest(json_extract(j, '$.coupons[*]')) AS c FROM flags f WHERE coupons_arr),
heads AS (SELECT f.*, unnest(json_extract(j, '$.head[*]')) AS h FROM flags f WHERE head_arr)
"""

_ITEM_COLUMNS = """it ->> '$.sku', it ->> '$.qty',
       CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (it ->> '$.price')::DOUBLE END"""

ORDER_DAY_ROWS_SQL = _ORDER_DAY + f"""
SELECT serialNumber, bizCode, orderId, head_cust AS head_head_cust, NULL::VARCHAR AS items_sku,
       NULL::VARCHAR AS items_qty, NULL::DOUBLE AS items_price, NULL::VARCHAR AS gifts_sku,
       NULL::VARCHAR AS coupons_code, NULL::BIGINT AS coupons_amt
FROM flags WHERE NOT (head_arr OR items_arr OR coupons_arr)
UNION ALL
SELECT serialNumber, bizCode, orderId, head_cust, NULL, NULL, NULL, NULL, NULL, NULL FROM heads
UNION ALL
SELECT serialNumber, bizCode, orderId, head_cust, {_ITEM_COLUMNS}, NULL, NULL, NULL
FROM items WHERE json_type(it, '$.gifts') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT serialNumber, bizCode, orderId, head_cust, {_ITEM_COLUMNS}, g ->> '$.sku', NULL, NULL FROM gifts
UNION ALL
SELECT serialNumber, bizCode, orderId, head_cust, NULL, NULL, NULL, NULL, c ->> '$.code',
       CASE WHEN json_type(c, '$.amt') IN ('BIGINT', 'UBIGINT') THEN (c ->> '$.amt')::BIGINT END
FROM coupons
"""

# The same rows with plain leaf names: a gift's sku and qty win over its item's.
ORDER_DAY_PLAIN_ROWS_SQL = _ORDER_DAY + """
SELECT serialNumber, bizCode, orderId, NULL::VARCHAR AS sku, NULL::VARCHAR AS qty, NULL::DOUBLE AS price,
       NULL::VARCHAR AS code, NULL::BIGINT AS amt
FROM flags WHERE NOT (head_arr OR items_arr OR coupons_arr)
UNION ALL
SELECT serialNumber, bizCode, orderId, NULL, NULL, NULL, NULL, NULL FROM heads
UNION ALL
SELECT serialNumber, bizCode, orderId, it ->> '$.sku', it ->> '$.qty',
       CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (it ->> '$.price')::DOUBLE END,
       NULL, NULL
FROM items WHERE json_type(it, '$.gifts') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT serialNumber, bizCode, orderId, coalesce(g ->> '$.sku', it ->> '$.sku'), coalesce(g ->> '$.qty', it ->> '$.qty'),
       CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (it ->> '$.price')::DOUBLE END,
       NULL, NULL
FROM gifts
UNION ALL
SELECT serialNumber, bizCode, orderId, NULL, NULL, NULL, c ->> '$.code',
       CASE WHEN json_type(c, '$.amt') IN ('BIGINT', 'UBIGINT') THEN (c ->> '$.amt')::BIGINT END
FROM coupons
"""

# BillQry rows of the day: bills and usage beneath acct multiply, an empty or absent array
# counting as one NULL element.
BILL_DAY_ROWS_SQL = _DAY_SCAN.replace("{table}", "BillQry") + """,
b AS (SELECT serialNumber, bizCode, j,
             CASE WHEN json_type(j, '$.acct.bills') = 'ARRAY' AND json_array_length(j, '$.acct.bills') > 0
                  THEN json_extract(j, '$.acct.bills[*]') ELSE [NULL::JSON] END AS bills,
             CASE WHEN json_type(j, '$.acct.usage') = 'ARRAY' AND json_array_length(j, '$.acct.usage') > 0
                  THEN json_extract(j, '$.acct.usage[*]') ELSE [NULL::JSON] END AS usage
      FROM day WHERE valid),
rows AS (SELECT b.serialNumber, b.bizCode, b.j, t1.bill, t2.use
         FROM b, unnest(b.bills) AS t1(bill), unnest(b.usage) AS t2(use))
SELECT serialNumber, bizCode, j ->> '$.month' AS month,
       CASE WHEN json_type(j, '$.acct.id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.acct.id')::BIGINT END AS acct_acct_id,
       bill ->> '$.item' AS acct_acct_bills_bills_item,
       CASE WHEN json_type(bill, '$.fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (bill ->> '$.fee')::DOUBLE END
         AS acct_acct_bills_bills_fee,
       use ->> '$.kind' AS acct_acct_usage_usage_kind, use ->> '$.kb' AS acct_acct_usage_usage_kb
FROM rows
"""

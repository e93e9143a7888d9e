"""Order, bill and package-change reports over the landed logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.integers import int_text_value
from flatlog.operators.inference import either_shape_field
from flatlog.operators.nested import branch_row_counts
from flatlog.plans.flatten import records
from flatlog.plans.landed import LANDED_LINES_SQL, day_lines, scanned_lines, usable, with_fields

_HEAD = T.StructType([T.StructField("cust", T.LongType()), T.StructField("chan", T.StringType())])

# Orders payloads as the senders define them, fixed up front so no inference pass is needed: quantities stay text
# as sent, prices are doubles, coupon amounts integers; ``head`` is an object in most lines
# and an array of such objects in some.
ORDERS_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("orderId", T.StringType()),
    either_shape_field("head", _HEAD, T.ArrayType(_HEAD)),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("gifts", T.ArrayType(T.StructType([
            T.StructField("sku", T.StringType()),
            T.StructField("qty", T.StringType()),
        ]))),
    ]))),
    T.StructField("coupons", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("amt", T.LongType()),
    ]))),
])


ORDERS = "Orders"
BILLS = "BillQry"
PACKAGES = "PkgChg"

_ITEMS = "items ARRAY<STRUCT<sku: STRING, qty: STRING, price: DOUBLE>>"


def usable_qty(qty_text: Column) -> Column:
    """An item quantity that is a JSON integer or a text of ASCII digits with optional sign.

    Quantities are parsed as text, so a JSON integer arrives as its digits and a fraction
    keeps its point (and is not usable).
    """
    return int_text_value(qty_text, bits=64)


def order_quantity_by_biz(spark: SparkSession, tables_dir: str, day: str = "20260305") -> DataFrame:
    """Item count and usable quantity per business code for one day's order lines."""
    lines = usable(day_lines(spark, tables_dir, ORDERS, day))
    items = F.col("f.items")
    per_line = with_fields(lines, _ITEMS).select(
        "bizCode",
        F.coalesce(F.size(items), F.lit(0)).alias("n"),
        F.aggregate(items, F.lit(0).cast("bigint"),
                    lambda acc, it: acc + F.coalesce(usable_qty(it["qty"]), F.lit(0))).alias("q"),
    )
    return per_line.groupBy("bizCode").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("total_qty"),
    )


def order_revenue_by_sku_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and product code: usable quantity and revenue (quantity times price)."""
    lines = usable(scanned_lines(spark, tables_dir, [ORDERS]))
    items = with_fields(lines, _ITEMS).select("dt", F.explode("f.items").alias("it"))
    qty = usable_qty(F.col("it.qty"))
    price = F.col("it.price")
    return items.groupBy("dt", F.col("it.sku").alias("sku")).agg(
        F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.when(qty.isNotNull() & price.isNotNull(), qty * price)), F.lit(0.0))
        .cast("double").alias("revenue"),
    )


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many orders had each number of items (absent or empty counts as 0)."""
    lines = usable(scanned_lines(spark, tables_dir, [ORDERS]))
    lines = with_fields(lines, "items ARRAY<VARIANT>")
    size = F.coalesce(F.size("f.items"), F.lit(0)).cast("int")
    return lines.groupBy("dt", size.alias("items")).agg(F.count(F.lit(1)).alias("orders"))


def coupon_usage_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and total discount per coupon code over all order logs."""
    lines = usable(scanned_lines(spark, tables_dir, [ORDERS]))
    rows = with_fields(lines, "coupons ARRAY<STRUCT<code: STRING, amt: BIGINT>>").select(
        F.explode("f.coupons").alias("c"))
    return rows.groupBy(F.col("c.code").alias("code")).agg(
        F.count(F.lit(1)).alias("uses"),
        F.coalesce(F.sum("c.amt"), F.lit(0)).cast("bigint").alias("amount"),
    )


def bill_fee_by_month_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed fees per billing month and bill item; each bill entry counted once."""
    lines = usable(scanned_lines(spark, tables_dir, [BILLS]))
    rows = with_fields(lines, "month STRING, acct STRUCT<bills: ARRAY<STRUCT<item: STRING, fee: DOUBLE>>>").select(
        F.col("f.month").alias("month"), F.explode("f.acct.bills").alias("b"))
    return rows.groupBy("month", F.col("b.item").alias("item")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum("b.fee"), F.lit(0.0)).cast("double").alias("total_fee"),
    )


def package_change_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package changes from each package to each other package."""
    lines = usable(scanned_lines(spark, tables_dir, [PACKAGES]))
    lines = with_fields(lines, "from STRUCT<pkg: STRING>, to STRUCT<pkg: STRING>")
    return lines.groupBy(F.col("f.from.pkg").alias("from_pkg"), F.col("f.to.pkg").alias("to_pkg")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def flow_kb_by_serial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: package changes, usable data volumes and their exact total."""
    lines = usable(scanned_lines(spark, tables_dir, [PACKAGES]))
    lines = with_fields(lines, "flowKb STRING").withColumn("kb", int_text_value(F.col("f.flowKb"), bits=64))
    kb = F.col("kb")
    return lines.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(kb).alias("usable"),
        F.coalesce(F.sum(kb), F.lit(0)).cast("bigint").alias("total_kb"),
    )


def vanished_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, usable order lines, and those that flatten to no row because every array is empty.

    A line with no branch array yields one row and never vanishes.  The row count per line
    comes from the same expansion the jobs use, under the fixed Orders payload schema (its
    root arrays are exactly the ones that can hold rows), so no inference pass is needed.
    """
    lines = usable(scanned_lines(spark, tables_dir, [ORDERS]))
    counted = branch_row_counts(records(lines, ORDERS_PAYLOAD_SCHEMA, keep=["dt"]), ["dt"])
    vanished = F.col("has_arrays") & (F.col("rows") == 0)
    return counted.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(vanished).alias("vanished")
    )


# Reference SQL (DuckDB) of the reports above; see ``plans.landed.LANDED_LINES_SQL``.

_ITEM_ROWS = LANDED_LINES_SQL + """,
orders AS (SELECT * FROM usable_scans WHERE table_name = 'Orders'),
items AS (
  SELECT dt, bizCode, unnest(CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items[*]') END) AS it
  FROM orders),
item_values AS (
  SELECT dt, bizCode, it ->> '$.sku' AS sku,
         CASE WHEN regexp_full_match(it ->> '$.qty', '[+-]?[0-9]+') THEN try_cast(it ->> '$.qty' AS BIGINT) END AS qty,
         CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (it ->> '$.price')::DOUBLE END AS price
  FROM items)
"""

ORDER_QUANTITY_SQL = _ITEM_ROWS + """
SELECT o.bizCode, coalesce(sum(n), 0)::BIGINT AS items, coalesce(sum(q), 0)::BIGINT AS total_qty FROM (
  SELECT bizCode, CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') ELSE 0 END AS n,
         0 AS q FROM orders WHERE dt = '20260305'
  UNION ALL
  SELECT bizCode, 0, qty FROM item_values WHERE dt = '20260305') o
GROUP BY o.bizCode
"""

REVENUE_BY_SKU_SQL = _ITEM_ROWS + """
SELECT dt, sku, coalesce(sum(qty), 0)::BIGINT AS quantity,
       coalesce(sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END), 0)::DOUBLE AS revenue
FROM item_values GROUP BY ALL
"""

BASKET_SIZES_SQL = LANDED_LINES_SQL + """
SELECT dt, (CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') ELSE 0 END)::INTEGER AS items,
       count(*) AS orders
FROM usable_scans WHERE table_name = 'Orders' GROUP BY ALL
"""

COUPON_USAGE_SQL = LANDED_LINES_SQL + """
SELECT c ->> '$.code' AS code, count(*) AS uses,
       coalesce(sum(CASE WHEN json_type(c, '$.amt') IN ('BIGINT', 'UBIGINT') THEN (c ->> '$.amt')::BIGINT END), 0)::BIGINT AS amount
FROM (SELECT unnest(CASE WHEN json_type(j, '$.coupons') = 'ARRAY' THEN json_extract(j, '$.coupons[*]') END) AS c
      FROM usable_scans WHERE table_name = 'Orders')
GROUP BY ALL
"""

BILL_FEES_SQL = LANDED_LINES_SQL + """
SELECT month, b ->> '$.item' AS item, count(*) AS bills,
       coalesce(sum(CASE WHEN json_type(b, '$.fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (b ->> '$.fee')::DOUBLE END), 0)::DOUBLE AS total_fee
FROM (SELECT j ->> '$.month' AS month,
             unnest(CASE WHEN json_type(j, '$.acct.bills') = 'ARRAY' THEN json_extract(j, '$.acct.bills[*]') END) AS b
      FROM usable_scans WHERE table_name = 'BillQry')
GROUP BY ALL
"""

PACKAGE_FLOWS_SQL = LANDED_LINES_SQL + """
SELECT j ->> '$.from.pkg' AS from_pkg, j ->> '$.to.pkg' AS to_pkg, count(*) AS changes
FROM usable_scans WHERE table_name = 'PkgChg' GROUP BY ALL
"""

FLOW_KB_SQL = LANDED_LINES_SQL + """
SELECT serialNumber, count(*) AS changes, count(kb) AS usable, coalesce(sum(kb), 0)::BIGINT AS total_kb FROM (
  SELECT serialNumber,
         CASE WHEN regexp_full_match(j ->> '$.flowKb', '[+-]?[0-9]+') THEN try_cast(j ->> '$.flowKb' AS BIGINT) END AS kb
  FROM usable_scans WHERE table_name = 'PkgChg')
GROUP BY serialNumber
"""

# Rows a line yields: head elements when head is an array, coupons, and per item its gifts
# (or one row without a gifts array); a line with no root array yields one.
VANISHED_LINES_SQL = LANDED_LINES_SQL + """,
o AS (SELECT dt, j,
             json_type(j, '$.head') = 'ARRAY' AS head_arr, json_type(j, '$.items') = 'ARRAY' AS items_arr,
             json_type(j, '$.coupons') = 'ARRAY' AS coupons_arr
      FROM usable_scans WHERE table_name = 'Orders'),
n AS (SELECT dt, head_arr OR items_arr OR coupons_arr AS has_arrays,
             (CASE WHEN head_arr THEN json_array_length(j, '$.head') ELSE 0 END)
             + (CASE WHEN coupons_arr THEN json_array_length(j, '$.coupons') ELSE 0 END)
             + (CASE WHEN items_arr THEN coalesce(list_sum(list_transform(json_extract(j, '$.items[*]'),
                   lambda x: CASE WHEN json_type(x, '$.gifts') = 'ARRAY' THEN json_array_length(x, '$.gifts') ELSE 1 END)), 0)
                ELSE 0 END) AS rows
      FROM o)
SELECT dt, count(*) AS lines, count(*) FILTER (WHERE has_arrays AND rows = 0) AS vanished FROM n GROUP BY dt
"""

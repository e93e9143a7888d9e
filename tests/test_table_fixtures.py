"""Log lines rendered from the order tables, flattened, and compared with plain SQL joins."""

import duckdb
import pytest
from pyspark.sql import functions as F

from flatlog.plans.flatten import flatten_lines


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in
            ("orders", "lineitem", "customer", "supplier", "nation")}


def lines_of(key, code, payload):
    return F.concat_ws("|#$", key.cast("string"), code, F.to_json(payload)).alias("value")


def duck(sf001, sql):
    con = duckdb.connect()
    for n in ("orders", "lineitem", "customer", "supplier", "nation"):
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM '{sf001}/{n}.parquet'")
    return sorted(con.sql(sql).fetchall(), key=repr)


def spark_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_one_branch_array(spark, sf001, tables):
    items = tables["lineitem"].groupBy("l_orderkey").agg(F.collect_list(F.struct(
        F.col("l_partkey").alias("part"), F.col("l_quantity").cast("bigint").alias("qty"))).alias("items"))
    orders = tables["orders"].join(items, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    payload = F.struct(F.struct(F.col("o_custkey").alias("cust")).alias("head"),
                       F.coalesce("items", F.array().cast("array<struct<part:bigint,qty:bigint>>")).alias("items"))
    lines = orders.select(lines_of(F.col("o_orderkey"), F.col("o_orderstatus"), payload))
    flat, _ = flatten_lines(lines)
    cols = ["serialNumber", "bizCode", "head_head_cust", "items_part", "items_qty"]
    expected = duck(sf001, """
        SELECT CAST(o_orderkey AS VARCHAR), o_orderstatus, o_custkey, l_partkey, CAST(l_quantity AS BIGINT)
        FROM orders JOIN lineitem ON l_orderkey = o_orderkey""")
    assert spark_rows(flat, cols) == expected


def test_sibling_arrays_union_and_wrapped_arrays_multiply(spark, sf001, tables):
    custs = tables["customer"].groupBy("c_nationkey").agg(
        F.collect_list(F.struct(F.col("c_custkey").alias("id"))).alias("custs"))
    supps = tables["supplier"].groupBy("s_nationkey").agg(
        F.collect_list(F.struct(F.col("s_suppkey").alias("id"))).alias("supps"))
    empty = F.array().cast("array<struct<id:bigint>>")
    nations = (tables["nation"].join(custs, F.col("n_nationkey") == F.col("c_nationkey"), "left")
               .join(supps, F.col("n_nationkey") == F.col("s_nationkey"), "left"))
    arrays = [F.coalesce("custs", empty).alias("custs"), F.coalesce("supps", empty).alias("supps")]
    union_lines = nations.select(lines_of(F.col("n_nationkey"), F.col("n_name"), F.struct(*arrays)))
    flat, _ = flatten_lines(union_lines)
    expected = duck(sf001, """
        SELECT CAST(n_nationkey AS VARCHAR), n_name, c_custkey, CAST(NULL AS BIGINT)
        FROM nation JOIN customer ON c_nationkey = n_nationkey
        UNION ALL
        SELECT CAST(n_nationkey AS VARCHAR), n_name, NULL, s_suppkey
        FROM nation JOIN supplier ON s_nationkey = n_nationkey""")
    assert spark_rows(flat, ["serialNumber", "bizCode", "custs_id", "supps_id"]) == expected

    wrapped = nations.select(lines_of(F.col("n_nationkey"), F.col("n_name"),
                                      F.struct(F.struct(*arrays).alias("geo"))))
    flat, _ = flatten_lines(wrapped)
    expected = duck(sf001, """
        SELECT CAST(n_nationkey AS VARCHAR), n_name, c_custkey, s_suppkey FROM nation
        LEFT JOIN customer ON c_nationkey = n_nationkey LEFT JOIN supplier ON s_nationkey = n_nationkey""")
    assert spark_rows(flat, ["serialNumber", "bizCode", "geo_geo_custs_custs_id",
                             "geo_geo_supps_supps_id"]) == expected

"""Plan shape: with an explicit schema the flattening is JVM-only and shuffle-free."""

from pyspark.sql import types as T

from flatlog.plans.flatten import flatten_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_explicit_schema_plan_has_no_python_and_no_exchange(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("sku", T.StringType())]))),
        T.StructField("w", T.StructType([T.StructField("t", T.ArrayType(T.LongType()))])),
    ])
    lines = spark.createDataFrame([('s|#$B|#${"id":1,"items":[{"sku":"x"}],"w":{"t":[1,2]}}',)], "value string")
    flat, _ = flatten_lines(lines, schema)
    text = plan_text(flat)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert flat.count() == 2


def test_day_scan_pushes_the_prefix_into_parquet(spark, sf001):
    from flatlog.plans.landed import day_lines
    text = day_lines(spark, sf001, "MktClick", "20260305")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,logs/20260305/MKTCLICK20260305)" in text

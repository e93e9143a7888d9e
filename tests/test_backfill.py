"""Rebuilding several days of a table, more than once.  All log lines are made up for the tests."""

import pytest
from pyspark.sql import types as T

from flatlog.plans import daily
from flatlog.sinks.partitions import data_files
from flatlog.sources.specs import TableSpec

SCHEMA = T.StructType([T.StructField("a", T.LongType())])


def backfill(spark, root, mode, lines):
    frame = spark.createDataFrame([(f"1|#$B|#${p}", d) for p, d in lines], "value string, dt string")
    spec = TableSpec("Demo", "serialNumber, a", mode)
    return daily.backfill_table(spark, frame, root, spec, ["20260301", "20260302"], lambda day: SCHEMA)


def rejects(spark, root, day):
    return sorted(r.value for r in spark.read.text(f"{root}/demo/_rejects/{day}").collect())


@pytest.mark.parametrize(("mode", "again"), [("overwrite", 2), ("append", 4)])
def test_rerun(spark, scratch, mode, again):
    lines = [('{"a":1}', "20260301"), ('{"a":2}', "20260301"), ("bad", "20260301"), ('{"a":3}', "20260302")]
    assert backfill(spark, scratch, mode, lines) == {"20260301": 2, "20260302": 1}
    assert backfill(spark, scratch, mode, lines) == {"20260301": again, "20260302": again // 2}
    assert rejects(spark, scratch, "20260301") == ["1|#$B|#$bad"] * (again // 2)


def test_rerun_of_a_day_that_became_empty(spark, scratch):
    backfill(spark, scratch, "overwrite", [('{"a":1}', "20260301"), ('{"a":3}', "20260302")])
    assert backfill(spark, scratch, "overwrite", [('{"a":1}', "20260301")]) == {"20260301": 1, "20260302": 0}
    assert [r.a for r in spark.read.orc(f"{scratch}/demo").collect()] == [1]


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    days = spark.range(200_000).selectExpr("id", "if(id < 100, '20260301', '20260302') AS dt", "uuid() AS text")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        daily.one_file_a_day(days).write.partitionBy("dt").orc(scratch + "/days")
    finally:
        spark.conf.set(size, before)
    files = {day: len(data_files(spark, f"{scratch}/days/dt={day}")) for day in ("20260301", "20260302")}
    assert files["20260301"] == 1 and files["20260302"] > 2

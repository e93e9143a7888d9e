"""Streaming jobs on small landed batches, stopped and restarted between batches."""

import os

# Made-up landed lines of one click file per day: (line_id, file_name, line_no, value).
FILE = "logs/20260305/MKTCLICK20260305_00001.log"


def line(i, ts, serial="s1"):
    return (i, FILE, i, f'{serial}|#$B01|#${{"ts":"{ts}","chan":"app"}}')


def test_misspelled_column_of_a_declared_schema_fails(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from flatlog.plans.jobs import build_output

    lines = spark.createDataFrame([(line(1, "x")[3],)], "value string")
    with pytest.raises(AnalysisException, match="serialNumbr"):
        build_output(spark, lines, "MktClick", "serialNumbr", "ts STRING")

"""Tables stored below the shared checkpoint root."""

from pyspark.sql import functions as F

from flatlog.session import stored


def test_stored_rows_lie_apart_by_group(spark):
    rows = [("Orders", "007"), ("MktRead", "1"), ("MktRead", None)]
    table = stored(spark.createDataFrame(rows, "table_name string, value string"), "lines", by=["table_name"])
    assert sorted(table.select("table_name", "value").collect(), key=str) == sorted(rows, key=str)
    files = table.select("table_name", F.input_file_name().alias("file")).distinct().collect()
    assert all(f"/table_name={row.table_name}/" in row.file for row in files)

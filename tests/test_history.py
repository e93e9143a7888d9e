"""A table's days under one schema.  All log lines are made up for the tests."""

from flatlog.operators.inference import grouped_trees
from flatlog.plans import history
from flatlog.plans.flatten import usable_lines

LONG = 9007199254740993  # no double holds it
DAYS = {
    "20260301": [f'{{"a":{LONG},"b":{{"c":1}},"list":[{{"x":1}},{{"x":2}}]}}', '{"a":null}'],
    "20260302": ['{"a":"text","b":{"c":2.5},"new":true}', '{"a":7,"list":{"x":3}}'],
}


def write(spark, root, tables_dir=None):
    lines = [(f"s{i}|#$B1|#${payload}", dt) for dt, payloads in DAYS.items() for i, payload in enumerate(payloads)]
    lines = usable_lines(spark.createDataFrame(lines, "value string, dt string"))
    trees = grouped_trees(lines, "payload", ["dt"])
    return history.write_history(lines, history.merged(list(trees.values())).payload_schema(), f"{root}/demo")


def test_no_value_is_lost_when_types_change(spark, scratch):
    table = write(spark, scratch)
    types = dict(table.dtypes)
    assert (types["a"], types["new"]) == ("string", "boolean")
    first, second = (table.where(table.dt == dt).collect() for dt in DAYS)
    assert [row.a for row in first if row.a] == [str(LONG)] * 2
    assert {row.a for row in second} == {"text", "7"}
    assert all(spark.read.orc(f"{scratch}/demo/dt={dt}").columns == table.columns[:-1] for dt in DAYS)


def test_report_counts_what_each_day_fills(spark, tmp_path):
    lines = [
        (i * 10 + n, f"logs/{dt}/DEMO{dt}_1.log", n, f"s{n}|#$B1|#${payload}")
        for i, (dt, payloads) in enumerate(DAYS.items()) for n, payload in enumerate(payloads)
    ]
    spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, value string").write.parquet(
        f"{tmp_path}/log_lines.parquet")
    spark.createDataFrame([("Demo", "*", "overwrite", None)], "table_name string, fields string, write_mode string, "
                          "payload_schema string").write.parquet(f"{tmp_path}/table_specs.parquet")
    found = {(row.dt, row.column_name): row for row in history.align_table_history(spark, str(tmp_path)).collect()}
    first, second = ({name: found[dt, name] for day, name in found if day == dt} for dt in DAYS)
    assert first.keys() == second.keys()
    assert (first["a"].day_type, first["a"].data_type, first["a"].filled) == ("bigint", "string", 2)
    assert (second["a"].day_type, second["a"].filled) == ("string", 2)
    assert (first["new"].day_type, first["new"].filled, second["new"].filled) == (None, 0, 1)

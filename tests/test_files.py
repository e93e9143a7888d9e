"""Text scans, day partitions, appends, rejects and compaction on small files."""

import os

import pytest
from flatlog.plans.jobs import run_append_job, run_daily_job
from flatlog.sinks.partitions import compact_partition, data_files, read_partition
from flatlog.sources.text_logs import scan_daily_logs, scan_log_path

# Log lines made up for the test; the layout below also holds deliberately damaged ones.
GOOD = 's|#$B|#${"id":1,"items":[{"sku":"x"},{"sku":"y"}]}'


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def layout(scratch):
    inp = os.path.join(scratch, "in")
    write(f"{inp}/20240101/ORDERS20240101_a.log", [GOOD])
    write(f"{inp}/20240101/ORDERS20240101_b.log", [GOOD, "s|#$B", "s|#$B|#${bad"])
    write(f"{inp}/20240101/ORDERS20240101_c.tmp", [GOOD])
    write(f"{inp}/20240101/orders20240101_d.log", [GOOD])
    write(f"{inp}/20240101/EVENTS20240101_a.log", [GOOD])
    write(f"{inp}/20240102/ORDERS20240102_a.log", [GOOD])
    return scratch, inp


def test_daily_scan_reads_only_matching_files(spark, layout):
    _, inp = layout
    files = {os.path.basename(r.file_name) for r in scan_daily_logs(spark, inp, "20240101", "Orders").collect()}
    assert files == {"ORDERS20240101_a.log", "ORDERS20240101_b.log"}


def test_path_scan_reads_exactly_the_given_files(spark, layout):
    _, inp = layout
    paths = f"{inp}/20240101/ORDERS20240101_c.tmp,{inp}/20240101/orders20240101_d.log"
    files = {os.path.basename(r.file_name) for r in scan_log_path(spark, paths).collect()}
    assert files == {"ORDERS20240101_c.tmp", "orders20240101_d.log"}


def test_overwrite_twice_is_stable_and_leaves_other_days(spark, layout):
    scratch, inp = layout
    out = os.path.join(scratch, "out")
    other = run_daily_job(spark, scan_daily_logs(spark, inp, "20240102", "Orders"), out, "Orders", "20240102", "*")
    for _ in range(2):
        res = run_daily_job(spark, scan_daily_logs(spark, inp, "20240101", "Orders"), out, "Orders", "20240101", "*")
    day = read_partition(spark, res.partition, res.schema)
    assert day.count() == 4
    assert "dt" not in day.columns
    assert read_partition(spark, other.partition, other.schema).count() == 2


def test_overwrite_with_empty_result_empties_the_day(spark, layout):
    scratch, inp = layout
    out = os.path.join(scratch, "out")
    lines = scan_daily_logs(spark, inp, "20240101", "Orders")
    res = run_daily_job(spark, lines, out, "Orders", "20240101", "*")
    empty = run_daily_job(spark, lines.limit(0), out, "Orders", "20240101", "*", schema=res.payload_schema)
    assert read_partition(spark, empty.partition, empty.schema).count() == 0


def test_append_twice_doubles_rows_in_two_files(spark, layout):
    scratch, inp = layout
    out = os.path.join(scratch, "out")
    for _ in range(2):
        res = run_append_job(spark, scan_daily_logs(spark, inp, "20240101", "Orders"), out, "Orders", "20240101", "*")
    assert read_partition(spark, res.partition, res.schema).count() == 8
    assert len(data_files(spark, res.partition)) == 2
    compact_partition(spark, res.partition, os.path.join(scratch, "tmp"))
    assert len(data_files(spark, res.partition)) == 1
    assert read_partition(spark, res.partition, res.schema).count() == 8


def test_rejects_are_saved_unchanged_beside_a_readable_table(spark, layout):
    scratch, inp = layout
    out = os.path.join(scratch, "out")
    res = run_daily_job(spark, scan_daily_logs(spark, inp, "20240101", "Orders"), out, "Orders", "20240101", "*")
    saved = sorted(r.value for r in spark.read.text(res.rejects).collect())
    assert saved == sorted(["s|#$B", "s|#$B|#${bad"])
    assert spark.read.orc(os.path.join(out, "orders")).count() == 4

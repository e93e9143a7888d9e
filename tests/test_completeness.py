"""Completeness reports against plain Python over the same tables."""

import datetime
import os
import re
from collections import Counter

import pytest

from flatlog.plans import completeness


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    read = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in ("log_files", "table_specs", "job_runs")}
    lines = spark.read.parquet(f"{folder}/log_lines.parquet").groupBy("file_name").count().collect()
    return folder, read, Counter({r.file_name: r["count"] for r in lines})


def files_of(read, table, dt):
    name = re.compile(rf"logs/{dt}/{table.upper()}{dt}.*\.log")
    return [f for f in read["log_files"] if name.fullmatch(f.file_name)]


DAYS = [(datetime.date(2026, 3, 1) + datetime.timedelta(n)).strftime("%Y%m%d") for n in range(14)]


def test_table_day_completeness(spark, tables):
    folder, read, lines = tables
    want = set()
    for spec in read["table_specs"]:
        for dt in DAYS:
            files = files_of(read, spec.table_name, dt)
            declared = [f for f in files if f.declared_lines is not None]
            missing = sum(max(0, f.declared_lines - lines[f.file_name]) for f in declared)
            landed = sum(lines[f.file_name] for f in files)
            want.add((spec.table_name, dt, len(files), len(files) - len(declared), sum(f.declared_lines for f in declared),
                      landed, missing, bool(files) and missing == 0))
    assert {tuple(r) for r in completeness.table_day_completeness(spark, folder).collect()} == want


def test_late_file_reruns(spark, tables):
    folder, read, lines = tables
    want = set()
    for spec in read["table_specs"]:
        for dt in DAYS:
            builds = [r.started_at for r in read["job_runs"]
                      if r.exit_code == 0 and r.dt == dt and r.table_name.lower() == spec.table_name.lower()]
            late = [f for f in files_of(read, spec.table_name, dt) if builds and f.landed_at > min(builds)]
            if late:
                last = max(f.landed_at for f in late)
                want.add((spec.table_name, dt, spec.write_mode, min(builds), len(late),
                          sum(lines[f.file_name] for f in late), last, last > max(builds)))
    assert want and {tuple(r) for r in completeness.late_file_reruns(spark, folder).collect()} == want

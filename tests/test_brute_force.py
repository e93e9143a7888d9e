"""Reports without reference SQL, checked against brute force, their error allowance or a round trip."""

import json
import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from flatlog.plans import activity, clicks, daily, landed, schemas


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("log_lines", "log_files", "table_specs", "mktread_flat"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def tokens(text):
    return [t for t in ("null" if text is None else text).split(",") if t]


def test_token_histogram_by_channel_by_brute_force(spark, tables_dir, duck):
    rows = duck.sql(landed.LANDED_LINES_SQL + """
        SELECT j ->> '$.chan', j ->> '$.tags' FROM usable_scans WHERE table_name = 'MktClick'""").fetchall()
    expected = defaultdict(Counter)
    for chan, tags in rows:
        expected[chan].update(tokens(tags))
    got = {r.chan: dict(r.histogram) for r in clicks.token_histogram_by_channel(spark, tables_dir).collect()}
    assert got == {k: dict(v) for k, v in expected.items()}


def test_approx_distinct_serials_within_five_percent(spark, tables_dir):
    exact = {(r.dt, r.log_type): r.serials for r in activity.daily_active_serials(spark, tables_dir).collect()}
    approx = {(r.dt, r.log_type): r.serials for r in activity.approx_distinct_serials(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def walk(value, path, out):
    kind = ("object" if isinstance(value, dict) else "array" if isinstance(value, list)
            else None if value is None else "scalar")
    if kind:
        out[path][kind] += 1
    if isinstance(value, dict):
        for k, v in value.items():
            walk(v, path + "." + k if path else k, out)
    elif isinstance(value, list):
        for v in value:
            walk(v, path + "[]", out)


def test_shape_conflicts_by_brute_force(spark, tables_dir, duck):
    rows = duck.sql(landed.LANDED_LINES_SQL + "SELECT log_type, j FROM usable_scans").fetchall()
    counts = defaultdict(lambda: defaultdict(Counter))
    for log_type, text in rows:
        walk(json.loads(text), "", counts[log_type])
    expected = {
        (t, p, c["object"], c["array"], c["scalar"])
        for t, paths in counts.items() for p, c in paths.items()
        if sum(1 for k in ("object", "array", "scalar") if c[k]) >= 2
    }
    got = {tuple(r) for r in schemas.shape_conflicts(spark, tables_dir).collect()}
    assert got == expected


def test_rows_to_json_round_trip(spark, tables_dir):
    rows = daily.daily_log_job(spark, tables_dir)
    columns = rows.columns
    expected = sorted((tuple(r) for r in rows.collect()), key=repr)
    parsed = [json.loads(r.json) for r in daily.rows_to_json(spark, tables_dir).collect()]
    assert all(list(p) == columns or set(p) == set(columns) for p in parsed)
    assert sorted((tuple(p[c] for c in columns) for p in parsed), key=repr) == expected


def kinds_of(value, path, stats):
    if isinstance(value, dict):
        stats[path]["object"] += 1
        for k, v in value.items():
            kinds_of(v, path + (k,), stats)
    elif isinstance(value, list):
        stats[path]["array"] += 1
        for v in value:
            kinds_of(v, path + (None,), stats)
    elif value is None:
        stats[path]["null"] += 1
    elif isinstance(value, bool):
        stats[path]["boolean"] += 1
    elif isinstance(value, int):
        stats[path]["integer"] += 1
    elif isinstance(value, float):
        stats[path]["fraction"] += 1
    else:
        stats[path]["string"] += 1


def leaf_types(stats, path=()):
    out = []
    if path:
        s = stats[path]
        scalars = sum(s[k] for k in ("integer", "fraction", "boolean", "string"))
        if sum(1 for n in (s["object"], s["array"], scalars) if n) != 1:
            return [(path, "string")]
        if scalars:
            present = {k for k in ("integer", "fraction", "boolean", "string") if s[k]}
            kind = ("bigint" if present == {"integer"} else "double" if present <= {"integer", "fraction"}
                    else "boolean" if present == {"boolean"} else "string")
            return [(path, kind)]
        if s["array"]:
            elem = path + (None,)
            return leaf_types(stats, elem) if elem in stats else [(elem, "string")]
    keys = sorted({p[len(path)] for p in stats if len(p) > len(path) and p[:len(path)] == path
                   and p[len(path)] is not None})
    for k in keys:
        out.extend(leaf_types(stats, path + (k,)))
    return out


def render(path):
    text = ""
    for step in path:
        text = text + "[]" if step is None else (text + "." + step if text else step)
    return text


def test_inferred_leaf_types_by_brute_force(spark, tables_dir, duck):
    rows = duck.sql(landed.LANDED_LINES_SQL + "SELECT log_type, j FROM usable_scans").fetchall()
    stats = defaultdict(lambda: defaultdict(Counter))
    for log_type, text in rows:
        kinds_of(json.loads(text), (), stats[log_type])
    expected = {(t, render(p), k) for t, st in stats.items() for p, k in leaf_types(st)}
    got = {tuple(r) for r in schemas.infer_payload_schema_report(spark, tables_dir).collect()}
    assert got == expected

"""Property tests of the two array rules on generated payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flatlog.plans.flatten import flatten_lines

sizes = st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=3)


def count_rows(spark, payloads):
    lines = spark.createDataFrame([("s|#$B|#$" + json.dumps(p),) for p in payloads], "value string")
    flat, _ = flatten_lines(lines)
    return flat.count(), flat


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes)
def test_sibling_branch_arrays_add_rows(spark, ns):
    payload = {f"a{i}": [{"x": j} for j in range(n)] for i, n in enumerate(ns)}
    payload["id"] = 1
    n, _ = count_rows(spark, [payload])
    assert n == sum(ns)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes)
def test_arrays_beneath_an_object_multiply(spark, ns):
    payload = {"w": {f"a{i}": [{"x": j} for j in range(n)] for i, n in enumerate(ns)}}
    n, flat = count_rows(spark, [payload])
    expected = 1
    for k in ns:
        expected *= max(1, k)
    assert n == expected
    assert all(t not in ("struct", "array") and not t.startswith(("struct", "array")) for _, t in flat.dtypes)

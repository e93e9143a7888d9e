"""Expansion and naming rules on hand-traced payloads (every line is ``s|#$B|#$<payload>``).

All payloads are made up for the test; some are deliberately malformed.
"""

import pytest
from pyspark.sql import types as T

from flatlog.operators.nested import FlatNameError, branch_row_counts, explode_branches
from flatlog.plans.flatten import flatten_lines


def flat(spark, *payloads, schema=None, qualify=True):
    lines = spark.createDataFrame([("s|#$B|#$" + p,) for p in payloads], "value string")
    if qualify:
        df, _ = flatten_lines(lines, schema)
    else:
        from flatlog.plans.flatten import flatten_payloads, infer_schema, usable_lines
        usable = usable_lines(lines)
        df = flatten_payloads(usable, infer_schema(usable), qualify=False)
    return df


def payload_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_scalars(spark):
    df = flat(spark, '{"id":1,"ok":true}')
    assert set(df.columns) == {"serialNumber", "bizCode", "id", "ok"}
    assert payload_rows(df, ["serialNumber", "bizCode", "id", "ok"]) == [("s", "B", 1, True)]


def test_nested_object_names_repeat_parents(spark):
    df = flat(spark, '{"a":{"b":{"c":1}}}')
    assert "a_a_b_b_c" in df.columns
    assert payload_rows(df, ["a_a_b_b_c"]) == [(1,)]


def test_branch_array_rows(spark):
    df = flat(spark, '{"id":1,"items":[{"sku":"x"},{"sku":"y"}]}')
    assert payload_rows(df, ["id", "items_sku"]) == [(1, "x"), (1, "y")]


def test_nested_branches_and_empty_arrays(spark):
    df = flat(spark, '{"o":[{"id":1,"l":[{"q":2},{"q":3}]},{"id":2},{"id":3,"l":[]}]}')
    assert payload_rows(df, ["l_q", "o_id"]) == sorted([(2, 1), (3, 1), (None, 2)], key=repr)


def test_sibling_branch_arrays_add_rows(spark):
    df = flat(spark, '{"a":[{"x":1},{"x":2}],"b":[{"y":7},{"y":8},{"y":9}]}')
    assert payload_rows(df, ["a_x", "b_y"]) == sorted(
        [(1, None), (2, None), (None, 7), (None, 8), (None, 9)], key=repr)


def test_arrays_beneath_object_multiply(spark):
    df = flat(spark, '{"w":{"a":[{"x":1},{"x":2}],"b":[{"y":7},{"y":8},{"y":9}]}}')
    assert payload_rows(df, ["w_w_a_a_x", "w_w_b_b_y"]) == sorted(
        [(x, y) for x in (1, 2) for y in (7, 8, 9)], key=repr)


def test_all_empty_arrays_drop_the_record(spark):
    df = flat(spark, '{"id":1,"a":[]}', '{"id":2}')
    assert payload_rows(df, ["id"]) == [(2,)]


def test_empty_sibling_adds_nothing(spark):
    df = flat(spark, '{"a":[],"b":[{"y":1}]}')
    assert payload_rows(df, ["b_y"]) == [(1,)]


def test_empty_array_beneath_object_keeps_one_row(spark):
    df = flat(spark, '{"id":1,"w":{"a":[]}}')
    assert payload_rows(df, ["id", "w_w_a"]) == [(1, None)]


def test_scalar_array_beneath_object(spark):
    df = flat(spark, '{"w":{"t":["p","q"]}}')
    assert payload_rows(df, ["w_w_t"]) == [("p",), ("q",)]


def test_object_inside_branch_element(spark):
    df = flat(spark, '{"items":[{"p":{"x":1}}]}')
    assert payload_rows(df, ["items_p_p_x"]) == [(1,)]


def test_envelope_overrides_payload_keys(spark):
    df = flat(spark, '{"bizCode":5,"z":1}')
    assert payload_rows(df, ["bizCode", "z"]) == [("B", 1)]


def test_shared_names_widen(spark):
    df = flat(spark, '{"a":[{"l":[{"x":1}]}],"b":[{"l":[{"x":2.5}]}]}')
    assert dict(df.dtypes)["l_x"] == "double"
    assert payload_rows(df, ["l_x"]) == [(1.0,), (2.5,)]


def test_empty_objects_still_give_rows(spark):
    df = flat(spark, '{"id":5,"a":[{},{}]}')
    assert payload_rows(df, ["id"]) == [(5,), (5,)]


def test_branch_and_wrapped_arrays_together(spark):
    df = flat(spark, '{"a":[{"x":1},{"x":2}],"w":{"t":[1,2,3]}}')
    assert payload_rows(df, ["a_x", "w_w_t"]) == sorted([(x, t) for x in (1, 2) for t in (1, 2, 3)], key=repr)


def test_shape_decided_per_record(spark):
    df = flat(spark, '{"h":[{"x":1}]}', '{"h":{"x":2}}')
    assert payload_rows(df, ["h_h_x", "h_x"]) == sorted([(None, 1), (2, None)], key=repr)


def test_inferred_types(spark):
    df = flat(spark, '{"f":1,"m":1}', '{"f":1.5,"m":"x"}')
    types = dict(df.dtypes)
    assert types["f"] == "double" and types["m"] == "string"
    assert payload_rows(df, ["f", "m"]) == sorted([(1.0, "1"), (1.5, "x")], key=repr)


def test_json_null_is_sql_null(spark):
    df = flat(spark, '{"id":1,"n":null}')
    assert payload_rows(df, ["id", "n"]) == [(1, None)]


def test_scalar_branch_array(spark):
    df = flat(spark, '{"t":[1,2]}')
    assert payload_rows(df, ["t"]) == [(1,), (2,)]


def test_child_value_wins_unless_null(spark):
    df = flat(spark, '{"i_id":0,"i":[{"v":1},{"id":7},{"v":3}]}')
    assert payload_rows(df, ["i_id", "i_v"]) == sorted([(0, 1), (7, None), (0, 3)], key=repr)


def test_plain_names_do_not_leak(spark):
    df = flat(spark, '{"a":[{"x":1,"y":2},{"x":3}]}', qualify=False)
    assert payload_rows(df, ["x", "y"]) == sorted([(1, 2), (3, None)], key=repr)


def test_dotted_keys_become_underscores(spark):
    df = flat(spark, '{"w":{"a.b":1}}')
    assert payload_rows(df, ["w_w_a_b"]) == [(1,)]


def test_colliding_names_raise(spark):
    with pytest.raises(FlatNameError):
        flat(spark, '{"w":{"a.b":1,"a_b":2}}').collect()


def test_invalid_payloads_are_not_flattened(spark):
    df = flat(spark, '{"a":1}', '{"a":', "[1]", "null")
    assert payload_rows(df, ["a"]) == [(1,)]


def test_explicit_schema_ignores_other_keys(spark):
    schema = T.StructType([T.StructField("a", T.LongType())])
    df = flat(spark, '{"a":1,"b":{"c":[1,2]}}', schema=schema)
    assert df.columns == ["serialNumber", "bizCode", "a"]
    assert payload_rows(df, ["a"]) == [(1,)]


@pytest.mark.parametrize("payloads", [
    ['{"id":1,"items":[{"sku":"x","p":{"q":1}}],"w":{"a":[{"x":1}],"t":[1]}}'],
    ['{"h":[{"x":1}]}', '{"h":{"x":2},"e":[]}'],
    ['{"a":[{"l":[{"x":1}]}],"b":[{"l":[{"x":2.5}]}],"c":{"d":{"e":[[1,2]]}}}'],
])
def test_flat_schema_from_types_matches_the_plan(spark, payloads):
    from flatlog.plans.flatten import flat_schema, flatten_payloads, infer_schema, usable_lines

    lines = spark.createDataFrame([("s|#$B|#$" + p,) for p in payloads], "value string")
    usable = usable_lines(lines)
    schema = infer_schema(usable)
    for qualify in (True, False):
        planned = flatten_payloads(usable, schema, qualify=qualify).schema
        assert [(f.name, f.dataType) for f in flat_schema(schema, qualify).fields] == \
            [(f.name, f.dataType) for f in planned.fields]


def test_array_or_scalar_decided_per_record(spark):
    df = flat(spark, '{"items":[{"sku":"x"},{"sku":"y"}]}', '{"items":""}', '{"items":null}', "{}")
    assert payload_rows(df, ["items", "items_sku"]) == sorted(
        [(None, "x"), (None, "y"), ("", None), (None, None), (None, None)], key=repr)


def test_array_of_objects_and_scalars_keeps_both(spark):
    df = flat(spark, '{"id":1,"items":[{"sku":"x"},7,null]}', '{"id":2,"items":[]}', '{"id":3,"items":5}')
    assert payload_rows(df, ["id", "items", "items_sku"]) == sorted(
        [(1, None, "x"), (1, 7, None), (3, 5, None)], key=repr)


def test_empty_array_or_scalar(spark):
    df = flat(spark, '{"id":1,"t":[]}', '{"id":2,"t":3}')
    assert payload_rows(df, ["id", "t"]) == [(2, 3)]


def test_shapes_inside_branch_elements(spark):
    df = flat(spark, '{"o":[{"id":1,"l":[{"q":2}]},{"id":2,"l":"none"},{"id":3,"l":{"q":4}}]}', '{"o":[{"id":5}]}')
    assert payload_rows(df, ["o_id", "l_q"]) == sorted([(1, 2), (2, None), (3, None), (5, None)], key=repr)
    assert {r.o_l for r in df.collect()} == {None, "none", '{"q":4}'}


def test_long_integers_keep_their_digits(spark):
    df = flat(spark, '{"id":12345678901234567890,"p":[{"n":5},{"n":6.0}]}', '{"id":1}')
    assert dict(df.dtypes)["id"] == "decimal(38,0)" and dict(df.dtypes)["p_n"] == "double"
    assert {str(r.id) for r in df.collect()} == {"12345678901234567890", "1"}


def test_values_of_any_depth_are_typed(spark):
    depth = 10
    df = flat(spark, '{"a":' * depth + '[1,"x"]' + "}" * depth)
    assert len(df.columns) == 3 and sorted(r[2] for r in df.collect()) == ["1", "x"]


def test_type_text_gives_every_path(spark):
    from flatlog.operators.profile import shape_kinds

    text = "OBJECT<``: BIGINT, `a.b`: ARRAY<OBJECT<x: VOID, `w``z`: DOUBLE>>, e: ARRAY<VOID>, o: OBJECT<>, s: STRING>"
    assert [(tuple(path), kind) for path, kind in shape_kinds(text)] == [
        ((), "object"), (("",), "integer"), (("a.b",), "array"), (("a.b", None), "object"),
        (("a.b", None, "x"), "null"), (("a.b", None, "w`z"), "fraction"), (("e",), "array"), (("o",), "object"),
        (("s",), "string"),
    ]


def test_profile_combines_by_hash(spark):
    from flatlog.operators.profile import kind_profile

    payloads = spark.createDataFrame([("d", '{"a":1}')], "dt string, payload string")
    plan = kind_profile(payloads, "payload", ["dt"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_row_counts_equal_the_expansion_and_are_made_once(spark):
    schema = T.StructType.fromDDL(
        "id bigint, n array<bigint>, o array<struct<q: bigint, l: array<struct<z: bigint>>>>"
    )
    records = [
        (1, None, None),
        (2, [], None),
        (3, [1, None], []),
        (4, None, [(1, None), None, (2, []), (3, [(1,), None, (2,)])]),
        (5, [7], [(1, [(1,)]), (2, None)]),
    ]
    df = spark.createDataFrame(records, schema)
    expanded = {row.id: row["count"] for row in explode_branches(df, ["id"]).groupBy("id").count().collect()}
    counted = branch_row_counts(df, ["id"])
    assert expanded == {1: 1, 3: 2, 4: 3, 5: 3}
    assert {row.id: (row.rows, row.has_arrays) for row in counted.collect()} == {
        row[0]: (expanded.get(row[0], 0), row[0] > 1) for row in records
    }
    # A filter on the count doesn't count again.
    plan = counted.where("rows > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


def test_members_of_a_record_are_read_once_not_for_each_of_its_rows(spark):
    from flatlog.plans.commerce import ORDERS_PAYLOAD_SCHEMA
    from flatlog.plans.flatten import records

    payload = '{"orderId":"o1","head":{"cust":7},"items":[{"sku":"a"},{"sku":"b"}],"coupons":[{"code":"c"}]}'
    usable = spark.createDataFrame([("s1", "B01", payload)], "serialNumber string, bizCode string, payload string")
    rows = explode_branches(records(usable, ORDERS_PAYLOAD_SCHEMA))
    plan = rows._jdf.queryExecution().analyzed().toString()
    expansion = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert "variant_get" not in expansion and "orderId" not in expansion
    found = [(r.serialNumber, r.orderId, r.head.head_cust, r.items_sku, r.coupons_code) for r in rows.collect()]
    assert found == [("s1", "o1", 7, "a", None), ("s1", "o1", 7, "b", None), ("s1", "o1", 7, None, "c")]


def test_branch_column_named_like_a_kept_one(spark):
    df = spark.sql("SELECT 'd' AS dt, 'r' AS id, array(named_struct('dt', 'x'), named_struct('dt', 'y')) AS items")
    rows = explode_branches(df, ["dt"])
    assert rows.columns == ["dt", "id", "dt"]
    assert [tuple(r) for r in rows.collect()] == [("d", "r", "x"), ("d", "r", "y")]

from pyspark.sql import functions as F

from flatlog.functions.envelope import split_envelope_columns

# Raw lines made up for the test, several deliberately damaged, with the decision the
# senders' splitter makes for each.
CASES = [
    ('s|#$B|#${"a":1}', True, ("s", "B", '{"a":1}')),
    ("s|#$B", False, None),
    ("s|#$B|#$", False, None),
    ('s|#$B|#${"a":1}|#$', True, ("s", "B", '{"a":1}')),
    ('|#$|#${"a":1}', True, ("", "", '{"a":1}')),
    ('s|#$B|#${"a":"x|#$y"}', False, None),
    ("", False, None),
    ("007|#$B|#${}", True, ("007", "B", "{}")),
    ('s|#$B|#${"a":1}|#$|#$|#$', True, ("s", "B", '{"a":1}')),
    (" s |#$ B |#$ {} ", True, (" s ", " B ", " {} ")),
]


def test_envelope_cases(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CASES], "value string")
    cols = split_envelope_columns(F.col("value"))
    out = df.select("value", *[c.alias(n) for n, c in cols.items()]).collect()
    by_value = {r.value: r for r in out}
    for value, kept, parts in CASES:
        r = by_value[value]
        assert r.kept is kept, value
        if parts is None:
            assert (r.serialNumber, r.bizCode, r.payload) == (None, None, None)
        else:
            assert (r.serialNumber, r.bizCode, r.payload) == parts


def test_null_line_is_not_kept(spark):
    df = spark.createDataFrame([(None,)], "value string")
    r = df.select(split_envelope_columns(F.col("value"))["kept"].alias("k")).first()
    assert r.k is False

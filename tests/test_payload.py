from pyspark.sql import functions as F

from flatlog.functions.payload import payload_is_object

# Payload texts made up for the test, several deliberately malformed, and whether each is
# one JSON object.
CASES = [
    ('{"a":1}', True),
    ("  {'a': 'x'}  ", True),
    ('{"a":"x","a":3}', True),
    ('{"a":null,"b.c":[1,{"d":2}]}', True),
    ("{}", True),
    ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False),
    ('{"a":NaN}', False),
    ('{"a":', False),
    ('[{"a":1}]', False),
    ("null", False),
    ("5", False),
    ('"text"', False),
    ("", False),
    ("   ", False),
    (None, False),
]


def test_payload_validity(spark):
    df = spark.createDataFrame([(p,) for p, _ in CASES], "p string")
    got = [r.v for r in df.select(payload_is_object(F.col("p")).alias("v")).collect()]
    assert got == [v for _, v in CASES]


def test_profile_reads_each_payload_once(spark):
    from flatlog.operators.profile import kind_profile

    calls = spark.sparkContext.accumulator(0)

    def counted(payload):
        calls.add(1)
        return payload

    payloads = ['{"a":1}', '{"a":[1,"x"]}', '{"b":{"c":1.5}}']
    lines = spark.createDataFrame([(p,) for p in payloads], "payload string")
    lines = lines.withColumn("payload", F.udf(counted, "string").asNondeterministic()("payload"))
    found = {(tuple(r.path), r.kind) for r in kind_profile(lines, "payload", []).collect()}
    assert found == {((), "object"), (("a",), "integer"), (("a",), "array"), (("a", None), "integer"),
                     (("a", None), "string"), (("b",), "object"), (("b", "c"), "fraction")}
    assert calls.value == len(payloads)

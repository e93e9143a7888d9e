import datetime as dt

from pyspark.sql import functions as F

from flatlog.functions.event_time import event_time

# Payload ts forms, made up for the test (some deliberately invalid), and the wall-clock
# time each gives.
CASES = [
    ('{"ts":"2026-03-05 10:11:12"}', dt.datetime(2026, 3, 5, 10, 11, 12)),
    ('{"ts":"2026-03-05T10:11:12.345+08:00"}', dt.datetime(2026, 3, 5, 10, 11, 12, 345000)),
    ('{"ts":1772676672000}', dt.datetime(2026, 3, 5, 10, 11, 12)),
    ('{"ts":"1772676672000"}', None),
    ('{"ts":1772676672000.5}', None),
    ('{"ts":null}', None),
    ("{}", None),
    ('{"ts":"2026-13-45 10:11:12"}', None),
    ('{"ts":"05/03/2026"}', None),
]


def test_event_time_forms(spark):
    df = spark.createDataFrame([(p,) for p, _ in CASES], "p string")
    got = [r.t for r in df.select(event_time(F.col("p")).alias("t")).collect()]
    assert got == [t for _, t in CASES]

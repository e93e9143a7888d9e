"""Fingerprints against exact weighted similarity; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from flatlog.llm import fingerprints
from flatlog.llm.fingerprints import add_fingerprint, likeness
from tests.llm.conftest import sentence


def exact_likeness(a: str, b: str) -> float:
    (x, n), (y, m) = (fingerprints.weighted_terms(text.encode()) for text in (a, b))
    x, y = dict(zip(x.tolist(), n.tolist())), dict(zip(y.tolist(), m.tolist()))
    terms = x.keys() | y.keys()
    return sum(min(x.get(t, 0), y.get(t, 0)) for t in terms) / sum(max(x.get(t, 0), y.get(t, 0)) for t in terms)


def test_samples_agree_as_often_as_terms_do(spark):
    chosen = random.Random(3)
    pairs = []
    for i in range(300):
        words = sentence(i, 12).split()
        a = chosen.choices(words, k=chosen.randint(20, 300))  # few words, so most pairs occur several times
        b = a[: chosen.randint(1, len(a))] + chosen.choices(words, k=chosen.randint(0, 200))
        pairs.append((" ".join(a), " ".join(b)))
    for i in range(300):
        a, b = sentence(i, 400).split(), sentence(i + 900, 400).split()
        pairs.append((" ".join(a), " ".join(a[: i + 50] + b[i + 50 :])))
    table = spark.createDataFrame(pairs, "a string, b string")
    table = add_fingerprint(add_fingerprint(table, text="a", column="x"), text="b", column="y")
    errors = np.array([row.near - exact_likeness(row.a, row.b) for row in table.withColumn("near", likeness("x", "y")).collect()])
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.05  # 0.044 is expected of 128 samples at one half


def test_equal_texts_have_equal_fingerprints(spark):
    long = sentence(1, 30_000)
    rows = [("a", "One two  three"), ("a", "one TWO\nthree"), ("b", long), ("b", long), ("c", None), ("c", ""), ("c", " \n"), ("d", "word")]
    found = add_fingerprint(spark.createDataFrame(rows, "fingerprint string, text string"), column="print")
    groups = found.groupBy("fingerprint").agg(F.collect_set("print").alias("prints")).collect()
    assert all(len(row.prints) == 1 for row in groups)
    assert len({row.prints[0] for row in groups}) == 4
    assert {row.prints[0] for row in groups if row.fingerprint == "c"} == {""}


def test_likeness_of_empty_and_missing_prints(spark):
    some = fingerprints.text_fingerprint(b"one two three")
    rows = [(some, some, 1.0), (some, "", 0.0), ("", "", 1.0), (None, "", 1.0), (None, some, 0.0)]
    found = spark.createDataFrame(rows, "a string, b string, expected double")
    assert [row.near for row in found.select(likeness("a", "b").alias("near")).collect()] == [row[2] for row in rows]


def test_texts_without_spaces_can_be_alike():
    text = "".join(chr(0x4E00 + random.Random(5).randrange(3000)) for _ in range(1)) + "".join(
        chr(0x4E00 + x) for x in random.Random(6).choices(range(3000), k=200)
    )
    other = text[:150] + "".join(chr(0x4E00 + x) for x in random.Random(7).choices(range(3000), k=50))
    assert 0.5 < exact_likeness(text, other) < 0.7


def test_existing_column_is_replaced_and_empty_tables_work(spark):
    table = spark.createDataFrame([(1, "a b")], "Fingerprint int, text string")
    assert dict(add_fingerprint(table).dtypes) == {"text": "string", "fingerprint": "string"}
    assert add_fingerprint(table.where("false")).count() == 0

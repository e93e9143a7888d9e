from flatlog.operators import repeats

# Made-up raw lines; "" and "a b" repeat, " a b" differs from "a b" by a space.
TEXTS = ["", "x", "", "a b", " a b", "a b", "", "y"]


def frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "line_id bigint, value string")


def test_possibly_repeated_keeps_every_repeated_row(spark):
    got = sorted(r.value for r in repeats.possibly_repeated(frame(spark), "value").collect())
    repeated = sorted(t for t in TEXTS if TEXTS.count(t) > 1)
    assert all(got.count(t) == repeated.count(t) for t in set(repeated))


def test_drop_duplicate_texts_keeps_one_row_per_text(spark):
    got = sorted(r.value for r in repeats.drop_duplicate_texts(frame(spark), "value").collect())
    assert got == sorted(set(TEXTS))

"""Fill-in-the-middle texts against slices of the plain text, and back; all texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatlog.llm import fill_in_middle as fim
from flatlog.llm import queries
from tests.llm.conftest import DOCUMENTS, sentence

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def texts():
    odd = [None, "", " ", "\n\t ", "one", " one ", "é", "a é € 😀 b  ", "has <P> in it", "a < b <S x> <", "   x"]
    made = [f"{sentence(i, 3 + i)} é€😀 {sentence(i + 90, i)}\n" for i in range(60)]
    return odd + made + [sentence(7, 20_000) + " ü" * 3000]


def expected(doc_id, text, unit="word"):
    text = text or ""
    units = TOKEN.findall(text) if unit == "word" else list(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_cut_and_restored(spark, unit):
    rows = [(i, text, None, "own column", None) for i, text in enumerate(texts())]
    documents = spark.createDataFrame(rows + rows[:20], DOCUMENTS).withColumnRenamed("source", "Form")
    found = fim.fill_in_middle(documents, unit=unit)
    assert "Form" not in found.columns
    restored = found.withColumn("restored", fim.restored_text()).collect()
    assert len(restored) == len(rows) + 20
    forms = {row.form for row in restored}
    assert forms == {"plain", "psm", "spm"}
    for row in restored:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.fim_text) == expected(row.doc_id, row.text, unit)
        assert row.restored == (row.text or "")


def test_offsets_agree_with_python():
    text = "ab é€😀c ü" * 5 + "plain end"
    index = fim.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in characters])
    assert index.bytes(characters).tolist() == in_bytes.tolist()
    assert index.characters(in_bytes).tolist() == characters.tolist()


def test_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d", None, None, None)] * 2, DOCUMENTS)
    assert fim.fill_in_middle(rows, fim_percent=100).select("fim_text").distinct().count() == 1
    assert fim.fill_in_middle(rows.where("false")).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(rows, unit="line")


def test_report_gives_digests(spark, tmp_path):
    rows = [(i, text, None, None, None) for i, text in enumerate(texts())]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in queries.rearranged_documents(spark, str(tmp_path)).collect()}
    for doc_id, text, *_ in rows:
        n, form, prefix, middle, output = expected(doc_id, text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")]
        assert tuple(found[doc_id]) == (doc_id, n, form, prefix, middle, *digests)

"""Phrase mining against counts of every phrase in plain Python; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flatlog.llm import phrases, queries
from tests.llm.conftest import DOCUMENTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows():
    chosen = random.Random(4)
    common = ["New York", "of the", "ad hoc team", "É ü", "a", "b", "c", "the", "x,", "y.\n", "z\t", " "]
    rows = [(i, " ".join(chosen.choices(common, k=60)), chosen.choice(["en", "fr", None, "und"]), None, 1) for i in range(60)]
    once = [(100 + i, f"word{i} other{i}", "en", None, 1) for i in range(5)]
    return rows + rows[:3] + once + [(200, None, "en", None, 1), (201, "", "xx", None, 1), (202, " ,.\n", None, None, 1)]


def expected(rows, least_count=10, most_words=3, covered=50, top=2000):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, most_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, seen in counts.items():
        n = sum(count for phrase, count in seen.items() if len(phrase) == 1)
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least_count}
        scored = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= covered * a for b in inside):
                continue
            cuts = [(10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("shard_bytes", [1_000_000, 50])
def test_collocations_match_plain_counts(spark, monkeypatch, shard_bytes):
    rows = made_up_rows()
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    found = phrases.collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_longer_phrases_and_other_limits(spark):
    rows = made_up_rows()
    options = dict(least_count=3, most_words=5)
    found = phrases.collocations(spark.createDataFrame(rows, DOCUMENTS), per_language=40, covered_percent=80, **options)
    assert sorted(map(tuple, found.collect())) == expected(rows, covered=80, top=40, **options)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = b"One two, three four. five " * 20
    whole = b"".join(phrases._parts(text))
    monkeypatch.setattr(phrases, "SHARD_BYTES", 7)
    assert b"".join(phrases._parts(text)) == whole
    assert len(list(phrases._parts(text))) > 10


@pytest.mark.parametrize("length", range(1, 7))
def test_index_counts_every_phrase(length):
    chosen = np.random.default_rng(5)
    words = np.concatenate([[0], chosen.integers(0, 4, 300), [0]])
    phrase, counts = phrases.count_phrases(words, length)
    windows = Counter(tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1))
    plain = {w: n for w, n in windows.items() if 0 not in w}
    assert dict(zip(zip(*(p.tolist() for p in phrase)), counts.tolist(), strict=True)) == plain


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_report_takes_a_whole_table(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.bound_phrases(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows)

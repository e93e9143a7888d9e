"""The corpus operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flatlog.llm import (
    archive,
    decontamination,
    html_text,
    language,
    language_model,
    lines,
    mixing,
    near_duplicates,
    nearest,
    queries,
    repeated_text,
)
from tests.llm.conftest import DOCUMENTS, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("per_block", [200_000, 3])
def test_benchmark_passages_match_brute_force(spark, odd_documents, per_block):
    text = sentence(1, 120).split()
    items = [(1, " ".join(text[5:30])), (2, "short ONE"), (3, None), (4, "..."), (None, " ".join(text[40:52])), (10, sentence(9, 30))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_benchmark_passages(odd_documents, benchmark, windows_per_block=per_block)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, body in items:
        own = word.findall((body or "").translate(LOWER))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item)
    for row in found.collect():
        own, hit, seen = word.findall((row.text or "").translate(LOWER)), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    seen |= of
        spans = {i for span in row.hit_spans for i in range(span.first, span.after)}
        assert (row.n_words, spans, row["items"]) == (len(own), hit, sorted(str(i) for i in seen - {None}))


def test_mix_meets_targets(spark):
    rows = [(i, sentence(i, 5 + i % 7), "en", "abc"[i % 3] if i % 10 else None, 1) for i in range(600)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mixing.mix_sources(documents, queries.source_weights(documents)).collect()
    assert len(mixed) == 600
    total = sum(row["size"] for row in mixed)
    taken = Counter()
    for row in mixed:
        assert row["size"] == len(words(row.text)) and row.taken in {row["size"] * n for n in range(4)}
        taken[row.source] += row.taken
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target) <= 12 for s, target in targets.items())
    again = mixing.mix_sources(documents.repartition(7), queries.source_weights(documents)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}


def test_repeated_text_matches_brute_force(odd_documents):
    found = repeated_text.remove_repeated_text(odd_documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_text")
    texts = [(row.doc_id, (row.text or "").encode()) for row in odd_documents.collect()]
    counts = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want.append((doc_id, len(text), int(gone.sum()), spans, kept))
    assert in_order((*row[:4], bytes(row[4])) for row in found.collect()) == in_order(want)


def test_archived_records_have_all_required_headers(spark, tmp_path):
    rows = [(1, "http://a", "é"), (1, "http://a", "é"), (2, "http://b", "é"), (None, None, None)]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    names = ["WARC-Type", "Content-Length", "WARC-Target-URI", "WARC-Profile", "WARC-Date", "WARC-Record-ID"]
    found = archive.read_archive(spark, str(tmp_path)).select(*map(archive.header, names)).collect()
    revisit = ("revisit", "0", "http://a", archive.SAME_PAYLOAD)
    want = [("response", "0", "urn:page:", None), ("response", "2", "http://b", None), revisit, revisit]
    assert sorted(tuple(row[:4]) for row in found) == want
    assert len({row[5] for row in found}) == 4
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", row[4]) for row in found)


def test_archive_of_no_pages(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path))
    assert archive.read_archive(spark, str(tmp_path)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "<p>x"), (2, "http://b", "<p>x"), (3, None, None), (4, "http://c\r\nWARC-Type: revisit", ""), (5, "u", "é\r\n\r\n")]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    found = archive.read_archive(spark, str(tmp_path)).select(
        archive.header("Page-ID").alias("page"), "payload", "payload_digest", archive.header("WARC-Type"), archive.header("Refers-To-Page-ID")
    )
    revisits = {1: "2", 3: "4"}
    want = {
        (
            str(page),
            (html or "").encode(),
            base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
            "revisit" if page in revisits else "response",
            revisits.get(page),
        )
        for page, _, html in rows
    }
    assert {(row[0], bytes(row[1]), *row[2:]) for row in found.collect()} == want


def test_languages_are_told_apart(spark, odd_documents):
    letters = {"x": "abcdefg", "y": "abchijk"}
    rows = [(i, sentence(i, 30).translate(str.maketrans("abcdefg", letters["xy"[i % 2]])), "xy"[i % 2], "", 1) for i in range(80)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    prototypes = language.language_prototypes(documents.where("doc_id < 40"))
    found = language.identify_language(documents.where("doc_id >= 40"), prototypes)
    assert found.where("lang_pred = lang").count() >= 38
    odd = {row.doc_id: row for row in language.identify_language(odd_documents, prototypes).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (3, 4, 5, 6))
    assert all(0 <= row.score <= 1 for row in odd.values())


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav><a href=x>Menu</a></nav><article><h1>T &eacute;</h1><p>One\n  two<p>Three</article><footer>f</footer>", "T é\nOne two\nThree"),
        ("<div class='cookie-notice'>Accept</div><article><p>Long enough text here.</p><div class=comments><p>Nice!</div></article>", "Long enough text here."),
        ("<script>var a='<p>no</p>'</script><p>yes, this is it", "yes, this is it"),
        ("<head><title>t</title><body><p>after an open head", "after an open head"),
        ("<div class='content has-sidebar'><p>Long enough text here.</p></div>", "Long enough text here."),
        ("<article class='post comments-open'><p>Text.<div class=share-buttons>Share</div></article>", "Text."),
        ("<article><p class=notice>Sale <b>now</b><p>Text.<ul><li class=share>Share<ul><li>on</ul><li>One</ul><p>End.</article>", "Text.\nOne\nEnd."),
        ("<article><ul><li>One<li class=share>Share</ul><p>End.</article>", "One\nEnd."),
        ("<p>a<![foo[ b]]> c", "a c"),
        ("<p>a<![ <p>b", "ab"),
        ("<form><header>h</header><p>Long enough text here.</p><label>Name <input></label></form><p>End.", "Long enough text here.\nEnd."),
        ("<p>Long enough text here.</p><form><p>Your name <input></form>", "Long enough text here."),
        (
            "".join(f"<div><p>{'word ' * n}</p></div>" for n in (20, 20, 20, 1000, 20, 20, 20)),
            "\n".join(("word " * n).strip() for n in (20, 20, 20, 1000, 20, 20, 20)),
        ),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_broken_markup_is_no_error():
    bits = "<p> <div> </div> <ul> <li> </p> <![x[ ]]> <!-- --> <!doctype <? < > & &amp &#x; <a href= ' \" </ text <td> </td>"
    bits, chosen = [*bits.split(), " ", "<script>", "</script>", "<form>", "<svg/>", "<head>", "<textarea>"], random.Random(1)
    for _ in range(3000):
        html_text.main_text("".join(chosen.choices(bits, k=chosen.randint(1, 30))))


@pytest.mark.parametrize("opened, closed", [("<div>", "</table>"), ("<p class=notice><b>", "</i>"), ("<li class=ad><ul><li>", "</p>")])
def test_time_for_open_elements_is_linear(opened, closed):
    start = time.process_time()
    html_text.main_text(opened * 30_000 + "text" + closed * 30_000)
    assert time.process_time() - start < 5


def exact_groups(rows):
    sets = {}
    for doc_id, text in rows:
        own = words(text)
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, odd_documents):
    rows = [(row.doc_id, row.text) for row in odd_documents.where("doc_id is not null").collect()]
    for i in range(100, 160):
        changed = sentence(i % 6, 90).split()
        for at in range(i // 20 - 4):
            changed[(i * 7 + at * 31) % 90] = f"new{i}"
        rows.append((i, " ".join(changed)))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == exact_groups(rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    null_id = near_duplicates.group_near_duplicates(odd_documents).where("doc_id is null").collect()
    assert [row.component_id for row in null_id] == [None]


def test_near_duplicates_among_texts_around_one_passage(spark):
    """Links between texts that a common passage puts into one bucket with many unlike ones."""
    passage = sentence(50, 300)
    rows = [(i, f"{passage} {sentence(1000 + i, 90)}") for i in range(40)]
    rows += [(100 + i, f"{text} tail{i} of a copy") for i, text in rows[::4]]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == exact_groups(rows)


def test_near_copy_without_id_belongs_to_its_group(spark):
    text = sentence(90, 200)
    rows = [(4, text), (None, f"{text} one more"), (None, sentence(91, 50)), (5, sentence(92, 50))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.group_near_duplicates(documents).collect()
    assert in_order((row.doc_id, row.component_id, row.kept) for row in found) == in_order(
        [(4, 4, True), (None, 4, False), (None, None, True), (5, 5, True)]
    )


def test_pipeline_keeps_all_columns_whatever_their_names(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, sentence(3, 40))], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    names = "score n_words items hit_spans lang_pred size weight taken removed_lines text_key row_key registers".split()
    rows = [(i, sentence(200 + i, 50), "en", "a") + tuple(f"{name} {i}" for name in names) for i in range(6)]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert in_order(tuple(row)[: len(rows[0])] for row in docs.collect()) == in_order(rows)
    assert docs.columns[len(rows[0]) :] == ["mix_size", "source_size", "target", "mix_taken", "copies"]


def test_pipeline_keeps_documents_when_none_has_a_language(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()
    assert in_order(row.doc_id for row in found) == in_order([0, 1, 1, 2, 7, 8, 9, None, 11])
    assert {row.lang for row in found} == {None}


def test_pipeline_drops_copies_between_80_and_85_percent(spark):
    text = sentence(60, 100).split()
    copy = [*text[:48], "changed", "here", *text[50:98], "and", "there"]  # 88 of 104 shingles in common
    far = [*text[:30], "one", *text[31:60], "two", *text[61:90], "three", *text[91:]]  # 81 of 111
    rows = [(1, " ".join(text)), (2, " ".join(copy)), (3, " ".join(far))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()} == {1, 3}


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    texts = [sentence(70 + i, 60) for i in range(6)]
    rows = [
        (1, texts[0]),
        (None, texts[0] + " copy"),
        (None, texts[1]),
        (2, texts[2]),
        (2, texts[0] + " again"),
        (3, texts[3]),
        (3, texts[3]),
        (None, texts[4]),
        (None, texts[4]),
        (None, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert in_order(map(tuple, found)) == in_order([rows[i] for i in (0, 2, 3, 5, 7, 9)])


def test_pipeline_keeps_documents_with_words_of_a_short_benchmark_item(spark, tmp_path):
    item = sentence(80, 12)
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "In Paris"), (3, item)], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "yes yes yes yes yes yes yes yes yes yes yes"), (2, "Spring in Paris, yes"), (3, "in paris."), (4, f"So {item}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path)).collect()
    assert {row.doc_id for row in found} == {1, 2}


def test_near_copies_of_earlier_lines_go(spark):
    line, other = "the quick brown fox jumps over it", "some other words that stay right here"
    rows = [
        (1, f"{line}\nshort line\n{other}"),
        (2, f"the quick red fox jumps over it\nshort line\n{line}"),
        (3, "the quick brown fox jumps over\n" + other.replace("stay", "now stay")),
        (4, "the slow red fox jumps over it"),
        (5, None),
        (6, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("line", F.lit("kept"))
    found = {row.doc_id: (row.removed_lines, row.text) for row in lines.remove_repeated_lines(documents).collect()}
    assert found[1] == ([], rows[0][1])
    assert found[2] == ([0, 1, 2], "")
    assert found[3] == ([0, 1], "")
    # Two words from the first line, but one from a line that is gone itself.
    assert found[4] == ([0], "")
    assert found[5] == ([], None) and found[6] == ([], "")


def test_short_lines_go_only_if_equal(spark):
    rows = [
        (1, "Les.\n\n今日は晴れです。\nAll rights reserved."),
        (2, "All rights reserved.\n\nDes.\n今日は晴れです。\nAll rights sold."),
        (3, " Les. "),
    ]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.doc_id: row.removed_lines for row in found} == {1: [], 2: [0, 3], 3: [0]}


def test_near_copies_with_long_or_moved_words_go(spark):
    long = sentence(90, 30)
    url, other = ("https://example.org/" + sentence(i, 20).replace(" ", "/") for i in (91, 92))
    texts = [
        f"see {url} for all the details",
        f"see {other} for all the details",
        f"see {other}?page=2 for all the details",
        "see this for all the details",
        "see that for all the details",
        "today the council approved the new budget",
        "the council approved the new budget today",
        f"first {long}",
        f"{long} last",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = lines.remove_repeated_lines(documents).where("size(removed_lines) > 0").collect()
    assert {row.doc_id for row in found} == {2, 4, 6, 8}


def test_language_model_scores(spark, odd_documents):
    rows = [(i, sentence(i % 9, 40) + " " + sentence(i, 5), "en", "", 1) for i in range(20, 120)]
    documents = odd_documents.unionAll(spark.createDataFrame(rows, DOCUMENTS))
    scored = language_model.score_texts(documents, ~language.held_out("doc_id", 10)).collect()
    texts = [(row.doc_id, row.text) for row in documents.collect()]
    counts = Counter()
    for doc_id, text in texts:
        if zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10:
            counts.update([*words(text), ""])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc_id, text in texts:
        tokens = [*words(text), ""]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        want.append((doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 4)))
    assert in_order((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == in_order(want)
    assert all(row.score < 0 for row in scored)


def test_expected_counts_match_all_state_paths():
    random = np.random.default_rng(0)
    model = language_model.MarkovModel(*(x / x.sum(axis=a, keepdims=True) for x, a in ((random.random(2), 0), (random.random((2, 2)), 1), (random.random((3, 2)), 0))))
    text = np.array([0, 2, 1, 1])
    paths = {}
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emit[text[0], path[0]]
        for i in range(1, 4):
            chance *= model.move[path[i - 1], path[i]] * model.emit[text[i], path[i]]
        paths[path] = chance
    total = sum(paths.values())
    (_, steps), = language_model._side_by_side([text])
    assert language_model._forward(model, steps, keep=False)[0][0] == pytest.approx(math.log10(total))
    start, move, emit = language_model.expected_counts(model, [text])
    assert start[0] == pytest.approx(sum(c for p, c in paths.items() if p[0] == 0) / total)
    assert move[0, 1] == pytest.approx(sum(c * sum(p[i : i + 2] == (0, 1) for i in range(3)) for p, c in paths.items()) / total)
    assert emit[1, 1] == pytest.approx(sum(c * (p[2] + p[3]) for p, c in paths.items()) / total)


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-200, 200, (400, 8))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (900, None), (901, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = {tuple(row) for row in nearest.top_k(table, "vec_id % 50 = 0", 5).collect()}
    want = set()
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert found == want


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        decontamination.find_benchmark_passages(documents, benchmark),
        mixing.mix_sources(documents, queries.source_weights(documents)),
        repeated_text.remove_repeated_text(documents),
        language.identify_language(documents, language.language_prototypes(documents)),
        near_duplicates.group_near_duplicates(documents),
        lines.remove_repeated_lines(documents),
        language_model.score_texts(documents, F.lit(True)),
        nearest.top_k(spark.createDataFrame([], "vec_id bigint, vector array<bigint>"), "true", 5),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_pipeline_stages_keep_columns(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, sentence(3, 40))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if name == "mix":
            assert {row.doc_id for row in before.collect()} == {0, 7, 8, 11, None}
        else:
            assert docs.schema.simpleString() == before.schema.simpleString()
    # One text is longer than its source's whole share.
    assert {row.doc_id for row in docs.collect()} == {0, 8, 11, None}


def test_near_copies_of_any_earlier_line_go(spark, monkeypatch):
    """Lines with a long word each, which differs in both halves from that of the only line like it."""
    monkeypatch.setattr(lines, "LINES_PER_TASK", 2)
    keys = [sentence(i, 30).replace(" ", "") for i in range(70, 76)]
    near = [f"{key[:3]}#{key[4:-4]}#{key[-3:]}" for key in keys]
    texts = [f"see {key} for more" for key in keys + near] + [keys[0], f"{near[1]} {keys[2]}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = lines.remove_repeated_lines(documents).where("size(removed_lines) > 0").collect()
    assert {row.doc_id for row in found} == set(range(6, 12))


def _without_one_each(a, b):
    """Whether two lists are equal once at most one item is taken out of each."""
    def rests(x):
        return {tuple(x)} | {tuple(x[:i] + x[i + 1 :]) for i in range(len(x))}

    return bool(rests(a) & rests(b))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    """Made-up lines, each with several copies in which a word or a letter was changed, added, left out or moved."""
    chance, texts = random.Random(5), []
    letters = [chr(0x4E00 + i) for i in range(400)]
    for i in range(60):
        own = chance.choices(letters, k=30) if i % 3 == 0 else sentence(i, 4 + i % 25).split()
        joined = "" if i % 3 == 0 else " "
        texts.append(joined.join(own))
        for _ in range(3):
            copy, at = list(own), chance.randrange(len(own))
            kind = chance.choice(["change", "add", "leave out", "move", "two changes"])
            other = chance.choice(letters) if i % 3 == 0 else f"w{chance.randrange(99)}"
            if kind in ("change", "two changes"):
                copy[at] = other
            if kind == "two changes":
                copy[at - 2] = other
            if kind == "add":
                copy.insert(at, other)
            if kind in ("leave out", "move"):
                moved = copy.pop(at)
            if kind == "move":
                copy.insert(chance.randrange(len(own)), moved)
            texts.append(joined.join(copy))
    chance.shuffle(texts)
    units = [list(text) if ord(text[0]) > 0x4DFF else text.split() for text in texts]
    want = set()
    for i, text in enumerate(texts):
        for j in range(i):
            most = min(32, min(len(text), len(texts[j])) - 20)
            if units[i] == units[j] or _without_one_each(units[i], units[j]) and _edits(text, texts[j]) <= most:
                want.add(i)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {row.doc_id for row in lines.remove_repeated_lines(documents).where("size(removed_lines) > 0").collect()}
    assert len(want) > 80
    assert found == want

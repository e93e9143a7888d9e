"""Remove long byte strings that occur more than once, by refining buckets of positions.

As in suffix sorting by bucket-pointer refinement, positions first share a bucket if the bytes at
them start alike, and a bucket is refined by the bucket numbers of later offsets, over and over.
A bucket number here is a hash of the bytes it stands for, so all tasks agree on it.  Only one
position in about 55 starts a record: the 200-byte strings around the same anchor stand together
until a bucket tells them apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlog.llm.batches import add_columns
from flatlog.session import stored

#: Bytes of a string that must not repeat.
LENGTH = 200
#: Bytes at an anchor, which give the first buckets.
ANCHOR_BYTES = 64
#: Strings that stand together in each later refinement.
TOGETHER = (16, 1)
#: Strings of one text looked at together; longer texts take several turns.
TURN = 1 << 15

_ODD = [np.uint64(2 * x + 1) for x in np.random.default_rng(17).integers(1, 2**62, 16).tolist()]
_POSITION = np.uint64(2**20 - 1)
_RUN_SCHEMA = "core bigint, span bigint, copies int, text_key bigint, start bigint, first bigint, last bigint, anchor bigint"


def bucket_numbers(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Bucket numbers of all strings of the given (rising) lengths in ``data``.

    The number of a string is made from those of its first part and of the part at a later offset.
    """
    numbers, size, step, found = data.astype(np.uint64) + np.uint64(1), 1, 0, []
    for length in lengths:
        while 2 * size <= length:
            numbers = numbers[:-size] * _ODD[step] + numbers[size:]
            numbers ^= numbers >> np.uint64(29)
            size, step = 2 * size, step + 1
        later = length - size
        found.append((numbers[: len(numbers) - later] * _ODD[14] + numbers[later:]) * _ODD[15])
    return found


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _span(whole: np.ndarray, first: np.ndarray, last: np.ndarray, to_anchor: np.ndarray) -> np.ndarray:
    """A number for all the bytes of the strings from ``first`` to ``last``, and for where the anchor lies."""
    return (whole[first] * _ODD[3] + whole[last]) * _ODD[4] + (last - first).astype(np.uint64) * _ODD[
        5
    ] + to_anchor.astype(np.uint64)


def _anchored(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with the same anchor: core, span, first, last, anchor.

    A string's anchor is the place with the least bucket number in it, so equal strings have it at
    the same offset wherever they occur.
    """
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - LENGTH + 1, TURN):
        cores, whole = bucket_numbers(data[begin : begin + TURN + LENGTH - 1], ANCHOR_BYTES, LENGTH)
        ranked = (cores & ~_POSITION) | np.arange(len(cores), dtype=np.uint64)
        anchors = (_least_ahead(ranked, LENGTH - ANCHOR_BYTES + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        yield cores[anchor], _span(whole, first, last, anchor - first), first + begin, last + begin, anchor + begin


def _anchored_runs(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, keys = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for found in _anchored(text):
                    parts.append(found)
                    keys.append(np.full(len(found[0]), key))
            if parts:
                core, span, first, last, anchor = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield _run_batch(core, span, np.concatenate(keys), np.zeros(len(core), np.int64), first, last, anchor)

    return texts.where(F.octet_length("text") >= LENGTH).mapInArrow(run, _RUN_SCHEMA)


def _run_batch(core, span, key, start, first, last, anchor) -> pa.RecordBatch:
    """Runs as a batch.  Of equal runs one stays in its bucket, counted twice; the others are known
    to repeat and go to buckets of their own, so copies don't crowd a bucket."""
    order = np.lexsort((span, core))
    again = np.zeros(len(core), bool)
    again[order[1:]] = (core[order[1:]] == core[order[:-1]]) & (span[order[1:]] == span[order[:-1]])
    repeated = again.copy()
    repeated[order[:-1]] |= again[order[1:]]
    own = (key.astype(np.uint64) + first.astype(np.uint64)) * _ODD[6]
    columns = [
        np.where(again, own, core).view(np.int64),
        span.view(np.int64),
        repeated.astype(np.int32) + np.int32(1),
        *(x.astype(np.int64) for x in (key, start, first, last, anchor)),
    ]
    names = ["core", "span", "copies", "text_key", "start", "first", "last", "anchor"]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)


def _refined_runs(pieces: DataFrame, together: int) -> DataFrame:
    """Runs of at most ``together`` strings of each piece, cut at fixed distances from its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                key, start, anchor = (part.column(c).to_numpy() for c in ("text_key", "start", "anchor"))
                bodies = part.column("body").to_pylist()
                lengths = np.array([len(body) for body in bodies])
                offset = np.cumsum(lengths) - lengths
                counts = lengths - LENGTH + 1
                piece = np.repeat(np.arange(len(bodies)), counts)
                within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
                to_anchor = anchor[piece] - start[piece] - within
                group = to_anchor // together
                first = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
                last = np.append(first[1:], len(piece)) - 1
                data = np.frombuffer(b"".join(bodies), np.uint8)
                cores, whole = bucket_numbers(data, LENGTH + 1 - together, LENGTH)
                place = offset[piece] + within
                # The bytes that all strings of a full group have in common.
                common = place[first] + to_anchor[first] - group[first] * together
                core = cores[common] * _ODD[7] + group[first].astype(np.uint64)
                span = _span(whole, place[first], place[last], to_anchor[first])
                own = piece[first]
                yield _run_batch(
                    core, span, key[own], start[own], start[own] + within[first], start[own] + within[last], anchor[own]
                )

    return pieces.mapInArrow(run, _RUN_SCHEMA)


def _judged(runs: DataFrame) -> DataFrame:
    """The runs that repeat as a whole, and those that may repeat in part: one of each kind in a bucket."""
    bucket, equal = Window.partitionBy("core"), Window.partitionBy("core", "span")
    judged = (
        runs.withColumn("place", F.row_number().over(equal.orderBy("text_key", "first")))
        .withColumn("copies", F.sum("copies").over(equal))
        .withColumn("mixed", F.min("span").over(bucket) != F.max("span").over(bucket))
    )
    return judged.select(
        "text_key",
        "start",
        "first",
        "last",
        "anchor",
        (F.col("copies") > 1).alias("repeated"),
        (F.col("mixed") & (F.col("place") == 1)).alias("open"),
    ).where("repeated or open")


def _packed(table: DataFrame, text: str) -> DataFrame:
    """``table`` with its text compressed, as it is about to be shuffled."""

    def pack(column: pa.Array) -> list[list]:
        return [[zlib.compress(body or b"", 1) for body in column.to_pylist()]]

    return add_columns(table.withColumn(text, F.col(text).cast("binary")), "packed_text binary", text, pack).drop(text)


def _pieces(texts: DataFrame, judged: DataFrame) -> DataFrame:
    """The bytes of the runs that are still open."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed, runs in zip(*(batch.column(c).to_pylist() for c in ("text_key", "packed_text", "runs")), strict=True):
                text = zlib.decompress(packed)
                yield pa.RecordBatch.from_pydict(
                    {
                        "text_key": pa.array([key] * len(runs), pa.int64()),
                        "start": pa.array([r["first"] for r in runs], pa.int64()),
                        "anchor": pa.array([r["anchor"] for r in runs], pa.int64()),
                        "body": pa.array([text[r["first"] : r["last"] + LENGTH] for r in runs], pa.binary()),
                    }
                )

    runs = judged.where("open").groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    joined = _packed(texts, "text").join(runs, "text_key")
    return joined.mapInArrow(cut, "text_key bigint, start bigint, anchor bigint, body binary")


def _smaller_pieces(pieces: DataFrame, judged: DataFrame) -> DataFrame:
    still = judged.where("open").select("text_key", "start", "first", "last")
    body = F.substring("body", F.col("first") - F.col("start") + 1, F.col("last") - F.col("first") + LENGTH)
    return pieces.join(still, ["text_key", "start"]).select("text_key", F.col("first").alias("start"), "anchor", body.alias("body"))


def _text_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def find_repeated_spans(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text_key`` of a text and ``first``, ``last``: the 200-byte strings starting there occur elsewhere too."""
    texts = documents.select(_text_key(doc_id, text).alias("text_key"), F.col(text).cast("binary").alias("text"))
    judged = stored(_judged(_anchored_runs(texts)), "runs")
    found = judged.where("repeated").select("text_key", "first", "last")
    pieces = stored(_pieces(texts, judged), "pieces")
    for number, together in enumerate(TOGETHER):
        if number:
            pieces = _smaller_pieces(pieces, judged)
        judged = stored(_judged(_refined_runs(pieces, together)), "runs")
        found = found.unionAll(judged.where("repeated").select("text_key", "first", "last"))
    return found


def remove_repeated_text(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with their text's bytes that no repeated string of 200 bytes covers.

    All texts are taken whole, as UTF-8 (null: empty).  A string that starts anywhere else too, in
    the same document or another, marks its bytes in each place; marks are made on the input, not
    on what is left.  The text column gives way to ``kept_text`` (binary, as a cut may part a
    character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of stretches removed.
    Repeated rows are copies of each other.
    """
    spans = find_repeated_spans(documents, doc_id=doc_id, text=text)
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    new = ("text_key", "packed_text", "spans", "kept_text", "n_bytes", "n_removed", "n_spans")
    keyed = documents.drop(*new).withColumn("text_key", _text_key(doc_id, text))
    joined = _packed(keyed, text).join(spans, "text_key", "left").withColumn("both", F.struct("packed_text", "spans"))

    def keep(column: pa.Array) -> list[list]:
        rows = [_kept(zlib.decompress(row["packed_text"]), row["spans"] or []) for row in column.to_pylist()]
        return [list(values) for values in zip(*rows, strict=True)] if rows else [[], [], [], []]

    result = add_columns(joined, "kept_text binary, n_bytes bigint, n_removed bigint, n_spans bigint", "both", keep)
    return result.drop("both", "packed_text", "spans", "text_key")


def _kept(text: bytes, spans: list[dict]) -> tuple[bytes, int, int, int]:
    """What is left of a text, its bytes, those removed, and the stretches they make up."""
    kept, at, stretches = [], 0, 0
    for first, last in sorted((span["first"], span["last"]) for span in spans):
        if first > at or not stretches:
            kept.append(text[at:first])
            stretches += 1
        at = max(at, last + LENGTH)
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text), len(text) - len(left), stretches

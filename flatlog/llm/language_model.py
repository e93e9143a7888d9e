"""Score texts with a hidden Markov language model trained by Baum-Welch over all partitions."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATES = 8
#: The commonest words, whose counts every task holds.  All others get theirs by a join.
COMMON_WORDS = 100_000
#: The commonest words that the states emit as such.  Others are emitted by class, then drawn from it.
OWN_CLASS_WORDS = 16_384
SHARED_CLASSES = 4096
#: Texts that the starting model is fitted to, and the number of passes over them.
SAMPLE_TEXTS, SAMPLE_PASSES = 2000, 12
#: Baum-Welch passes over all training texts.
PASSES = 2
#: Added to every count of a word.
SMOOTHING = 0.1
#: Words' worth of the overall class distribution added to each state's counts.
PRIOR_WORDS = 50.0
#: Texts whose recursions run side by side; distinct words that a task counts before it sends them.
TEXTS_AT_ONCE, COUNTED_AT_ONCE = 256, 200_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands for the end of a text; no word is empty.
END = b""


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then one end token."""
    return [*(text or b"").translate(_LOWER).split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all of the single binary column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens_of(text))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
    )


@dataclass
class Vocabulary:
    """What every task knows of the words: a bounded part, whatever the size of the corpus."""

    index: dict[bytes, int]  #: the common words by falling count
    counts: np.ndarray
    class_mass: np.ndarray  #: smoothed count of each class
    train_tokens: int
    distinct: int

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Classes of a text's tokens, indexes of the common ones, and the other words."""
        tokens = tokens_of(text)
        index = np.array([self.index.get(t, -1) for t in tokens], np.int64)
        classes = index.copy()
        rare = []
        for i in np.flatnonzero((index < 0) | (index >= OWN_CLASS_WORDS)).tolist():
            classes[i] = OWN_CLASS_WORDS + zlib.crc32(tokens[i]) % SHARED_CLASSES
            if index[i] < 0:
                rare.append(tokens[i])
        return classes, index[index >= 0], rare


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Reduce all counts to the common words and the totals of the shared classes."""
    # The least count that no more than COMMON_WORDS words reach: the driver gets those words alone.
    by_count = counts.groupBy("n").agg(F.count("*").alias("words"))
    reach = by_count.withColumn("reach", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = reach.where(F.col("reach") <= COMMON_WORDS).agg(F.min("n")).first()[0]
    common = counts.where(F.col("n") >= least).collect() if least else []
    common.sort(key=lambda row: (-row.n, row.word))
    own = common[:OWN_CLASS_WORDS]
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = F.crc32("word") % SHARED_CLASSES
    mass = np.zeros(OWN_CLASS_WORDS + SHARED_CLASSES)
    mass[: len(own)] = [row.n + SMOOTHING for row in own]
    mass[OWN_CLASS_WORDS:] = SMOOTHING  # a word never seen may fall into any shared class
    for row in counts.groupBy(shared.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[OWN_CLASS_WORDS + row["class"]] += row.n + SMOOTHING * row.words
    for row in own:
        mass[OWN_CLASS_WORDS + zlib.crc32(row.word) % SHARED_CLASSES] -= row.n + SMOOTHING
    index = {bytes(row.word): i for i, row in enumerate(common)}
    return Vocabulary(index, np.array([row.n for row in common], np.float64), mass, total, distinct)


@dataclass
class MarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  #: class by state

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, mass: np.ndarray) -> MarkovModel:
        start, move = start + 1.0, move + 1.0
        emit = emit + PRIOR_WORDS * (mass / mass.sum())[:, None]
        return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _side_by_side(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts of similar length together: their numbers, and the classes at each step, longest text first."""
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for first in range(0, len(by_length), TEXTS_AT_ONCE):
        chosen = by_length[first : first + TEXTS_AT_ONCE]
        lengths = np.array([len(texts[i]) for i in chosen])
        joined = np.concatenate([texts[i] for i in chosen])
        starts = np.cumsum(lengths) - lengths
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        yield np.array(chosen), [joined[starts[:n] + step] for step, n in enumerate(running.tolist())]


def _forward(model: MarkovModel, steps: list[np.ndarray], keep: bool) -> tuple[np.ndarray, list, list]:
    """Scaled forward recursion: log10 likelihood of each text, and the states and scales if kept."""
    logs = np.zeros(len(steps[0]))
    alphas, scales = [], []
    alpha = np.broadcast_to(model.start, (len(steps[0]), len(model.start)))
    for number, classes in enumerate(steps):
        alpha = (alpha[: len(classes)] @ model.move if number else alpha) * model.emit[classes]
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        logs[: len(classes)] += np.log10(scale)
        if keep:
            alphas.append(alpha)
            scales.append(scale)
    return logs, alphas, scales


def expected_counts(model: MarkovModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: how often each state starts, follows another and emits each class, as expected."""
    states = len(model.start)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    for _, steps in _side_by_side(texts):
        _, alphas, scales = _forward(model, steps, keep=True)
        beta = np.ones_like(alphas[-1])
        shares = [alphas[-1]]
        for number in range(len(steps) - 1, 0, -1):
            ahead = beta * model.emit[steps[number]] / scales[number][:, None]
            before = alphas[number - 1]
            move += (before[: len(ahead)].T @ ahead) * model.move
            beta = np.ones_like(before)
            beta[: len(ahead)] = ahead @ model.move.T
            shares.append(before * beta)
        start += shares[-1].sum(axis=0)
        classes, shares = np.concatenate(steps), np.concatenate(shares[::-1])
        for state in range(states):
            emit[:, state] += np.bincount(classes, shares[:, state], minlength=len(emit))
    return start, move, emit


def _starting_model(texts: list[np.ndarray], mass: np.ndarray) -> MarkovModel:
    """A model fitted to a sample, from states that differ at random and rarely change."""
    random = np.random.default_rng(5)
    emit = mass[:, None] / mass.sum() * random.gamma(2.0, 0.5, (len(mass), STATES))
    move = np.eye(STATES) * 0.95 + 0.05 / STATES
    model = MarkovModel(np.full(STATES, 1 / STATES), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    for _ in range(SAMPLE_PASSES if texts else 0):
        model = MarkovModel.from_counts(*expected_counts(model, texts), mass)
    return model


def _train_pass(texts: DataFrame, words: Broadcast, model: MarkovModel) -> MarkovModel:
    """One Baum-Welch pass: each task adds up its texts' expected counts, Spark adds up the tasks'."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    width = len(model.start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            encoded = [words.value.encode(text)[0] for text in batch.column(0).to_pylist()]
            if encoded:
                found = expected_counts(sent.value, encoded)
                totals = [a + b for a, b in zip(totals, found, strict=True)] if totals else found
        if totals:
            rows = np.vstack([totals[0][None], totals[1], totals[2]])
            used = np.flatnonzero(rows.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *(pa.array(rows[used, s]) for s in range(width))],
                ["row", *(f"s{s}" for s in range(width))],
            )

    columns = [f"s{s}" for s in range(width)]
    parts = texts.mapInArrow(expect, "row bigint, " + ", ".join(f"{c} double" for c in columns))
    rows = np.zeros((1 + width + len(model.emit), width))
    for row in parts.groupBy("row").agg(*(F.sum(c) for c in columns)).toLocalIterator():
        rows[row[0]] = row[1:]
    return MarkovModel.from_counts(rows[0], rows[1 : 1 + width], rows[1 + width :], words.value.class_mass)


def score_texts(
    documents: DataFrame, is_training: Column, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The log10 probability of each whole text under a word model learnt from the training rows.

    Returns per row ``doc_id``, ``is_training``, ``n_tokens`` (words and one end), ``n_known`` (of
    them, seen in training), ``train_tokens``, ``base_score`` (each token by its smoothed share of
    all training tokens) and ``score`` (the hidden Markov model's).  The model's states emit the
    commonest words as such and all others by class; a word is then drawn from its class by its
    smoothed count.  Null texts are empty; with no training rows every word is unknown.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), is_training.alias("is_training"), body.alias("text")
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    training = rows.where("is_training").select("text")
    counts = count_tokens(training).checkpoint()
    words = documents.sparkSession.sparkContext.broadcast(build_vocabulary(counts))
    # Only keys are ordered; then the texts up to the last key are fetched.
    keys = rows.where("is_training").select("row_key").distinct().orderBy("row_key").limit(SAMPLE_TEXTS)
    sampled = F.col("row_key") <= F.lit(keys.agg(F.max("row_key")).first()[0])
    sample = rows.where("is_training").where(sampled).select("text").limit(SAMPLE_TEXTS).toLocalIterator()
    model = _starting_model([words.value.encode(row.text)[0] for row in sample], words.value.class_mass)
    for _ in range(PASSES):
        model = _train_pass(training, words, model)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_counts = words.value, np.log10(words.value.counts + SMOOTHING)
        log_mass = np.log10(known.class_mass.clip(SMOOTHING))
        log_mass[:OWN_CLASS_WORDS] = 0
        for batch in batches:
            encoded = [known.encode(body) for body in batch.column("text").to_pylist()]
            likelihood = np.zeros(len(encoded))
            for chosen, steps in _side_by_side([classes for classes, _, _ in encoded]):
                likelihood[chosen] = _forward(sent.value, steps, keep=False)[0]
            # A word with a class of its own is certain once its class is drawn.
            drawn = [
                log_counts[common[common >= OWN_CLASS_WORDS]].sum() - log_mass[classes].sum()
                for classes, common, _ in encoded
            ]
            columns = {
                "n_tokens": [len(classes) for classes, _, _ in encoded],
                "n_common": [len(common) for _, common, _ in encoded],
                "common_score": [float(log_counts[common].sum()) for _, common, _ in encoded],
                "state_score": likelihood + drawn,
            }
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "is_training", "row_key")), *(pa.array(c) for c in columns.values())],
                ["doc_id", "is_training", "row_key", *columns],
            )

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = words.value.index
        for batch in batches:
            keys, rare = [], []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = [word for word in tokens_of(body) if word not in index]
                keys += [key] * len(own)
                rare += own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(rare, pa.binary())], ["row_key", "word"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(
        score,
        f"doc_id {id_type}, is_training boolean, row_key bigint, n_tokens bigint, n_common bigint,"
        " common_score double, state_score double",
    )
    rare = rows.select("row_key", "text").mapInArrow(rare_words, "row_key bigint, word binary").join(counts, "word", "left")
    rare = rare.groupBy("row_key").agg(
        F.count("n").alias("n_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score")
    )
    # Rows with equal id and text share a key, and so the sums over all of them.
    copies = F.count("*").over(Window.partitionBy("row_key"))
    total, distinct = words.value.train_tokens, words.value.distinct
    rare_score = F.coalesce("rare_score", F.lit(0.0)) / F.col("copies")
    base = F.col("common_score") + rare_score - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))
    return (
        scored.withColumn("copies", copies)
        .join(rare, "row_key", "left")
        .select(
            "doc_id",
            "is_training",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_seen", F.lit(0)) / F.col("copies")).cast("bigint").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            base.alias("base_score"),
            (F.col("state_score") + rare_score).alias("score"),
        )
    )

"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.llm.batches import add_columns

#: Components of a hypervector.
DIMENSIONS = 1024
#: Letter classes: 0 is anything but a letter, 1-26 are a-z, the rest share the other letters.
LETTERS = 128
UNKNOWN = "und"


@functools.cache
def _letter_classes() -> np.ndarray:
    """Letter class of every code point, upper and lower case alike."""
    classes = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            classes[code] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return classes


@functools.cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random +1/-1 vectors of the letters as last, middle and first letter: one permutation each."""
    last = np.random.default_rng(11).choice(np.array([-1.0, 1.0], np.float32), (LETTERS, DIMENSIONS))
    return np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last


def _trigrams(text: str) -> np.ndarray:
    """Trigrams of letter classes as numbers, each with a letter in its middle."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_classes()[codes]
    middle = letters[1:-1]
    return ((letters[:-2] * LETTERS + middle) * LETTERS + letters[2:])[middle > 0]


def _bundle(counts: np.ndarray) -> np.ndarray:
    """Sum of the trigram vectors (first * middle * last letter), each as often as it is counted."""
    first, middle, last = _letter_vectors()
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    total = np.zeros(DIMENSIONS)
    for letter in np.flatnonzero(counts.any(axis=(1, 2))):
        total += first[letter] * (middle * (counts[letter].astype(np.float32) @ last)).sum(axis=0)
    return total


def language_prototypes(labelled: DataFrame, *, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The bundled trigram vector of all texts of each language, scaled to length 1.

    Every row with a language and at least one letter counts.  Each task bundles its own texts,
    so only one vector per task and language is shuffled, and one per language returned.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            found: dict[str, list] = {}
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(name, []).append(_trigrams(body))
            for name, grams in found.items():
                counts = np.bincount(np.concatenate(grams), minlength=LETTERS**3)
                totals[name] = totals.get(name, 0) + _bundle(counts)
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * DIMENSIONS, "component": pa.array(range(DIMENSIONS), pa.int32()), "value": total}
            )

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    parts = rows.mapInArrow(bundle, "lang string, component int, value double")
    sums = parts.groupBy("lang", "component").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.component] = row.value
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if v.any()}


def _trigram_products(prototypes: np.ndarray) -> np.ndarray:
    """Inner product of every trigram's vector with each prototype."""
    first, middle, last = _letter_vectors()
    products = np.empty((LETTERS, LETTERS, LETTERS, len(prototypes)), np.float32)
    for i, prototype in enumerate(prototypes.astype(np.float32)):
        for letter in range(LETTERS):
            products[letter, :, :, i] = (first[letter] * prototype * middle) @ last.T
    return products.reshape(LETTERS**3, len(prototypes))


def identify_language(documents: DataFrame, prototypes: dict[str, np.ndarray], *, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, the language of the nearest prototype, and its ``score``.

    A text's vector bundles its trigram vectors, so its product with a prototype is the sum of
    its trigrams' products; those are tabulated once.  The text's own length is the same in all
    its cosines and cancels out of ``score``: the best cosine's share of all positive ones (0 to
    1).  A null text, or one without letters, is ``und`` with score 0, as is all if there are no
    prototypes.
    """
    names = list(prototypes)
    sent = documents.sparkSession.sparkContext.broadcast(np.array([prototypes[n] for n in names]))

    def predict(column: pa.Array) -> list[list]:
        products = _products_of(sent)
        langs, scores = [], []
        for body in column.to_pylist():
            grams = _trigrams(body) if body and names else ()
            cosines = products[grams].sum(axis=0, dtype=np.float64) if len(grams) else None
            best = 0 if cosines is None else int(cosines.argmax())
            positive = 0.0 if cosines is None else float(cosines.clip(0).sum())
            langs.append(UNKNOWN if cosines is None else names[best])
            scores.append(max(0.0, float(cosines[best])) / positive if positive else 0.0)
        return [langs, scores]

    return add_columns(documents, "lang_pred string, score double", text, predict)


@functools.lru_cache(maxsize=1)
def _products_of(prototypes) -> np.ndarray:
    return _trigram_products(prototypes.value)


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is kept from training: the checksum of its id as text (null: empty) is in fold 0."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0

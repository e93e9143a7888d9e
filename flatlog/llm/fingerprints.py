"""Fingerprints of whole texts by consistent weighted sampling, compared by the share of equal samples."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flatlog.llm.batches import add_columns
from flatlog.llm.shingles import word_hashes

SAMPLES = 128
#: Gamma draws are taken from a table of this many, by the first bits of a hash.
DRAW_BITS = 16
#: Hexadecimal digits of a sample in a fingerprint, and the chance that different samples agree in them.
DIGITS = 2
CHANCE_COLLISION = 1 / 16**DIGITS
#: Characters of three or more bytes: most belong to scripts without spaces between words.
_WIDE = re.compile(rb"[\xe0-\xf4][\x80-\xbf]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _draws() -> tuple[np.ndarray, ...]:
    """The table of draws: ``r``, ``log(c)`` and ``b``, where r and c follow Gamma(2, 1) and b is uniform.

    It is in the order of the value that a term of weight 1 gets from a draw.  So among such terms
    the one with the least hash wins, and no values need be computed.
    """
    numbers = np.arange(1, 5 * 2**DRAW_BITS + 1, dtype=np.uint64) * _ODD
    uniform = ((_mixed(numbers) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
    u = uniform.reshape(5, -1)
    r, log_c, b = -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]
    order = np.argsort(log_c - r * (1 - b))
    return r[order], log_c[order], b[order]


_R, _LOG_C, _B = _draws()
_SEEDS = _mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _ODD) | np.uint64(1)


def weighted_terms(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of neighbouring words in a text, and how often each pair occurs.

    A text of one word has that word as its only term.  Wide characters are words of their own.
    """
    words = word_hashes(_WIDE.sub(rb" \g<0> ", text or b""))
    pairs = _mixed(words[:-1] * _ODD + words[1:]) if len(words) > 1 else words
    return np.unique(pairs, return_counts=True)


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One number per sample; two term sets agree in it with the chance of their generalised Jaccard similarity."""
    value = np.full(SAMPLES, np.inf)
    chosen, level = np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES)
    single, several = terms[weights == 1], weights > 1
    for start in range(0, len(single), 4096):
        least = (_SEEDS[:, None] * single[start : start + 4096]).min(axis=1)
        chosen = np.minimum(chosen, least) if start else least
    if len(single):
        draw = (chosen >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        value = _LOG_C[draw] - _R[draw] * (1 - _B[draw])
    terms, logs, rows = terms[several], np.log(weights[several]), np.arange(SAMPLES)
    for start in range(0, len(terms), 4096):
        hashes = _SEEDS[:, None] * terms[start : start + 4096]
        draw = (hashes >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        r, b = _R[draw], _B[draw]
        levels = np.floor(logs[start : start + 4096] / r + b)
        values = _LOG_C[draw] - r * (levels - b + 1)
        best = values.argmin(axis=1)
        better = values[rows, best] < value
        value = np.where(better, values[rows, best], value)
        chosen = np.where(better, hashes[rows, best], chosen)
        level = np.where(better, levels[rows, best], level)
    return _mixed(chosen + level.astype(np.int64).astype(np.uint64) * _ODD)


def text_fingerprint(text: bytes | None) -> str:
    terms, weights = weighted_terms(text)
    if not len(terms):
        return ""
    return (weighted_samples(terms, weights) >> np.uint64(64 - 4 * DIGITS)).astype(np.uint8).tobytes().hex()


def add_fingerprint(documents: DataFrame, *, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``documents`` with a fingerprint of the whole text in ``column``, which is replaced if it exists.

    Texts that are equal, but for the case of A-Z and white space, have equal fingerprints; those
    without words, null ones included, have an empty one.  Each row is judged alone, so repeated
    rows agree.
    """

    def compute(texts: pa.Array) -> list[list]:
        return [[text_fingerprint(body) for body in texts.cast(pa.binary()).to_pylist()]]

    return add_columns(documents, f"`{column}` string", text, compute)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated similarity of two texts, 0 to 1, from their fingerprints; two empty ones are alike.

    It is the weight of word pairs that both have, divided by the weight that either has.
    """
    a, b = a.fillna(""), b.fillna("")
    found = ((a == "") & (b == "")).astype(float)
    both = (a != "") & (b != "")
    if both.any():
        x, y = (np.frombuffer("".join(s[both]).encode(), f"S{DIGITS}").reshape(-1, SAMPLES) for s in (a, b))
        found[both] = np.maximum(((x == y).mean(axis=1) - CHANCE_COLLISION) / (1 - CHANCE_COLLISION), 0)
    return found

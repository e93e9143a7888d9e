"""Hashed word shingles and HyperMinHash sketches of whole texts, computed on NumPy arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: Registers of a sketch, and of each band.
REGISTERS, BAND = 125, 5
#: Bits of a register that follow the leading zeros.
MANTISSA_BITS = 10
#: Chance that two unrelated registers agree: at like leading zeros, one mantissa in 2**MANTISSA_BITS.
CHANCE_COLLISION = 1 / 3 / 2**MANTISSA_BITS

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_random = np.random.default_rng(3)
_SEEDS = _random.integers(1, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A-Z in lower case."""
    data = np.frombuffer((text or b"").translate(_LOWER), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    return _mixed(np.add.reduceat(letters * powers[place], first))


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct 5-word shingles of a text, hashed and sorted; all words as one if there are fewer."""
    words = word_hashes(text)
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return _mixed((words * _PLACES[: len(words)]).sum(keepdims=True)) if len(words) else words
    total = words[:count] * _PLACES[0]
    for i in range(1, SHINGLE_WORDS):
        total = total + words[i : i + count] * _PLACES[i]
    return np.unique(_mixed(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a shingle set: leading zeros and first bits of the least hash in each bucket.

    Every shingle enters every bucket, by a hash of the bucket's own; so short texts fill all.
    """
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (_SEEDS[:, None] * shingles[start : start + 4096]).min(axis=1))
    top = (least >> np.uint64(11)).astype(np.float64)  # exact: 53 bits
    mantissa, exponent = np.frexp(top)
    bits = ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.uint16)
    return (exponent.astype(np.uint16) << MANTISSA_BITS) | np.where(top > 0, bits, 0).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band of registers, which texts alike in all of the band's registers share."""
    bands = registers.reshape(-1, BAND).astype(np.uint64)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(BAND):
        key = _mixed(key * _BASE + bands[:, i])
    return key.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches, row by row, less the registers that agree by chance."""
    agreeing = (a == b).mean(axis=-1)
    return (agreeing - CHANCE_COLLISION) / (1 - CHANCE_COLLISION)

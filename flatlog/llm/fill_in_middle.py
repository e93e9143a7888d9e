"""Fill-in-the-middle training texts: a document's middle moves behind its prefix and suffix."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.llm.batches import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Turns byte offsets of a UTF-8 text into character offsets and back.

    Only characters of several bytes are recorded, with the excess bytes up to them; between them
    the two offsets run in step.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._bytes = np.flatnonzero(data >= 0xC0)
        first = data[self._bytes]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])
        self._characters = self._bytes - self._excess[:-1]

    def characters(self, offsets: np.ndarray) -> np.ndarray:
        """Character offsets of byte offsets that lie between characters."""
        return offsets - self._excess[np.searchsorted(self._bytes, offsets)]

    def bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets of character offsets."""
        return offsets + self._excess[np.searchsorted(self._characters, offsets)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets after each word with the white space before it, and after white space at the end."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def _rearranged(
    text: bytes, draws: np.ndarray, unit: str, fim_percent: int, spm_percent: int
) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, characters of prefix and middle, and the new text."""
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    ends = word_ends(data) if unit == "word" else None
    units = int(index.characters(np.array([len(data)]))[0]) if ends is None else len(ends)
    marked = any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= fim_percent:
        return units, "plain", None, None, text
    cuts = np.sort(draws[:2] % (units + 1))
    cuts = index.bytes(cuts) if ends is None else np.concatenate([[0], ends])[cuts]
    prefix_chars, middle_end = index.characters(cuts).tolist()
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    if draws[3] % 100 < spm_percent:
        form, parts = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix)
    else:
        form, parts = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix)
    return units, form, prefix_chars, middle_end - prefix_chars, b"".join((*parts, MIDDLE.encode(), middle))


def fill_in_middle(
    documents: DataFrame,
    *,
    unit: str = "word",
    fim_percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with ``fim_text``: ``fim_percent`` of the texts with their middle moved to the end.

    Two cuts fall anywhere between words (``unit="word"``; white space belongs to the next word) or
    between characters (``unit="character"``).  Of the texts moved, ``spm_percent`` put the suffix
    first (``spm``), the others the prefix (``psm``); :func:`restored_text` undoes it.

    Adds ``n_units``, ``form`` (``plain`` if the text stays as it is), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``fim_text``; columns of those names are replaced.  Null
    and empty texts give an empty plain text, and texts that hold a marker stay plain.  All draws come
    from ``seed`` and the document's id alone, so repeated rows and reruns agree; null ids share
    one draw.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit: {unit}")

    def compute(ids: pa.Array, texts: pa.Array) -> list[list]:
        rows = []
        for key, body in zip(ids.to_pylist(), texts.cast(pa.binary()).to_pylist(), strict=True):
            digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
            draws = np.frombuffer(digest, ">u4", 4).astype(np.int64)
            rows.append(_rearranged(body or b"", draws, unit, fim_percent, spm_percent))
        return [list(column) for column in zip(*rows, strict=True)] if rows else [[]] * 5

    added = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, fim_text string"
    return add_columns(documents, added, [doc_id, text], compute)


def restored_text(fim_text: str = "fim_text", form: str = "form") -> Column:
    """The original text, from the rearranged one and its form."""

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(fim_text, F.lit(end), F.lit(1)), F.lit(start), F.lit(2))

    middle = F.split_part(fim_text, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.col(fim_text))
    )

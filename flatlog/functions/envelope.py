"""Envelope columns: serial number, business code and payload of a raw log line.

A line is ``<serialNumber>|#$<bizCode>|#$<payload>``.  The senders' splitter drops trailing
empty parts, so a run of delimiters at the end of the line is removed before splitting: a
good line followed by extra delimiters keeps three parts, while a line whose payload is
empty keeps only two and is dropped.  Leading empty parts are kept, nothing is trimmed, and
a delimiter inside the payload yields four parts and drops the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three-character field separator of a log line.
DELIMITER = "|#$"
_DELIMITER_RE = r"\|#\$"
_TRAILING_DELIMITERS_RE = r"(?:\|#\$)+\z"


def envelope_parts(value: Column) -> Column:
    """The line's parts after removing trailing delimiters (array<string>)."""
    stripped = F.regexp_replace(value, _TRAILING_DELIMITERS_RE, "")
    return F.split(stripped, _DELIMITER_RE, -1)


def is_kept(parts: Column) -> Column:
    """True when the line has exactly three envelope parts."""
    return F.coalesce(F.size(parts) == 3, F.lit(False))


def first_delimiter(value: Column) -> Column:
    """1-based position of the first delimiter (0 if none)."""
    return F.locate(DELIMITER, value)


def second_delimiter(value: Column, first: Column) -> Column:
    """1-based position of the delimiter after ``first`` (0 if none)."""
    relative = F.locate(DELIMITER, F.substring(value, first + len(DELIMITER), 1 << 30))
    return F.when((first > 0) & (relative > 0), first + len(DELIMITER) + relative - 1).otherwise(F.lit(0))


def payload_part(value: Column, second: Column) -> Column:
    """Text after the second delimiter with any trailing run of delimiters removed.

    The regular expression only runs for lines that end in a delimiter.
    """
    rest = F.substring(value, second + len(DELIMITER), 1 << 30)
    return F.when(rest.endswith(DELIMITER), F.regexp_replace(rest, _TRAILING_DELIMITERS_RE, "")).otherwise(rest)


def envelope_columns(value: Column, first: Column, second: Column, payload: Column) -> dict[str, Column]:
    """``kept`` and the three parts, given the two delimiter positions and the payload part."""
    width = len(DELIMITER)
    kept = F.coalesce((first > 0) & (second > 0) & (payload != F.lit("")) & ~payload.contains(DELIMITER),
                      F.lit(False))
    return {
        "kept": kept,
        "serialNumber": F.when(kept, F.substring(value, 1, first - 1)),
        "bizCode": F.when(kept, F.substring(value, first + width, second - first - width)),
        "payload": F.when(kept, payload),
    }


def split_envelope_columns(value: Column) -> dict[str, Column]:
    """``kept``, ``serialNumber``, ``bizCode`` and ``payload`` columns for a raw line.

    Same decision as splitting with ``envelope_parts``, computed with literal searches: the
    first two delimiters end the serial number and the business code; the rest, with any
    trailing run of delimiters removed, is the payload, which must be non-empty and hold no
    further delimiter.  The three parts are NULL for lines that are not kept.  (As one
    expression; ``plans.flatten.split_envelope`` computes the same in small steps.)
    """
    first = first_delimiter(value)
    second = second_delimiter(value, first)
    return envelope_columns(value, first, second, payload_part(value, second))

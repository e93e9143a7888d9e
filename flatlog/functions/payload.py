"""Payload validity and JSON parsing options.

A payload is usable when, ignoring surrounding white space, it is one JSON object.  Strings
and keys may use single quotes and a repeated key keeps its last value.  Truncated JSON, an
array, a bare scalar, the literal ``null``, text after the object and numbers that JSON lacks
(``NaN``) are not usable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for every from_json call on payloads.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_END = "_payload_end"


def payload_is_object(payload: Column) -> Column:
    """True when ``payload`` is one JSON object.

    The parser stops after a first complete value, so the payload is read as the first of two
    array elements: if it is more or less than one object, the second one is not where it should
    be.  The schema has none of the payload's fields, so no value can fail a type conversion.
    """
    listed = F.concat(F.lit("["), payload, F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(listed, f"ARRAY<STRUCT<`{_END}`: BOOLEAN>>", JSON_OPTIONS)
    return F.coalesce(F.transform(parsed, lambda x: F.when(x.isNotNull(), F.coalesce(x[_END], F.lit(False)))) == F.array(F.lit(False), F.lit(True)), F.lit(False))


def parse_payload(payload: Column, schema) -> Column:
    """Parse ``payload`` with a struct schema (DDL text or StructType).

    Values that do not fit their declared type become NULL one by one; other fields of the
    same record keep their values.
    """
    return F.from_json(payload, schema, JSON_OPTIONS)

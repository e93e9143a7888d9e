"""The flattening pipeline shared by every job: lines -> envelope -> payload -> flat rows.

``split_envelope`` and ``with_validity`` mark each raw line; ``infer_schema`` derives a
payload schema from usable lines; ``flatten_payloads`` parses payloads with a schema, puts
the envelope's serial number and business code at the root (replacing payload keys of
those names), qualifies nested names, expands branch arrays into rows and normalises the
rest into flat columns.  Everything is one lazy plan of narrow transformations: no shuffle
until the caller's SELECT list asks for one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.envelope import envelope_columns, first_delimiter, payload_part, second_delimiter
from flatlog.functions.payload import parse_payload, payload_is_object
from flatlog.operators.computed import with_computed
from flatlog.operators.inference import PathTree, grouped_trees
from flatlog.operators.nested import (
    branch_row_type,
    explode_branches,
    normalize_nested,
    normalized_type,
    plain_columns,
    plain_schema,
    qualified_columns,
    qualify_schema,
)
from flatlog.operators.types import col
from flatlog.session import prepare_session

ENVELOPE_FIELDS = ("serialNumber", "bizCode")


def split_envelope(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``kept``, ``serialNumber``, ``bizCode`` and ``payload`` to raw lines.

    Delimiter positions and the payload part are computed in small steps, each read by the
    next as a column, so the generated code stays small.  The four results come out of
    ``with_computed``, so a later filter on them does not repeat the split.
    """
    value = F.col(value_col)
    steps = lines.withColumn("_first", first_delimiter(value))
    steps = steps.withColumn("_second", second_delimiter(value, F.col("_first")))
    steps = steps.withColumn("_payload", payload_part(value, F.col("_second")))
    parts = envelope_columns(value, F.col("_first"), F.col("_second"), F.col("_payload"))
    return with_computed(steps, parts).drop("_first", "_second", "_payload")


def _is_usable() -> Column:
    return F.col("kept") & payload_is_object(F.col("payload"))


def with_validity(split: DataFrame) -> DataFrame:
    """Add ``valid``: the line is kept and its payload is one JSON object."""
    return with_computed(split, {"valid": _is_usable()})


def usable_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Kept lines whose payload is a JSON object."""
    return split_envelope(lines, value_col).where(_is_usable())


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are not kept or whose payload is not a JSON object, unchanged."""
    return split_envelope(lines, value_col).where(~_is_usable())


def parse_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """A payload schema given as DDL text (``a BIGINT, b STRUCT<c: STRING>``)."""
    parsed = T.DataType.fromDDL(ddl)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"payload schema must be a list of fields, got {ddl!r}")
    return parsed


def infer_schema(usable: DataFrame, payload_col: str = "payload") -> T.StructType:
    """Infer one payload schema over all usable payloads (one aggregation job, see ``grouped_trees``)."""
    prepare_session(usable.sparkSession)
    trees = grouped_trees(usable, payload_col, [])
    return trees.get((), PathTree([])).payload_schema()


def resolve_schema(usable: DataFrame, schema: T.StructType | str | None) -> T.StructType:
    """An explicit schema (DDL or struct), or one inferred from the usable payloads."""
    if schema is None:
        return infer_schema(usable)
    if isinstance(schema, str):
        return parse_schema(usable.sparkSession, schema)
    return schema


def without_envelope(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in ENVELOPE_FIELDS])


def records(usable: DataFrame, schema: T.StructType, keep: Sequence[str] = (),
            qualify: bool = True) -> DataFrame:
    """Parsed payloads as columns: ``keep``, the envelope fields, then the payload fields.

    With ``qualify`` nested keys are prefixed by their parent's key; without it they keep
    their plain names (only ``.`` in a key becomes ``_``).
    """
    payload_schema = without_envelope(schema)
    base = [*[col(k) for k in keep], *[col(n) for n in ENVELOPE_FIELDS]]
    parsed = usable.select(*base, parse_payload(F.col("payload"), payload_schema).alias("_parsed"))
    payload_cols = (qualified_columns(F.col("_parsed"), payload_schema) if qualify
                    else plain_columns(F.col("_parsed"), payload_schema))
    return parsed.select(*[col(k) for k in keep], *[col(n) for n in ENVELOPE_FIELDS], *payload_cols)


def flatten_payloads(usable: DataFrame, schema: T.StructType, keep: Sequence[str] = (),
                     qualify: bool = True) -> DataFrame:
    """Flat rows of usable lines under ``schema`` (see module doc); ``keep`` columns pass through."""
    prepare_session(usable.sparkSession)
    rows = explode_branches(records(usable, schema, keep, qualify), list(keep))
    return normalize_nested(rows)


def flatten_lines(lines: DataFrame, schema: T.StructType | str | None = None,
                  keep: Sequence[str] = (), value_col: str = "value") -> tuple[DataFrame, T.StructType]:
    """Flat table of raw lines, and the payload schema used (inferred when ``schema`` is None)."""
    usable = usable_lines(lines, value_col)
    resolved = resolve_schema(usable, schema)
    return flatten_payloads(usable, resolved, keep), resolved


def flat_schema(schema: T.StructType, qualify: bool = True) -> T.StructType:
    """The flat table's columns and types for payloads of ``schema``, without building a plan."""
    payload = without_envelope(schema)
    fields = [T.StructField(n, T.StringType()) for n in ENVELOPE_FIELDS]
    fields += list(qualify_schema(payload).fields if qualify else plain_schema(payload).fields)
    return normalized_type(branch_row_type(fields))

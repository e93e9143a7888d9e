"""Payload profile: which kinds of value occur at each path of the payloads.

Each payload is parsed once into a variant.  Its type text (``schema_of_variant``) names every
path and kind, so lines are grouped by that short text, with a partial hash aggregation before
the shuffle, and only distinct texts are read.  The few payloads whose text does not tell the
kinds apart (an array of numbers and texts, say) are walked level by level instead.

A path is an array of keys; an array element step is a NULL entry.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.functions.payload import JSON_OPTIONS

DEFAULT_MAX_DEPTH = 8
TRUNCATED = "truncated"

_NODES = "array<struct<path:array<string>,kind:string>>"
#: Integers beyond 64 bits: 19 to 38 digits without a fraction.
_LONG_INTEGER = r"DECIMAL\((19|[23]\d),0\)"
#: Kinds by the names in a variant's type text; all others are strings.
_KIND_OF_TYPE = {
    "OBJECT<": "object",
    "ARRAY<": "array",
    "VOID": "null",
    "BIGINT": "integer",
    "DOUBLE": "fraction",
    "BOOLEAN": "boolean",
}
_TOKEN = re.compile(r"`(?P<quoted>(?:[^`]|``)*)`: |(?P<plain>\w+): |(?P<type>OBJECT<|ARRAY<|\w+)|(?P<end>>)|, ")


def _variant(payload: Column) -> Column:
    return F.from_json(payload, "variant", JSON_OPTIONS)


def _scalar_kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t == "BIGINT", "integer")
        .when(t.rlike(_LONG_INTEGER), "long_integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "fraction")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("string")
    )


def _enrich(node: Column) -> Column:
    return F.struct(
        node["p"].alias("p"),
        node["v"].alias("v"),
        F.try_variant_get(node["v"], "$", "map<string,variant>").alias("m"),
        F.try_variant_get(node["v"], "$", "array<variant>").alias("a"),
    )


def _kind(node: Column) -> Column:
    return (
        F.when(node["m"].isNotNull(), "object")
        .when(node["a"].isNotNull(), "array")
        .when(F.is_variant_null(node["v"]), "null")
        .otherwise(_scalar_kind(node["v"]))
    )


def _children(node: Column) -> Column:
    from_object = F.transform(
        F.map_entries(node["m"]),
        lambda kv: F.struct(F.concat(node["p"], F.array(kv["key"])).alias("p"), kv["value"].alias("v")),
    )
    from_array = F.transform(
        node["a"],
        lambda x: F.struct(
            F.concat(node["p"], F.array(F.lit(None).cast("string"))).alias("p"), x.alias("v")
        ),
    )
    empty = F.array().cast("array<struct<p:array<string>,v:variant>>")
    return F.concat(F.coalesce(from_object, empty), F.coalesce(from_array, empty))


def shape_kinds(shape: str) -> list[tuple[list[str | None], str]]:
    """Every path in a variant's type text with its kind; elements that are only null don't count."""
    found, path, opened = [], [], []
    for token in _TOKEN.finditer(shape):
        if token["quoted"] is not None:
            path.append(token["quoted"].replace("``", "`"))
            continue
        if token["plain"]:
            path.append(token["plain"])
            continue
        if name := token["type"]:
            if name != "VOID" or path[-1:] != [None]:
                found.append((list(path), _KIND_OF_TYPE.get(name, "string")))
            if name.endswith("<"):
                opened.append(name)
                path += [None] * (name == "ARRAY<")
                continue
        elif token["end"]:
            if opened.pop() == "ARRAY<":
                path.pop()
        else:
            continue
        if opened and opened[-1] == "OBJECT<":
            path.pop()
    return found


def _walk(df: DataFrame, keep: list[Column], max_depth: int) -> DataFrame:
    """``keep`` and ``nodes``: path and kind of each value below the variants in ``_f``.

    Values deeper than ``max_depth`` give one node of kind ``truncated``.
    """
    emitted = []
    for level in range(max_depth):
        df = df.select(*keep, *emitted, F.transform("_f", _enrich).alias("_f"))
        df = df.select(
            *keep,
            *emitted,
            F.transform("_f", lambda n: F.struct(n["p"].alias("path"), _kind(n).alias("kind"))).alias(f"_e{level}"),
            F.flatten(F.transform("_f", _children)).alias("_f"),
        )
        emitted.append(f"_e{level}")
    deeper = F.array(F.struct(F.lit(None).cast("array<string>").alias("path"), F.lit(TRUNCATED).alias("kind")))
    overflow = F.when(F.size("_f") > 0, deeper).otherwise(F.array().cast(_NODES))
    return df.select(*keep, F.concat(*emitted, overflow).alias("nodes"))


def kind_profile(df: DataFrame, payload_col: str, group_cols: Sequence[str],
                 max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """``group_cols``, ``path``, ``kind``: the kinds of value at each path, once each per group.

    Kinds are object, array, null, string, integer, long_integer (beyond 64 bits), fraction and
    boolean.  A row of kind ``truncated`` says that ``max_depth`` did not reach every value.
    """
    groups = [F.col(c) for c in group_cols]
    payload = F.col(payload_col)
    typed = df.select(*groups, payload.alias("payload"), F.schema_of_variant(_variant(payload)).alias("type"))
    # Most types have no decimals, and a plain search is much faster than a regular expression.
    decimals = F.col("type").contains("DECIMAL(")
    unclear = F.col("type").contains("VARIANT") | (decimals & F.col("type").rlike(_LONG_INTEGER))
    # The digits of fractions don't matter, and would multiply the distinct texts.
    short = F.regexp_replace("type", r"(?<=: |<)DECIMAL\(\d+,\d+\)(?=[,>])", "DOUBLE")
    text = F.when(decimals, short).otherwise(F.col("type"))
    # One pass over the payloads leaves the distinct texts, and the payloads to walk.
    found = typed.select(*groups, F.when(~unclear, text).alias("shape"), F.when(unclear, F.col("payload")).alias("_open")).distinct()
    root = F.array(F.struct(F.array().cast("array<string>").alias("p"), _variant(F.col("_open")).alias("v")))
    none = F.array().cast("array<struct<p:array<string>,v:variant>>")
    frontier = found.select(*groups, "shape", F.when(F.col("_open").isNotNull(), root).otherwise(none).alias("_f"))
    walked = _walk(frontier, [*groups, F.col("shape")], max_depth)
    read = F.udf(shape_kinds, _NODES, useArrow=True)
    nodes = F.concat(read(F.coalesce("shape", F.lit(""))), F.col("nodes"))
    return walked.select(*groups, F.inline(nodes)).distinct()

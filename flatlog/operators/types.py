"""Spark type helpers: DDL rendering, widening of types met under one name, and conforming values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def quote(name: str) -> str:
    """Back-quote an identifier for SQL text and column references."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by exact top-level name (dots and spaces are part of the name)."""
    return F.col(quote(name))


def type_ddl(dt: T.DataType) -> str:
    """DDL text of a type, quoting struct field names."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{quote(f.name)}:{type_ddl(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{type_ddl(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{type_ddl(dt.keyType)},{type_ddl(dt.valueType)}>"
    return dt.simpleString()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, _NUMERIC)


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both ``a`` and ``b``.

    Integers with fractions give double, with longer integers decimal(38,0); structs merge
    their fields; arrays widen their elements; any other mixture gives string (values rendered
    as text or JSON).
    """
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if is_numeric(a) and is_numeric(b):
        if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
            return T.LongType()
        if all(isinstance(t, _INTEGRAL) or getattr(t, "scale", None) == 0 for t in (a, b)):
            return T.DecimalType(38, 0)
        return T.DoubleType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        merged: dict[str, T.DataType] = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            merged[f.name] = widen(merged[f.name], f.dataType) if f.name in merged else f.dataType
        return T.StructType([T.StructField(n, t) for n, t in merged.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widen(a.elementType, b.elementType))
    return T.StringType()


def conform(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Convert a value of type ``src`` to the wider type ``dst`` (see ``widen``)."""
    if src == dst:
        return c
    if isinstance(dst, T.StringType):
        if isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(c)
        return c.cast("string")
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        present = {f.name: f.dataType for f in src.fields}
        fields = [
            (conform(c[f.name], present[f.name], f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in dst.fields
        ]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return F.transform(c, lambda e: conform(e, src.elementType, dst.elementType))
    return c.cast(dst)

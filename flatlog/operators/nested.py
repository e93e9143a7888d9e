"""Nested payloads to flat rows and columns.

Three steps, each a DataFrame -> DataFrame function over a *schema known at plan time*:

``qualify_schema``
    Renames every nested key to ``<parent key>_<key>`` (the parent's own key, not the full
    path); array elements take the array's key as prefix; root keys are unchanged and a
    ``.`` inside a key becomes ``_``.  Values are renamed by a positional cast.

``explode_branches``
    Starting at the root object, an object's non-array members become fields of every row
    below it (objects are carried whole).  An object with no array member yields one row;
    otherwise it yields the rows of each element of each array member, concatenated, and no
    row of its own.  So sibling arrays *add* rows, an absent array keeps the record, and a
    record whose arrays are all empty yields nothing.  Columns of other branches are NULL;
    equal names from different branches share one column of a widened type; where a child's
    name equals an ancestor's, the child's value wins unless it is NULL.  Built as one
    higher-order expression followed by a single ``inline`` generator: no shuffle.

``normalize_nested``
    Repeats until the table is flat: if any top-level column is an array, outer-explode all
    of them (siblings form a cross product; an empty or NULL array gives one NULL row);
    otherwise flatten every struct into columns named by the path joined with ``_``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.operators.computed import with_computed
from flatlog.operators.inference import META_KEY, META_NO_ELEMENTS, NO_ARRAY, SCALARS, shape_of
from flatlog.operators.types import col, conform, type_ddl, widen


META_PLAIN = "flatlog.plain_names"  # a conflicting field whose shapes keep plain names


class FlatNameError(ValueError):
    """Two payload keys map to the same column name."""


def clean_key(key: str) -> str:
    """A key as it appears in a column name: ``.`` becomes ``_``."""
    return key.replace(".", "_")


def _check_unique(names: list[str], where: str) -> None:
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise FlatNameError(f"column names {seen[k]!r} and {n!r} collide {where}")
        seen[k] = n


def _rename_type(dt: T.DataType, key: str) -> T.DataType:
    if isinstance(dt, T.StructType):
        fields = [
            T.StructField(clean_key(key) + "_" + clean_key(f.name), _rename_type(f.dataType, f.name),
                          f.nullable, _rename_meta(f))
            for f in dt.fields
        ]
        _check_unique([f.name for f in fields], f"inside {key!r}")
        return T.StructType(fields)
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_rename_type(dt.elementType, key), dt.containsNull)
    return dt


def _rename_meta(f: T.StructField) -> dict:
    meta = dict(f.metadata or {})
    if shape_of(f) is not None:
        meta.setdefault(META_KEY, f.name)
    return meta


def qualify_schema(schema: T.StructType) -> T.StructType:
    """The payload schema with nested keys qualified by their parent's key (see module doc)."""
    fields = [
        T.StructField(clean_key(f.name), _rename_type(f.dataType, f.name), f.nullable, _rename_meta(f))
        for f in schema.fields
    ]
    _check_unique([f.name for f in fields], "at the root")
    return T.StructType(fields)


def qualified_columns(parsed: Column, schema: T.StructType) -> list[Column]:
    """Top-level columns of a parsed payload struct, renamed by ``qualify_schema``."""
    renamed = qualify_schema(schema)
    return [
        (parsed[f.name].cast(r.dataType) if f.dataType != r.dataType else parsed[f.name])
        .alias(r.name, metadata=dict(r.metadata or {}))
        for f, r in zip(schema.fields, renamed.fields)
    ]


def _plain_meta(f: T.StructField) -> dict:
    meta = dict(f.metadata or {})
    if shape_of(f) is not None:
        meta.update({META_KEY: f.name, META_PLAIN: True})
    return meta


def _plain_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        fields = [T.StructField(clean_key(f.name), _plain_type(f.dataType), f.nullable, _plain_meta(f))
                  for f in dt.fields]
        _check_unique([f.name for f in fields], "among plain names")
        return T.StructType(fields)
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_plain_type(dt.elementType), dt.containsNull)
    return dt


def plain_schema(schema: T.StructType) -> T.StructType:
    """The payload schema with plain (unprefixed) nested names."""
    return T.StructType([
        T.StructField(clean_key(f.name), _plain_type(f.dataType), f.nullable, _plain_meta(f)) for f in schema.fields
    ])


def plain_columns(parsed: Column, schema: T.StructType) -> list[Column]:
    """Top-level columns of a parsed payload struct with plain (unprefixed) nested names."""
    out = []
    for f in schema.fields:
        target = _plain_type(f.dataType)
        c = parsed[f.name].cast(target) if target != f.dataType else parsed[f.name]
        meta = dict(f.metadata or {})
        if shape_of(f) is not None:
            meta.update({META_KEY: f.name, META_PLAIN: True})
        out.append(c.alias(clean_key(f.name), metadata=meta))
    return out


# -- branch explode ------------------------------------------------------------------------

def _innermost(dt: T.ArrayType) -> T.DataType:
    elem = dt.elementType
    while isinstance(elem, T.ArrayType):
        elem = elem.elementType
    return elem


def _flatten_nested(c: Column, dt: T.ArrayType) -> Column:
    elem = dt.elementType
    while isinstance(elem, T.ArrayType):
        c = F.flatten(c)
        elem = elem.elementType
    return c


def _shapes(f: T.StructField) -> dict[str, tuple[T.DataType, T.DataType]] | None:
    """Each shape of a field that has several: its type as sent, and with renamed keys."""
    shapes = shape_of(f)
    if shapes is None:
        return None
    meta = f.metadata or {}
    key = meta.get(META_KEY, f.name)
    return {
        s.name: (s.dataType, _plain_type(s.dataType) if meta.get(META_PLAIN) else _rename_type(s.dataType, key))
        for s in shapes.fields
    }


def _shape_values(c: Column, shape: str, sent: T.DataType, renamed: T.DataType) -> Column:
    """The variant ``c`` as one of its shapes; NULL (or, for ``SCALARS``, no elements) if it has another."""
    listed = F.try_variant_get(c, "$", "array<variant>")
    if shape == NO_ARRAY:
        return F.when(listed.isNull(), F.try_variant_get(c, "$", type_ddl(sent)).cast(renamed))
    if shape == SCALARS:
        scalars = F.filter(
            listed, lambda e: ~F.is_variant_null(e) & F.try_variant_get(e, "$", "map<string,variant>").isNull()
        )
        return F.transform(scalars, lambda e: F.try_variant_get(e, "$", type_ddl(sent.elementType)))
    return F.try_variant_get(c, "$", type_ddl(sent)).cast(renamed)


def _collect_row_type(fields: list[T.StructField], row: dict[str, T.DataType]) -> None:
    def add(name: str, dt: T.DataType) -> None:
        row[name] = widen(row[name], dt) if name in row else dt

    for f in fields:
        shapes = _shapes(f)
        if shapes is not None:
            for shape, (_, dt) in shapes.items():
                if shape == NO_ARRAY:
                    add(f.name, dt)
                else:
                    _collect_array(f.name, dt, {}, row, add)
        elif isinstance(f.dataType, T.ArrayType):
            _collect_array(f.name, f.dataType, f.metadata or {}, row, add)
        else:
            add(f.name, f.dataType)


def _collect_array(name, dt, meta, row, add) -> None:
    if meta.get(META_NO_ELEMENTS):
        return
    elem = _innermost(dt)
    if isinstance(elem, T.StructType):
        _collect_row_type(list(elem.fields), row)
    else:
        add(name, elem)


def branch_row_type(fields: list[T.StructField]) -> T.StructType:
    """The struct type of the rows ``explode_branches`` yields for these root fields."""
    row: dict[str, T.DataType] = {}
    _collect_row_type(fields, row)
    _check_unique(list(row), "among row columns")
    return T.StructType([T.StructField(n, t) for n, t in row.items()])


def _own_and_arrays(fields: list[T.StructField], get: Callable[[str], Column]) -> tuple[list, list]:
    """An object's members: name, value and type of those that are no arrays; name, array and element type
    (None if it never has elements) of the others."""
    own: list[tuple[str, Column, T.DataType]] = []
    arrays: list[tuple[str, Column, T.DataType | None]] = []
    for f in fields:
        c = get(f.name)
        shapes = _shapes(f)
        if shapes is not None:
            if len(shapes) == 1:  # besides the value, only arrays without elements
                arrays.append((f.name, F.try_variant_get(c, "$", "array<variant>"), None))
            for shape, (sent, dt) in shapes.items():
                values = _shape_values(c, shape, sent, dt)
                if shape == NO_ARRAY:
                    own.append((f.name, values, dt))
                else:
                    arrays.append((f.name, _flatten_nested(values, dt), _innermost(dt)))
        elif isinstance(f.dataType, T.ArrayType):
            elem = None if (f.metadata or {}).get(META_NO_ELEMENTS) else _innermost(f.dataType)
            arrays.append((f.name, _flatten_nested(c, f.dataType), elem))
        else:
            own.append((f.name, c, f.dataType))
    return own, arrays


def _rows_expr(own: list, arrays: list, carried: dict[str, Column], row_type: T.StructType) -> Column:
    row_types = {f.name: f.dataType for f in row_type.fields}
    empty = F.array().cast(T.ArrayType(row_type))

    def make_row(values: dict[str, Column]) -> Column:
        return F.struct(*[
            (values[n] if n in values else F.lit(None).cast(t)).alias(n) for n, t in row_types.items()
        ])

    here = dict(carried)
    for name, c, dt in own:
        value = conform(c, dt, row_types[name])
        here[name] = F.coalesce(value, carried[name]) if name in carried else value
    if not arrays:
        return F.array(make_row(here))

    branches = []
    for name, arr, elem in arrays:
        if elem is None:
            branch = empty
        elif isinstance(elem, T.StructType):
            branch = F.flatten(F.transform(
                F.filter(arr, lambda e: e.isNotNull()), _element_rows(list(elem.fields), here, row_type)
            ))
        else:
            branch = F.transform(arr, _scalar_row(name, elem, here, row_types, make_row))
        branches.append(F.coalesce(branch, empty))
    present = F.lit(False)
    for _, arr, _ in arrays:
        present = present | arr.isNotNull()
    return F.when(present, F.concat(*branches)).otherwise(F.array(make_row(here)))


def _element_rows(fields: list[T.StructField], here: dict[str, Column], row_type: T.StructType):
    def rows(e: Column) -> Column:
        return _rows_expr(*_own_and_arrays(fields, lambda k: e[k]), here, row_type)
    return rows


def _scalar_row(name: str, elem: T.DataType, here: dict[str, Column], row_types: dict, make_row):
    target = row_types[name]

    def row(e: Column) -> Column:
        value = conform(e, elem, target)
        if name in here:
            value = F.coalesce(value, here[name])
        return make_row({**here, name: value})
    return row


def explode_branches(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Expand each record into its leaf rows (see module doc); ``keep`` columns pass through.

    The record's top-level columns (other than ``keep``) form the root object.  Its members are read once per
    record, and those that no branch has a column for pass beside the rows instead of into each of them.
    """
    keep = keep or []
    fields = [f for f in df.schema.fields if f.name not in keep]
    row_type = branch_row_type(fields)
    own, arrays = _own_and_arrays(fields, lambda k: col(k))
    members = [c.alias(f"_member_{i}") for i, (_, c, _) in enumerate(own + arrays)]
    record = df.select(*[col(k) for k in keep], *members)
    own, arrays = ([(name, F.col(f"_member_{i}"), t) for i, (name, _, t) in enumerate(group, start)]
                   for group, start in ((own, 0), (arrays, len(own))))

    below: dict[str, T.DataType] = {}
    for name, _, elem in arrays:
        if elem is not None:
            _collect_array(name, T.ArrayType(elem), {}, below, below.__setitem__)
    types = {f.name: f.dataType for f in row_type.fields}
    beside = {name: conform(c, t, types[name]) for name, c, t in own if name not in below} if below else {}
    rows = _rows_expr([m for m in own if m[0] not in beside], arrays, {},
                      T.StructType([f for f in row_type.fields if f.name not in beside]))
    # Names of their own until the end, since a branch may have a column named like one of ``keep``.
    names = {name: f"_row_{i}" for i, name in enumerate(types)}
    expanded = F.inline(rows).alias(*[names[name] for name in types if name not in beside])
    out = record.select(*[col(k) for k in keep], *[c.alias(names[name]) for name, c in beside.items()], expanded)
    return out.select(*[col(k) for k in keep], *[F.col(names[name]).alias(name) for name in types])


def _count_expr(fields: list[T.StructField], get: Callable[[str], Column]) -> Column:
    """The size of ``_rows_expr``, without its rows."""
    counts, present = [], F.lit(False)

    def count(arr: Column, dt: T.DataType | None) -> None:
        nonlocal present
        present = present | arr.isNotNull()
        if isinstance(dt, T.StructType):
            inner = list(dt.fields)
            if any(isinstance(f.dataType, T.ArrayType) or _shapes(f) is not None for f in inner):
                # A null element has no rows.
                each = F.transform(arr, lambda e: F.when(e.isNotNull(), _count_expr(inner, lambda k: e[k])).otherwise(0))
                counts.append(F.aggregate(each, F.lit(0), lambda n, one: n + one))
            else:
                counts.append(F.size(F.array_compact(arr)))
        elif dt is not None:
            counts.append(F.size(arr))

    for f in fields:
        c, shapes = get(f.name), _shapes(f)
        if shapes is not None:
            if len(shapes) == 1:
                count(F.try_variant_get(c, "$", "array<variant>"), None)
            for shape, (sent, dt) in shapes.items():
                if shape != NO_ARRAY:
                    count(_flatten_nested(_shape_values(c, shape, sent, dt), dt), _innermost(dt))
        elif isinstance(f.dataType, T.ArrayType):
            count(_flatten_nested(c, f.dataType), None if (f.metadata or {}).get(META_NO_ELEMENTS) else _innermost(f.dataType))
    total = F.lit(0)
    for n in counts:
        total = total + F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))
    return F.when(present, total).otherwise(1)


def branch_row_counts(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``rows``: how many rows ``explode_branches`` yields per record, and
    ``has_arrays``: whether the record has any branch array at all.

    Rows are counted without being built, and once per record even if a filter reads the count.
    """
    fields = [f for f in df.schema.fields if f.name not in keep]
    present = F.lit(False)
    for f in fields:
        if _shapes(f) is not None:
            present = present | F.try_variant_get(col(f.name), "$", "array<variant>").isNotNull()
        elif isinstance(f.dataType, T.ArrayType):
            present = present | col(f.name).isNotNull()
    counted = with_computed(df, {"rows": _count_expr(fields, lambda k: col(k)), "has_arrays": present})
    return counted.select(*[col(k) for k in keep], "rows", "has_arrays")


# -- normalisation to a flat table ---------------------------------------------------------

def _struct_leaves(c: Column, dt: T.StructType, prefix: str) -> list[Column]:
    out = []
    for f in dt.fields:
        name = prefix + "_" + f.name
        child = c[f.name]
        if isinstance(f.dataType, T.StructType):
            out.extend(_struct_leaves(child, f.dataType, name))
        else:
            out.append(child.alias(name))
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Every struct column becomes its leaves, named by the path joined with ``_``."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols.extend(_struct_leaves(col(f.name), f.dataType, f.name))
        else:
            cols.append(col(f.name))
    out = df.select(*cols)
    _check_unique(out.columns, "after flattening")
    return out


def explode_arrays_outer(df: DataFrame) -> DataFrame:
    """Outer-explode every top-level array column in place (siblings form a cross product)."""
    return df.select(*[
        F.explode_outer(col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else col(f.name)
        for f in df.schema.fields
    ])


def normalize_nested(df: DataFrame) -> DataFrame:
    """Explode arrays, else flatten structs, until no struct or array column remains."""
    while True:
        types = [f.dataType for f in df.schema.fields]
        if any(isinstance(t, T.ArrayType) for t in types):
            df = explode_arrays_outer(df)
        elif any(isinstance(t, T.StructType) for t in types):
            df = flatten_structs(df)
        else:
            return df


# -- the same rules on types alone --------------------------------------------------------

def _struct_leaf_fields(dt: T.StructType, prefix: str) -> list[T.StructField]:
    out = []
    for f in dt.fields:
        name = prefix + "_" + f.name
        if isinstance(f.dataType, T.StructType):
            out.extend(_struct_leaf_fields(f.dataType, name))
        else:
            out.append(T.StructField(name, f.dataType))
    return out


def normalized_type(row_type: T.StructType) -> T.StructType:
    """The columns ``normalize_nested`` gives rows of ``row_type``, computed without a plan."""
    fields = list(row_type.fields)
    while True:
        if any(isinstance(f.dataType, T.ArrayType) for f in fields):
            fields = [T.StructField(f.name, f.dataType.elementType) if isinstance(f.dataType, T.ArrayType) else f
                      for f in fields]
        elif any(isinstance(f.dataType, T.StructType) for f in fields):
            flat: list[T.StructField] = []
            for f in fields:
                if isinstance(f.dataType, T.StructType):
                    flat.extend(_struct_leaf_fields(f.dataType, f.name))
                else:
                    flat.append(f)
            _check_unique([f.name for f in flat], "after flattening")
            fields = flat
        else:
            return T.StructType(fields)

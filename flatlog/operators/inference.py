"""Payload schema inference from a path profile.

The profile (see ``profile``) is small: one row per distinct path.  It is collected to the
driver and turned into a Spark struct type with these rules:

* a path that only ever holds objects is a struct of its keys (sorted by name);
* a path that only ever holds arrays is an array of its elements' type;
* scalars: bigint when all are integers within 64 bits, decimal(38,0) when some are longer,
  double when numbers include a fraction, boolean when all are booleans, otherwise string
  (also when only nulls occur);
* a member of a *branch object* (the root, or an element of an array reached from the root
  through arrays only) that is an array in some payloads and an object or a scalar in others,
  or an array of both objects and scalars, keeps all its shapes: it is parsed as a variant and
  the job treats each payload's value by its shape;
* any other path that mixes objects, arrays and scalars is a string holding the JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatlog.operators.profile import DEFAULT_MAX_DEPTH, TRUNCATED, kind_profile
from pyspark.sql import types as T

# Field metadata keys used to carry shape information on a StructField.
META_NO_ELEMENTS = "flatlog.no_elements"  # an array that never held an element
META_SHAPES = "flatlog.shapes"  # JSON of a struct type with one field per shape below
META_KEY = "flatlog.key"  # the payload key a conflicting field came from

# Shapes of a field whose values differ from payload to payload.
NO_ARRAY = "no_array"  # the value where it isn't an array
ELEMENTS = "elements"  # the array; of its objects only, if it also holds scalars
SCALARS = "scalars"  # the array of the scalars beside those objects


@dataclass
class PathStats:
    objects: int = 0
    arrays: int = 0
    nulls: int = 0
    strings: int = 0
    integers: int = 0
    long_integers: int = 0
    fractions: int = 0
    booleans: int = 0

    @property
    def scalars(self) -> int:
        return self.strings + self.integers + self.long_integers + self.fractions + self.booleans

    def add(self, other: "PathStats") -> None:
        for k in self.__dataclass_fields__:
            setattr(self, k, getattr(self, k) + getattr(other, k))


def scalar_type(s: PathStats) -> T.DataType:
    """Type of a path holding only scalars (and nulls)."""
    kinds = [k for k in ("strings", "integers", "long_integers", "fractions", "booleans") if getattr(s, k)]
    if kinds == ["integers"]:
        return T.LongType()
    if kinds and set(kinds) <= {"integers", "long_integers"}:
        return T.DecimalType(38, 0)
    if kinds and set(kinds) <= {"integers", "long_integers", "fractions"}:
        return T.DoubleType()
    if kinds == ["booleans"]:
        return T.BooleanType()
    return T.StringType()


class PathTree:
    """Profile rows arranged as a tree of paths (tuples of keys; ``None`` is an array step)."""

    def __init__(self, rows: Iterable[tuple[tuple, PathStats]]):
        self.stats: dict[tuple, PathStats] = {}
        self.children: dict[tuple, set] = {}
        for path, st in rows:
            path = tuple(path)
            self.stats.setdefault(path, PathStats()).add(st)
            for i in range(len(path)):
                self.children.setdefault(path[:i], set()).add(path[i])

    def keys(self, path: tuple) -> list[str]:
        return sorted(k for k in self.children.get(path, ()) if k is not None)

    def has_elements(self, path: tuple) -> bool:
        return None in self.children.get(path, ())

    # -- schema for parsing ------------------------------------------------------------
    def struct_type(self, path: tuple, branch: bool) -> T.StructType:
        fields = []
        for key in self.keys(path):
            dt, meta = self.field_type(path + (key,), branch)
            fields.append(T.StructField(key, dt, True, meta))
        return T.StructType(fields)

    def array_type(self, path: tuple, branch: bool) -> tuple[T.ArrayType, dict]:
        elem = path + (None,)
        if not self.has_elements(path):
            return T.ArrayType(T.StringType()), {META_NO_ELEMENTS: True}
        dt, _ = self.field_type(elem, branch)
        return T.ArrayType(dt), {}

    def shapes(self, path: tuple) -> T.StructType:
        """The shapes of a branch object's member that is an array in some payloads at least."""
        s, elem = self.stats[path], path + (None,)
        shapes = T.StructType()
        if s.objects and s.scalars:
            shapes.add(NO_ARRAY, T.StringType())
        elif s.objects:
            shapes.add(NO_ARRAY, self.struct_type(path, branch=False))
        elif s.scalars:
            shapes.add(NO_ARRAY, scalar_type(s))
        if self.has_elements(path):
            e = self.stats.get(elem, PathStats())
            if e.objects and e.scalars and not e.arrays:
                shapes.add(ELEMENTS, T.ArrayType(self.struct_type(elem, branch=True)))
                shapes.add(SCALARS, T.ArrayType(scalar_type(e)))
            else:
                shapes.add(ELEMENTS, self.array_type(path, branch=True)[0])
        return shapes

    def field_type(self, path: tuple, branch: bool) -> tuple[T.DataType, dict]:
        s = self.stats.get(path, PathStats())
        is_element = path[-1] is None
        if branch and s.arrays and not is_element:
            shapes = self.shapes(path)
            if shapes.names not in ([], [ELEMENTS]):
                return T.VariantType(), {META_SHAPES: shapes.json(), META_KEY: path[-1]}
        if s.objects and not s.arrays and not s.scalars:
            return self.struct_type(path, branch=branch and is_element), {}
        if s.arrays and not s.objects and not s.scalars:
            return self.array_type(path, branch)
        if s.objects or s.arrays:
            return T.StringType(), {}
        return scalar_type(s), {}

    def payload_schema(self) -> T.StructType:
        """Struct type of the payload root (a branch object)."""
        return self.struct_type((), branch=True)

    # -- leaf report -------------------------------------------------------------------
    def leaves(self, path: tuple = ()) -> list[tuple[tuple, T.DataType]]:
        """Leaf paths and their types.

        A path whose values mix objects, arrays and scalars is one string leaf with nothing
        beneath it; an array that never held an element is the leaf ``path[]`` of type string.
        """
        if path:
            s = self.stats.get(path, PathStats())
            kinds = sum(1 for n in (s.objects, s.arrays, s.scalars) if n)
            if kinds != 1:
                return [(path, T.StringType())]
            if s.scalars:
                return [(path, scalar_type(s))]
            if s.arrays:
                if not self.has_elements(path):
                    return [(path + (None,), T.StringType())]
                return self.leaves(path + (None,))
        out: list[tuple[tuple, T.DataType]] = []
        for key in self.keys(path):
            out.extend(self.leaves(path + (key,)))
        return out


def shape_of(field: T.StructField) -> T.StructType | None:
    """The shapes of a field that has several, each as a field named for it, else None."""
    shapes = (field.metadata or {}).get(META_SHAPES)
    return None if shapes is None else T.StructType.fromJson(json.loads(shapes))


def either_shape_field(name: str, object_type: T.StructType, array_type: T.ArrayType) -> T.StructField:
    """A payload field declared to hold an object in some payloads and an array in others."""
    shapes = T.StructType().add(NO_ARRAY, object_type).add(ELEMENTS, array_type)
    return T.StructField(name, T.VariantType(), True, {META_SHAPES: shapes.json(), META_KEY: name})


def grouped_trees(df: DataFrame, payload_col: str, group_cols: list[str],
                  max_depth: int = DEFAULT_MAX_DEPTH) -> dict[tuple, PathTree]:
    """A PathTree of the payloads of each group (keys are tuples of the group values).

    The kind profile walks ``max_depth`` levels; if some payload is deeper, the walk is
    repeated twice as deep.  Only the profile, a few rows per group and path, is collected.
    """
    depth = max_depth
    while True:
        rows = kind_profile(df, payload_col, group_cols, depth).collect()
        if not any(r.kind == TRUNCATED for r in rows):
            break
        depth *= 2
    grouped: dict[tuple, list] = {}
    for r in rows:
        group = grouped.setdefault(tuple(r[c] for c in group_cols), [])
        group.append((tuple(r.path), PathStats(**{r.kind + "s": 1})))
    return {k: PathTree(v) for k, v in grouped.items()}

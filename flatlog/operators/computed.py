"""Columns computed once per row, safe from being recomputed by filters above them.

Spark pushes a filter below the projection that defines the columns it reads and copies
their expressions into the filter.  For expensive expressions (splitting a raw line,
parsing JSON, reading an event time) that doubles the work per row.  Columns produced by a
one-row generator are not copied that way: a filter that reads them stays above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))

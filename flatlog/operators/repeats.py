"""Finding repeated raw lines without grouping every line's text.

The texts are first grouped by a 64-bit hash, which moves eight bytes per line (combined
map-side); only lines whose hash occurs more than once can repeat.  Spark plans the join with
those hashes by their size.  Hash collisions only add candidates: the final grouping is always
on the exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH = "_text_hash"


def _hashed(df: DataFrame, *value_cols: str) -> tuple[DataFrame, DataFrame]:
    # A NULL text hashes like any other, so no row is lost in the joins.
    keyed = df.withColumn(_HASH, F.xxhash64(*value_cols))
    repeated = keyed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(_HASH)
    return keyed, repeated


def possibly_repeated(df: DataFrame, value_col: str) -> DataFrame:
    """The rows whose text may occur more than once (a superset of the repeated rows)."""
    keyed, repeated = _hashed(df, value_col)
    return keyed.join(repeated, _HASH, "left_semi").drop(_HASH)


def drop_duplicate_texts(df: DataFrame, *value_cols: str) -> DataFrame:
    """One row per distinct text (or set of them): unique ones pass through, repeated ones are de-duplicated."""
    keyed, repeated = _hashed(df, *value_cols)
    unique = keyed.join(repeated, _HASH, "left_anti").drop(_HASH)
    candidates = keyed.join(repeated, _HASH, "left_semi").drop(_HASH)
    return unique.unionByName(candidates.dropDuplicates([*value_cols]))

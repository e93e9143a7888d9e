"""Map whole Arrow batches through Python while every input column stays beside the new ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def add_columns(
    table: DataFrame, new_columns: str, column: str | list[str], compute: Callable[..., list[list]]
) -> DataFrame:
    """``table`` with ``new_columns`` (DDL), which ``compute`` derives from one or several columns per batch.

    ``compute`` gets each ``column`` as an Arrow array and returns one list per new column.  A column
    of ``table`` that has the name of a new one (in any case) is replaced.
    """
    added = _parse_datatype_string(new_columns)
    names = {field.name.lower() for field in added}
    kept = [field for field in table.schema if field.name.lower() not in names]
    arrow_types = [field.type for field in to_arrow_schema(added)]
    kept_names = [field.name for field in kept]
    read = [column] if isinstance(column, str) else column
    all_names = kept_names + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(x, t) for x, t in zip(compute(*map(batch.column, read)), arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept_names] + made, names=all_names)

    return table.mapInArrow(run, StructType(kept + list(added)))

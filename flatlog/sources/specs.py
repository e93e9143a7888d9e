"""Per-table job arguments: table name, SELECT list, write mode and optional payload schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """Arguments of one output table's job."""

    table_name: str
    fields: str
    write_mode: str = "overwrite"
    payload_schema: str | None = None

    @property
    def log_type(self) -> str:
        """Upper-cased table name: the TYPE prefix of its log files."""
        return self.table_name.upper()

    @property
    def folder(self) -> str:
        """Lower-cased table name: the output folder below the output root."""
        return self.table_name.lower()


def specs_from_frame(specs: DataFrame) -> list[TableSpec]:
    """Read job arguments from a DataFrame with table_name, fields, write_mode, payload_schema."""
    rows = specs.select("table_name", "fields", "write_mode", "payload_schema").collect()
    return [TableSpec(r.table_name, r.fields, r.write_mode or "overwrite", r.payload_schema) for r in rows]


def load_table_specs(spark: SparkSession, path: str) -> list[TableSpec]:
    """Job arguments stored as a Parquet table."""
    return specs_from_frame(spark.read.parquet(path))


def spec_by_name(specs: list[TableSpec], table_name: str) -> TableSpec:
    for spec in specs:
        if spec.table_name == table_name:
            return spec
    raise KeyError(f"no table spec named {table_name!r}")

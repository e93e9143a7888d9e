"""Sinks: daily ORC partitions (overwrite, append, compaction) and reject folders."""

from flatlog.sinks.partitions import (
    compact_partition,
    partition_path,
    read_partition,
    read_table_root,
    rejects_path,
    write_partition_append,
    write_partition_overwrite,
    write_rejects,
)

__all__ = [
    "compact_partition",
    "partition_path",
    "read_partition",
    "read_table_root",
    "rejects_path",
    "write_partition_append",
    "write_partition_overwrite",
    "write_rejects",
]

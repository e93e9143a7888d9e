"""Log lines read from landed text files.

``scan_daily_logs`` reads one table's day by the folder and file-name rule; ``scan_log_path``
reads exactly the files a caller names.  Both return one row per line with the line in
``value`` and the file's path in ``file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(*parts: str) -> str:
    """Join path parts with exactly one ``/`` between them."""
    out = parts[0]
    for part in parts[1:]:
        out = out.rstrip("/") + "/" + part.lstrip("/")
    return out


def daily_scan_glob(input_dir: str, date: str, table_name: str) -> str:
    """``<input_dir>/<date>/<TABLE><date>*.log``; a glob ``*`` does not cross a slash."""
    return join_path(input_dir, date, f"{table_name.upper()}{date}*.log")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file_name")
    )


def scan_daily_logs(spark: SparkSession, input_dir: str, date: str, table_name: str) -> DataFrame:
    """Lines of ``table_name``'s files for ``date``.  A pattern that matches nothing is an error."""
    return _read_lines(spark, [daily_scan_glob(input_dir, date, table_name)])


def split_path_list(paths: str | Sequence[str]) -> list[str]:
    """A comma-separated path list (or a sequence) as a list of non-empty paths."""
    if isinstance(paths, str):
        items = paths.split(",")
    else:
        items = list(paths)
    return [p.strip() for p in items if p and p.strip()]


def scan_log_path(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of exactly the given files, directories or globs, whatever their names."""
    items = split_path_list(paths)
    if not items:
        raise ValueError("no input paths given")
    return _read_lines(spark, items)

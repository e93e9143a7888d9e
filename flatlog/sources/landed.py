"""The daily scan rule applied to a table of landed lines.

Landed lines carry the path of their file relative to the landing root, for example
``logs/20260305/ORDERS20260305_00001.log``.  A table's daily scan for day ``D`` reads the
files ``<root>/D/<TABLE>D*.log`` where ``TABLE`` is the upper-cased table name and ``*``
matches any text without a slash.  The rule is case-sensitive: lower-case names, other
suffixes (``.tmp``) and names dated ``D`` stored in another day's folder are not read.

These functions express the rule as string predicates on the ``file_name`` column, so a
day's scan becomes a prefix filter that Spark pushes into the Parquet reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.operators.computed import with_computed


def _base_name(file_name: Column, root: str) -> Column:
    return F.regexp_extract(file_name, "^" + re.escape(root) + r"/[0-9]{8}/([^/]*)\z", 1)


def _folder_day(file_name: Column, root: str) -> Column:
    return F.regexp_extract(file_name, "^" + re.escape(root) + r"/([0-9]{8})/[^/]*\z", 1)


def daily_scan_condition(file_name: Column, root: str, table_name: str, day: str) -> Column:
    """Boolean column: the file belongs to ``table_name``'s scan of ``day``."""
    prefix = f"{root}/{day}/{table_name.upper()}{day}"
    rest = F.substring(file_name, len(prefix) + 1, 1 << 30)
    return (
        file_name.startswith(prefix)
        & file_name.endswith(".log")
        & ~rest.contains("/")
    )


def select_daily_scan(lines: DataFrame, root: str, table_name: str, day: str,
                      file_col: str = "file_name") -> DataFrame:
    """The landed lines that ``table_name``'s scan of ``day`` reads."""
    return lines.where(daily_scan_condition(F.col(file_col), root, table_name, day))


def _with_scan_keys(lines: DataFrame, root: str, file_col: str) -> DataFrame:
    """Add ``_day`` (the folder day, '' if none) and ``_base`` (the file's base name).

    Both come out of a one-row generator, so the per-table checks and any filter above read
    them as columns rather than re-running the extraction for every configured table.
    """
    file_name = F.col(file_col)
    return with_computed(lines, {"_day": _folder_day(file_name, root), "_base": _base_name(file_name, root)})


def _matching_tables(names: list[str], first_day: str | None = None, last_day: str | None = None) -> Column:
    day, base = F.col("_day"), F.col("_base")
    tables = F.array(*[F.lit(n) for n in names])
    in_span = day != F.lit("")
    if first_day is not None:
        in_span = in_span & (day >= F.lit(first_day))
    if last_day is not None:
        in_span = in_span & (day <= F.lit(last_day))
    return F.filter(
        tables, lambda t: in_span & base.startswith(F.concat(F.upper(t), day)) & base.endswith(".log")
    )


def scan_selects_any(lines: DataFrame, root: str, table_names: Iterable[str],
                     file_col: str = "file_name") -> DataFrame:
    """The lines some table's daily scan (any day) reads, each once."""
    names = list(table_names)
    keyed = _with_scan_keys(lines.where(F.col(file_col).endswith(".log")), root, file_col)
    return keyed.where(F.size(_matching_tables(names)) > 0).drop("_day", "_base")


def assign_daily_scans(lines: DataFrame, root: str, table_names: Iterable[str],
                       first_day: str | None = None, last_day: str | None = None,
                       file_col: str = "file_name") -> DataFrame:
    """Lines selected by some configured table's scan on some day, with ``table_name`` and ``dt``.

    A line is emitted once per (table, day) scan that selects it.  ``first_day`` and
    ``last_day`` (``yyyymmdd``, inclusive) bound the days; by default every folder day counts.
    The cheap prefix and suffix checks run first and reach the Parquet reader.
    """
    names = list(table_names)
    if not names:
        raise ValueError("no table names given")
    file_name = F.col(file_col)
    some_type = F.lit(False)
    for name in names:
        some_type = some_type | file_name.contains("/" + name.upper())
    candidates = lines.where(file_name.startswith(root + "/") & file_name.endswith(".log") & some_type)
    keyed = _with_scan_keys(candidates, root, file_col)
    return keyed.select(
        *[F.col(c) for c in lines.columns],
        F.col("_day").alias("dt"),
        F.explode(_matching_tables(names, first_day, last_day)).alias("table_name"),
    )

"""Items that share many members, such as articles with the same readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlog.session import stored

#: Members with the most items, such as probes and crawlers.  Their items aren't paired with each other:
#: each item notes in one bit per busy member whether it has them.
BUSY_MEMBERS = 8


def _common_bits(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseAND(other))


def _first_of(rows: DataFrame, key: str, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows of each ``key``, numbered from 1 in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def _pairs_of_busy_members(items: DataFrame, first: int, least: int) -> DataFrame:
    """For each item, the others that come first if only busy members count: ``item``, ``other`` and ``busy``.

    Items with equal ``marks`` (at most 2 ** BUSY_MEMBERS kinds) have the same busy members, so the smallest of
    each kind stand for the rest.  One more than ``first`` is taken, as an item may find itself among them.
    """
    items = items.where(F.bit_count("marks") >= least)
    smallest = _first_of(items, "marks", first + 1, "item").select(F.col("item").alias("other"), F.col("marks").alias("other_marks"))
    bits = F.array(*(F.lit(1 << number) for number in range(BUSY_MEMBERS)))

    def by_bit(rows: DataFrame, marks: str) -> DataFrame:
        return rows.withColumn("bit", F.explode(F.filter(bits, lambda bit: F.col(marks).bitwiseAND(bit) != 0)))

    kinds = by_bit(items.select("marks").distinct(), "marks").join(by_bit(smallest, "other_marks"), "bit")
    kinds = kinds.groupBy("marks", "other").agg(F.count("*").alias("busy")).where(F.col("busy") >= least)
    chosen = _first_of(kinds, "marks", first + 1, F.desc("busy"), "other").drop("rank")
    return items.join(F.broadcast(chosen), "marks").where("item <> other").select("item", "other", "busy")


def items_with_common_members(rows: DataFrame, member: str, item: str, first: int = 10, least: int = 2) -> DataFrame:
    """For each ``item``, the ``first`` others that have most members in common with it.

    Returns ``item``, ``other``, ``members`` (distinct ones with both, at least ``least``) and ``rank`` from 1; among
    equals the smaller ``other`` comes first.  Repeated rows change nothing, and rows with a null take no part.

    Counts are exact.  The items of one member are paired within the member, which grows with the square of
    their number; the few members with the most items are counted by bits instead.
    """
    names = F.col(member).alias("member"), F.col(item).alias("item")
    rows = stored(rows.select(*names).dropna().distinct(), "member-items")
    busiest = rows.groupBy("member").count().orderBy(F.desc("count"), "member").limit(BUSY_MEMBERS).collect()
    mark = F.lit(0)
    for number, row in enumerate(busiest):
        mark = F.when(F.col("member") == F.lit(row.member), F.lit(1 << number)).otherwise(mark)
    items = rows.groupBy("item").agg(F.bit_or(mark).alias("marks"))

    others = rows.where(mark == 0).join(items, "item")
    pairs = others.join(others.toDF("other", "member", "other_marks"), "member").where("item < other")
    pairs = pairs.select("item", "other", _common_bits(F.col("marks"), F.col("other_marks")).alias("busy"), F.lit(1).alias("paired"))
    busy = _pairs_of_busy_members(items, first, least)
    busy = busy.select(F.least("item", "other").alias("item"), F.greatest("item", "other").alias("other"), "busy", F.lit(0).alias("paired"))
    found = pairs.unionAll(busy).groupBy("item", "other").agg((F.sum("paired") + F.max("busy")).alias("members"))
    found = found.where(F.col("members") >= least)
    there = F.struct("item", "other", "members")
    back = F.struct(F.col("other").alias("item"), F.col("item").alias("other"), "members")
    return _first_of(found.select(F.inline(F.array(there, back))), "item", first, F.desc("members"), "other")

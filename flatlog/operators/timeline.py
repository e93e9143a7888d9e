"""Events of many subscribers in order of time, where one subscriber may hold a large part of all.

Each subscriber's time is cut into blocks of a few hours, which different tasks put in order.
What a block must know of its neighbours is one row per block, so no task ever gets all of a
subscriber's events.  Callers first combine events of the same moment, which bounds a block by the
clock's resolution, however many events there are.  All times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_HOURS = 6


def time_block(time: Column, hours: int = BLOCK_HOURS) -> Column:
    """The number of the block that a time lies in."""
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.floor((day * 24 + F.hour(time)) / hours)


def hours_long(hours: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(hours))


def with_latest_mark(events: DataFrame, marks: DataFrame, key: str, time: str, value: str, hours: int) -> DataFrame:
    """``events`` with ``value`` of the latest of the key's ``marks`` at most ``hours`` before, both ends included.

    ``events`` and ``marks`` have ``key`` and ``time``, each mark its ``value``.  Of marks at the same
    time the one with the greatest value counts; without a mark in reach the value is null.  Events and
    marks pass by in one order of time, so no event is ever paired with all marks.
    """
    marks = marks.groupBy(key, time).agg(F.max(value).alias(value))
    marks = marks.select(key, time_block(F.col(time)).alias("_block"), F.struct(time, value).alias("_mark"))
    # A block's last mark is also shown to the blocks that it reaches.
    last = marks.groupBy(key, "_block").agg(F.max("_mark").alias("_mark"))
    reached = F.sequence(F.col("_block") + 1, F.col("_block") + -(-hours // BLOCK_HOURS))
    marks = marks.unionByName(last.withColumn("_block", F.explode(reached)))
    rows = marks.withColumn("_at", F.col(f"_mark.{time}")).unionByName(
        events.select(key, time_block(F.col(time)).alias("_block"), F.col(time).alias("_at"), F.struct("*").alias("_event")),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy(key, "_block").orderBy("_at", F.col("_event").isNotNull())
    latest = F.last("_mark", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("_latest", latest).where("_event is not null")
    in_reach = F.col(f"_latest.{time}") + hours_long(hours) >= F.col("_at")
    return found.select("_event.*", F.when(in_reach, F.col(f"_latest.{value}")).alias(value))


def with_neighbours(rows: DataFrame, key: str, time: str) -> DataFrame:
    """``rows``, one per ``key`` and ``time``, with ``previous`` and ``next``: the key's rows before and after."""
    row = F.struct(time, *(name for name in rows.columns if name not in (key, time)))
    rows = rows.withColumns({"_row": row, "_block": time_block(F.col(time))})
    edges = rows.groupBy(key, "_block").agg(F.min_by("_row", time).alias("_first"), F.max_by("_row", time).alias("_last"))
    blocks = Window.partitionBy(key).orderBy("_block")
    edges = edges.select(
        key, "_block", F.lag("_last").over(blocks).alias("_before"), F.lead("_first").over(blocks).alias("_after")
    )
    in_block = Window.partitionBy(key, "_block").orderBy(time)
    found = rows.withColumns({"previous": F.lag("_row").over(in_block), "next": F.lead("_row").over(in_block)})
    found = found.join(edges, [key, "_block"])
    found = found.withColumns({"previous": F.coalesce("previous", "_before"), "next": F.coalesce("next", "_after")})
    return found.drop("_row", "_block", "_before", "_after")


def sessions(moments: DataFrame, key: str, time: str, counts: list[str], gap_minutes: int) -> DataFrame:
    """Each key's sessions: they end where the next moment is more than ``gap_minutes`` away.

    ``moments`` has one row per ``key`` and ``time``, with ``counts`` to add up.  Returns ``key``,
    ``session_no`` (from 1, by time), ``started_at``, ``ended_at`` and the sums.  Blocks are cut into
    sessions first; those that meet at a block's edge are joined.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(start)
        begins = F.coalesce(F.col(start) > F.lag(end).over(in_order) + gap, F.lit(True))
        upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("_begins", begins.cast("bigint")).withColumn("session_no", F.sum("_begins").over(upto))

    def combined(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in counts]
        return rows.groupBy(*keys, "session_no").agg(F.min(start).alias("started_at"), F.max(end).alias("ended_at"), *sums)

    blocks = [key, "_block"]
    pieces = combined(numbered(moments.withColumn("_block", time_block(F.col(time))), blocks, time, time), blocks, time, time)
    pieces = numbered(pieces.drop("session_no"), [key], "started_at", "ended_at")
    return combined(pieces, [key], "started_at", "ended_at")

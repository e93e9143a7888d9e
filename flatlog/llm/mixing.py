"""Mix sources to target weights by weighted fair queueing, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source's shuffled documents are dealt into this many buckets, whose totals are then added up.
BUCKETS = 4096
#: Virtual time until the budget is used up is cut into this many slots.
SLOTS = 4096
MAX_COPIES = 3


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_copies: int = MAX_COPIES,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 7,
) -> DataFrame:
    """``documents`` with the words that a mix of ``budget`` words (default: all) takes of each.

    ``weights`` has one row per source: ``source`` and ``weight``.  Each source's documents are
    shuffled by a hash and queue up ``max_copies`` times over; a copy's virtual finish time is the
    number of the source's words up to its end, divided by the weight.  All copies are taken in
    order of that time until the budget is reached.  So sources share the budget by weight, but
    none gets more than ``max_copies`` times its size.

    Adds ``size`` (words), ``source_size``, ``target`` (the source's share) and ``taken``;
    columns of those names are replaced.  A null source is a source of its own; one without a
    positive weight gets nothing.  Texts without words have size 0.  Equal rows queue one after
    another.  Runs agree, whatever the partitions.
    """
    sized = documents.withColumns(
        {
            "size": word_count(text),
            "mix_source": _source_key(source),
            "mix_order": F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)),
        }
    ).withColumn("mix_bucket", F.pmod("mix_order", F.lit(BUCKETS)))
    narrow = sized.select("size", "mix_source", "mix_order", "mix_bucket").checkpoint()
    weights = weights.select(_source_key("source").alias("mix_source"), F.col("weight").cast("double").alias("weight"))

    totals = narrow.groupBy("mix_source", "mix_bucket").agg(F.sum("size").alias("bucket_size"))
    of_source = Window.partitionBy("mix_source")
    before = of_source.orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns(
        {
            "source_size": F.sum("bucket_size").over(of_source),
            "mix_before": F.coalesce(F.sum("bucket_size").over(before), F.lit(0)),
        }
    ).join(weights, "mix_source", "left")
    level, budget = _water_level(totals, budget, max_copies)
    totals = totals.withColumn(
        "target",
        F.when(F.col("weight") > 0, F.least(F.col("source_size") * float(max_copies), F.col("weight") * level)).otherwise(
            0.0
        ),
    ).drop("bucket_size")

    end = _last_finish(_queued(narrow, totals, max_copies), level, budget)
    copies = F.size(F.filter("mix_finish", lambda finish: finish <= end))
    queued = _queued(sized.drop("source_size", "target", "weight", "taken"), totals, max_copies)
    helpers = [name for name in queued.columns if name.startswith("mix_")]
    return queued.withColumn("taken", F.col("size") * F.greatest(copies, F.lit(0))).drop("weight", *helpers)


def _source_key(source: str) -> Column:
    """The source as a key that is never null, so that joins and windows share one shuffle."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _water_level(totals: DataFrame, budget: int | None, max_copies: int) -> tuple[float, int]:
    """The virtual time at which the sources' shares add up to the budget, and the budget in reach.

    Sources run out in order of size by weight.  If the first ones have, the others share the
    rest by weight; no choice of first ones gives a higher level than the right one.
    """
    sources = totals.where("weight > 0").groupBy("mix_source").agg(
        F.max("source_size").alias("size"), F.max("weight").alias("weight")
    )
    all_words, reach = totals.agg(
        F.coalesce(F.sum("bucket_size"), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("bucket_size"))), F.lit(0)) * max_copies,
    ).first()
    budget = min(all_words if budget is None else budget, reach)
    # One row per source: the only order over all rows here.
    order = Window.orderBy(F.col("size") / F.col("weight"), "mix_source")
    run_out = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_copies
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = sources.select(((budget - run_out) / sharing).alias("level")).agg(F.max("level")).first()[0]
    return level or 0.0, budget


def _queued(rows: DataFrame, totals: DataFrame, max_copies: int) -> DataFrame:
    """``rows`` with their source's figures and ``mix_finish``, the finish time of each copy."""
    in_bucket = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_order", "size")
    upto = F.col("mix_before") + F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.join(totals, ["mix_source", "mix_bucket"])
        .withColumn("mix_upto", upto)
        .withColumn(
            "mix_finish",
            F.when(
                F.col("weight") > 0,
                F.array(*[(F.col("mix_upto") + F.col("source_size") * n) / F.col("weight") for n in range(max_copies)]),
            ),
        )
    )


def _last_finish(queued: DataFrame, level: float, budget: int) -> float:
    """The latest finish time within the budget, in order of finish time over all copies.

    Copies are ranged by slots of virtual time; only the slot in which the budget ends is sorted.
    """
    copies = queued.select("size", F.explode("mix_finish").alias("finish")).where(F.col("size") > 0)
    slot = F.least(F.floor(F.col("finish") * (SLOTS / level if level else 0.0)), F.lit(2 * SLOTS))
    slots = copies.groupBy(slot.alias("slot")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("slot"))
    last = slots.withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slot").first()
    if last is None:
        return float("inf")
    upto = F.sum("size").over(Window.orderBy("finish"))
    within = copies.where(slot == last.slot).withColumn("upto", upto).where(F.col("upto") <= budget - last.upto + last.words)
    end = within.agg(F.max("finish")).first()[0]
    # Nothing of that slot fits: all earlier slots are taken.
    return end if end is not None else last.slot * level / SLOTS * (1 - 1e-15)

"""Near-duplicate documents by HyperMinHash sketches, banding, and a check on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlog.llm.components import connected_components
from flatlog.llm.shingles import REGISTERS, band_keys, estimated_similarity, shingle_set, sketch
from flatlog.session import stored

#: Percent of all shingles of two documents that both must have, unless the caller says otherwise.
LEAST_PERCENT = 85
#: Standard deviations by which an estimate may fall below the threshold.
ESTIMATE_DEVIATIONS = 5
#: Members of a bucket that all others are compared with first.
HUBS = 2
#: Sets with one rare shingle in common that a task compares with all others that have it.
BLOCK_SETS = 1000


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for a shingle set, whatever its texts; null if it is empty."""
    if not len(shingles):
        return None
    mixed = int(shingles.sum()) * 0x9E3779B97F4A7C15 + int(np.bitwise_xor.reduce(shingles)) + len(shingles)
    return (mixed % 2**64) - 2**63


def _sketched(texts: DataFrame) -> DataFrame:
    """``doc_id``, set size, set id, registers and band keys of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, registers, bands = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                own = sketch(shingles) if len(shingles) else None
                registers.append(None if own is None else own.tobytes())
                bands.append(None if own is None else band_keys(own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(registers, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "node", "registers", "bands"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, node bigint, registers binary, bands array<bigint>"
    return stored(texts.mapInArrow(run, schema), "sketches")


def _buckets(sketches: DataFrame) -> DataFrame:
    """``node``, its ``n_shingles``, the ``key`` of each band that others share, and its number of ``members``."""
    keys = sketches.select("node", "n_shingles", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return stored(keys.join(shared, "key").select("node", "n_shingles", "key", "members"), "bands")


def _pairs_with_hubs(buckets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets to compare first: each member of a bucket with the bucket's hubs.

    The hubs are the members with most company in all their buckets, as an original has among its
    altered copies; so pairs grow with a group's size, not its square.
    """
    company = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    rest = buckets.select("node", "key").join(company, "node")
    pairs = None
    for _ in range(HUBS):
        hubs = rest.groupBy("key").agg(F.max(F.struct("company", "node")).alias("hub"))
        rest = rest.join(hubs, "key").where(F.col("node") != F.col("hub.node"))
        found = rest.select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        pairs = found if pairs is None else pairs.unionAll(found)
        rest = rest.drop("hub")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _where_alike(pairs: DataFrame, values: DataFrame, alike, least_percent: int) -> DataFrame:
    """The ``pairs`` for whose binary ``value`` columns ``alike`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("value_a").to_pylist(), batch.column("value_b").to_pylist(), strict=True)
            keep = pa.array([alike(x, y, least_percent) for x, y in both], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    joined = pairs.join(values.toDF("a", "value_a"), "a").join(values.toDF("b", "value_b"), "b")
    return joined.mapInArrow(run, "a bigint, b bigint")


def _may_be_alike(a: bytes, b: bytes, least_percent: int) -> bool:
    similarity = estimated_similarity(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16))
    least = least_percent / 100
    return similarity >= least - ESTIMATE_DEVIATIONS * (least * (1 - least) / REGISTERS) ** 0.5


def _are_alike(a: bytes, b: bytes, least_percent: int) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= least_percent * (len(a) + len(b) - both)


def _shingle_sets(texts: DataFrame, nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node`` and its full shingle set, for the given nodes, from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "shingles"],
            )

    first = sketches.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    first = first.select("first_id").distinct()
    chosen = texts.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    sets = chosen.mapInArrow(run, "node bigint, shingles binary").join(nodes, "node", "left_semi")
    return stored(sets.dropDuplicates(["node"]), "shingles")


def _pairs_between_groups(
    buckets: DataFrame, groups: DataFrame, texts: DataFrame, sketches: DataFrame, least_percent: int
) -> DataFrame:
    """Pairs ``a``, ``b`` that may be alike, of the sets whose buckets still hold several groups.

    Of two alike sets *x* and *y* with t = ``least_percent`` / 100 and *x* no larger, all but ``1 - t`` of *y*
    is in both, and all but ``(1 - t) / (1 + t)`` of *x*.  So the rarest shingle in both is among that many of the
    rarest of each, and enough shingles follow it.  Texts around one common passage hardly give pairs.
    """
    placed = buckets.where(F.col("members") > HUBS + 1).join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    spread = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    several = spread.where("low < high").select("key")
    nodes = placed.join(several, "key", "left_semi").select("node", "component", "n_shingles").distinct().checkpoint()

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    sets = _shingle_sets(texts, nodes.select("node"), sketches).mapInArrow(numbers, "node bigint, shingles array<bigint>")
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    shingles = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle").join(nodes, "node")
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle"))
    size = F.col("n_shingles")
    shingles = shingles.select("shingle", "node", "component", size.alias("size"), rarest.alias("place"))
    # Places up to which a set keeps its rarest shingles as the larger and as the smaller one of a pair.
    as_larger = F.col("size") - F.ceil(F.col("size") * least_percent / 100) + 1
    as_smaller = F.col("size") - F.ceil(F.col("size") * (2 * least_percent) / (100 + least_percent)) + 1
    rare = stored(shingles.where(F.col("place") <= as_larger), "rare-shingles")

    held = rare.groupBy("shingle").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"),
    )
    # A shingle of many sets is compared in blocks, so that no task gets all of them.
    rare = rare.join(held.where("low < high").select("shingle", "blocks"), "shingle")
    x = rare.where(F.col("place") <= as_smaller)
    x = x.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("x")
    y = rare.withColumn("block", F.pmod(F.hash("node"), "blocks")).alias("y")
    rest = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    in_both = (rest + 1) * (100 + least_percent) >= F.expr("x.size + y.size") * least_percent
    in_order = F.expr("x.size < y.size or (x.size = y.size and x.node < y.node)")
    pairs = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.component") != F.col("y.component"))
        & in_order
        & in_both,
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _links(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, least_percent: int) -> DataFrame:
    """The ``pairs`` that are alike: by their sketches first, then by their full shingle sets."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    registers = sketches.join(nodes, "node", "left_semi").select("node", "registers").dropDuplicates(["node"])
    likely = _where_alike(pairs, registers, _may_be_alike, least_percent).checkpoint()
    likely_nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return _where_alike(likely, _shingle_sets(texts, likely_nodes, sketches), _are_alike, least_percent).checkpoint()


def group_near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Groups of documents linked by ``least_percent`` common 5-word shingles, over whole texts.

    Returns per row ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether that is the document itself).  Documents
    with equal shingle sets are one node, so copies add no comparisons.  Texts without words,
    null ones included, link with nothing.  Sets that share a band are compared unless links already
    join them, so a group never depends on which were compared first.  Rows that share an id stand for the same document; a
    document with a null id belongs to its group but never represents it, unless no other does.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketches = _sketched(texts)
    buckets = _buckets(sketches)
    with_hubs = _pairs_with_hubs(buckets).checkpoint()
    links = _links(with_hubs, texts, sketches, least_percent)
    groups = connected_components(links)
    between = _pairs_between_groups(buckets, groups, texts, sketches, least_percent).checkpoint()
    if not between.isEmpty():
        groups = connected_components(links.unionAll(_links(between, texts, sketches, least_percent)))

    first = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    first = first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = first.join(least, "component").select("node", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )

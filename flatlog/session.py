"""Session settings the library relies on, and the shared scratch folder it writes to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Duplicate keys inside one JSON object are accepted with the last value winning, the way
# the log senders' own parser treats them.  Variant parsing rejects them unless allowed.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the parsing functions depend on (idempotent)."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space or a place to cut lineage write below this folder, which a
    cluster sets to shared storage every executor can reach.  It is never guessed: a session
    without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jsc_dir.get() if jsc_dir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor thread shares this machine, so a fresh local folder
        # is shared storage; it becomes the session's checkpoint folder.
        root = tempfile.mkdtemp(prefix="flatlog-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/flatlog-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """``table`` written once below the shared checkpoint root and read back: it survives lost executors.

    Rows with equal values in the ``by`` columns share a folder, so a filter on those reads no others.
    """
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.partitionBy(*by).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)

"""Day partitions of a flat table: ``<output_root>/<table>/dt=<date>``, ORC files.

``dt`` lives only in the path, never in the files.  Writes go straight to the partition
folder, so an overwrite replaces exactly that day (also with an empty result) and leaves
other days alone.  Rejected raw lines go to ``<output_root>/<table>/_rejects/<date>`` as
text; the underscore keeps that folder out of the table when the root is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flatlog.sources.text_logs import join_path


def partition_path(output_root: str, table_name: str, date: str) -> str:
    return join_path(output_root, table_name.lower(), f"dt={date}")


def rejects_path(output_root: str, table_name: str, date: str) -> str:
    return join_path(output_root, table_name.lower(), "_rejects", date)


def stream_rejects_path(output_root: str, table_name: str, date: str) -> str:
    """Where streams put a day's rejects: apart from those of batch jobs, which replace their own."""
    return join_path(output_root, table_name.lower(), "_stream_rejects", date)


def write_partition_overwrite(df: DataFrame, output_root: str, table_name: str, date: str) -> str:
    """Replace the day's partition with ``df`` (safe to rerun)."""
    path = partition_path(output_root, table_name, date)
    df.write.mode("overwrite").orc(path)
    return path


def write_partition_append(df: DataFrame, output_root: str, table_name: str, date: str,
                           num_files: int | None = 1) -> str:
    """Add ``df`` to the day's partition as ``num_files`` new files (a rerun adds the rows again).

    One file per run keeps appended days compact; the rows are shuffled into that one writer
    task while parsing stays parallel.  ``None`` keeps Spark's partitioning.
    """
    path = partition_path(output_root, table_name, date)
    out = df.repartition(num_files) if num_files else df
    out.write.mode("append").orc(path)
    return path


def write_rejects(lines: DataFrame, output_root: str, table_name: str, date: str,
                  mode: str = "overwrite") -> str:
    """Save rejected raw lines (a single string column) unchanged as text."""
    path = rejects_path(output_root, table_name, date)
    lines.write.mode(mode).text(path)
    return path


def read_partition(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one partition folder; with ``schema`` an empty partition reads as zero rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.orc(path)


def read_table_root(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """Read all day partitions below a table root with ``dt`` as text (not a number)."""
    with_dt = T.StructType([f for f in schema.fields if f.name != "dt"] + [T.StructField("dt", T.StringType())])
    return spark.read.schema(with_dt).orc(table_root)


def compact_partition(spark: SparkSession, path: str, scratch: str) -> str:
    """Rewrite a partition folder as exactly one file without changing its rows.

    The rows are first copied to a staging folder below ``scratch`` made by this call, then
    written back over the partition as one file, and the staging folder is removed.
    """
    staging = join_path(scratch, f"compact-{uuid.uuid4().hex[:12]}")
    current = spark.read.orc(path)
    schema = current.schema
    current.write.mode("overwrite").orc(staging)
    try:
        spark.read.schema(schema).orc(staging).coalesce(1).write.mode("overwrite").orc(path)
    except Exception as err:
        raise RuntimeError(
            f"compacting {path} failed while rewriting it; its rows are intact in {staging}"
        ) from err
    remove_own_folder(spark, staging)
    return path


def _located(spark: SparkSession, path: str):
    """A path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _located(spark, path)
    return fs.exists(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system; an error if that fails."""
    (hsource, fs), (htarget, _) = _located(spark, source), _located(spark, target)
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise RuntimeError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Let a file take the place of another in one step, where the file system can; nothing happens if that is gone."""
    jvm = spark.sparkContext._jvm
    if folder_exists(spark, target):
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(_located(spark, source)[0], _located(spark, target)[0], overwrite)


def files_below(spark: SparkSession, path: str) -> list[str]:
    """Data files in a folder and all folders below it, as paths from there (hidden and marker files excluded)."""
    hpath, fs = _located(spark, path)
    found, start = [], len(fs.makeQualified(hpath).toString()) + 1
    listed = fs.listFiles(hpath, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString()[start:])
    return sorted(found)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, sorted; none if it doesn't exist."""
    hpath, fs = _located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of one folder to another, beside those that it holds; their names are unique."""
    htarget, fs = _located(spark, target)
    fs.mkdirs(htarget)
    for file in data_files(spark, source):
        move(spark, join_path(source, file), join_path(target, file))


def move_day_files(spark: SparkSession, staged: str, table_root: str) -> None:
    """Move the data files in ``staged/dt=<D>`` folders to the same days of a table.

    Their names are unique, so they lie beside those of other writers.
    """
    for name in folders_in(spark, staged):
        if name.startswith("dt="):
            move_files(spark, join_path(staged, name), join_path(table_root, name))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has made."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))

"""Whether a table's day has all its input, and which built days have got more since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.plans.landed import LANDED_ROOT, read_table, table_specs
from flatlog.sources.landed import assign_daily_scans

FIRST_DAY, LAST_DAY = "20260301", "20260314"


def _files_of_days(spark: SparkSession, tables_dir: str, first_day: str, last_day: str) -> DataFrame:
    """The files each table's scan of each day selects, with their landed lines."""
    names = [spec.table_name for spec in table_specs(spark, tables_dir)]
    files = assign_daily_scans(read_table(spark, tables_dir, "log_files"), LANDED_ROOT, names, first_day, last_day)
    lines = read_table(spark, tables_dir, "log_lines").groupBy("file_name").agg(F.count("*").alias("lines"))
    return files.join(lines, "file_name", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))


def table_day_completeness(
    spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Landed against declared lines of every table and day, to hold a job until its input is complete.

    A file with more lines than declared doesn't make up for another's missing ones, and files
    without a declared count hold nothing back.  A day without files is not complete.
    """
    days = F.sequence(F.to_date(F.lit(first_day), "yyyyMMdd"), F.to_date(F.lit(last_day), "yyyyMMdd"))
    wanted = read_table(spark, tables_dir, "table_specs").select("table_name", F.explode(days).alias("day"))
    wanted = wanted.select("table_name", F.date_format("day", "yyyyMMdd").alias("dt"))
    found = _files_of_days(spark, tables_dir, first_day, last_day).groupBy("table_name", "dt").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("declared_lines").isNull()).alias("undeclared_files"),
        F.sum("declared_lines").alias("declared_lines"),
        F.sum("lines").alias("landed_lines"),
        F.sum(F.greatest(F.col("declared_lines") - F.col("lines"), F.lit(0))).alias("missing_lines"),
    )
    counts = ["files", "undeclared_files", "declared_lines", "landed_lines", "missing_lines"]
    return (
        wanted.join(found, ["table_name", "dt"], "left")
        .select("table_name", "dt", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
        .withColumn("complete", (F.col("files") > 0) & (F.col("missing_lines") == 0))
    )


def late_file_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table days with files that landed after the first successful build, and whether a build has read them since."""
    builds = (
        read_table(spark, tables_dir, "job_runs")
        .where("exit_code = 0")
        .groupBy(F.lower("table_name").alias("folder"), "dt")
        .agg(F.min("started_at").alias("first_built_at"), F.max("started_at").alias("last_built_at"))
    )
    specs = read_table(spark, tables_dir, "table_specs").select("table_name", "write_mode")
    files = _files_of_days(spark, tables_dir, FIRST_DAY, LAST_DAY).withColumn("folder", F.lower("table_name"))
    late = files.join(builds, ["folder", "dt"]).where("landed_at > first_built_at")
    return (
        late.groupBy("table_name", "dt", "first_built_at")
        .agg(
            F.count("*").alias("late_files"),
            F.sum("lines").alias("late_lines"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(F.col("landed_at") > F.col("last_built_at")).alias("pending"),
        )
        .join(specs, "table_name")
        .select(
            "table_name", "dt", "write_mode", "first_built_at", "late_files", "late_lines", "last_landed_at", "pending"
        )
    )

"""Click reports over the MktClick logs of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flatlog.operators.aggregates import token_histogram
from flatlog.plans.landed import LANDED_LINES_SQL, scanned_lines, usable, with_fields

CLICK_TABLE = "MktClick"
READ_TABLE = "MktRead"


def _usable(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return usable(scanned_lines(spark, tables_dir, [table]))


def click_counts_by_page_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day and page id (a missing page or id is its own NULL group)."""
    lines = _usable(spark, tables_dir, CLICK_TABLE)
    lines = with_fields(lines, "page STRUCT<id: BIGINT>")
    return lines.groupBy("dt", F.col("f.page.id").alias("page_id")).agg(F.count(F.lit(1)).alias("clicks"))


def top_pages_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` most clicked pages (ties by page id)."""
    counts = click_counts_by_page_day(spark, tables_dir).where(F.col("page_id").isNotNull())
    w = Window.partitionBy("dt").orderBy(F.col("clicks").desc(), F.col("page_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("dt", "rank", "page_id", "clicks")


def ad_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct clickers per day and advertisement."""
    lines = _usable(spark, tables_dir, CLICK_TABLE)
    lines = with_fields(lines, "adId STRING")
    return lines.groupBy("dt", F.col("f.adId").alias("adId")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("serialNumber").alias("clickers")
    )


def token_histogram_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click channel, a token-to-count map of the clicked content's tags over all days."""
    lines = _usable(spark, tables_dir, CLICK_TABLE)
    tagged = with_fields(lines, "chan STRING, tags STRING").select(
        F.col("f.chan").alias("chan"), F.col("f.tags").alias("tags"))
    return token_histogram(tagged, ["chan"], "tags")


def device_os_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article reads per day and device operating system as reported."""
    lines = _usable(spark, tables_dir, READ_TABLE)
    lines = with_fields(lines, "dev STRUCT<os: STRING>")
    return lines.groupBy("dt", F.col("f.dev.os").alias("os")).agg(F.count(F.lit(1)).alias("reads"))


# Reference SQL (DuckDB) of the reports above; see ``plans.landed.LANDED_LINES_SQL``.

_CLICKS = LANDED_LINES_SQL.replace("usable_scans AS (SELECT * FROM scans WHERE valid)",
                                   "usable_scans AS (SELECT * FROM scans WHERE valid AND table_name = 'MktClick')")

CLICKS_BY_PAGE_DAY_SQL = _CLICKS + """
SELECT dt, CASE WHEN json_type(j, '$.page.id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.page.id')::BIGINT END AS page_id,
       count(*) AS clicks
FROM usable_scans GROUP BY ALL
"""

TOP_PAGES_SQL = """
SELECT dt, rank, page_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY clicks DESC, page_id)::INTEGER AS rank
  FROM (""" + CLICKS_BY_PAGE_DAY_SQL + """) WHERE page_id IS NOT NULL)
WHERE rank <= 10
"""

AD_CLICKS_SQL = _CLICKS + """
SELECT dt, j ->> '$.adId' AS adId, count(*) AS clicks, count(DISTINCT serialNumber) AS clickers
FROM usable_scans GROUP BY ALL
"""

DEVICE_OS_MIX_SQL = LANDED_LINES_SQL + """
SELECT dt, j ->> '$.dev.os' AS os, count(*) AS reads FROM usable_scans WHERE table_name = 'MktRead' GROUP BY ALL
"""

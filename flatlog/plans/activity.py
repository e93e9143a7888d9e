"""Subscriber and traffic reports over the lines the daily scans read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flatlog.functions.event_time import with_event_time
from flatlog.plans.landed import LANDED_LINES_SQL, kept, landed_lines, scanned_lines, usable, with_fields


def biz_code_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per day, log type and business code (the empty code is a value)."""
    lines = kept(scanned_lines(spark, tables_dir))
    return lines.groupBy("dt", "log_type", "bizCode").agg(F.count(F.lit(1)).alias("lines"))


def daily_active_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct subscribers per day and log type."""
    lines = kept(scanned_lines(spark, tables_dir))
    return lines.groupBy("dt", "log_type").agg(F.count_distinct("serialNumber").alias("serials"))


def approx_distinct_serials(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per day and log type.

    ``rsd=0.01`` keeps the estimate far inside a 5% relative error with fixed-size state per
    group, however many lines a day holds.
    """
    lines = kept(scanned_lines(spark, tables_dir))
    return lines.groupBy("dt", "log_type").agg(
        F.approx_count_distinct("serialNumber", rsd).cast("bigint").alias("serials")
    )


def serial_line_counts_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` subscribers sending the most kept lines, with their share of all kept lines."""
    counts = kept(scanned_lines(spark, tables_dir)).groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = counts.select(F.sum("lines")).scalar()
    top = counts.orderBy(F.col("lines").desc(), F.col("serialNumber").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("serialNumber").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "serialNumber",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable landed line's event time as one wall-clock timestamp."""
    lines = usable(landed_lines(spark, tables_dir))
    return with_event_time(lines.select("line_id", "payload")).select("line_id", "event_ts")


def _usable_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = usable(scanned_lines(spark, tables_dir))
    return with_event_time(lines)


def serial_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: usable lines, and first and last event time seen."""
    lines = _usable_with_time(spark, tables_dir)
    return lines.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines per log type and event hour (late arrivals included)."""
    lines = _usable_with_time(spark, tables_dir).where(F.col("event_ts").isNotNull())
    hour = F.date_trunc("HOUR", F.col("event_ts")).cast("timestamp_ntz")
    return lines.groupBy("log_type", hour.alias("event_hour")).agg(F.count(F.lit(1)).alias("lines"))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and log type, events that arrived one or more whole days after they happened."""
    lines = _usable_with_time(spark, tables_dir)
    lag = F.datediff(F.to_date("dt", "yyyyMMdd"), F.to_date("event_ts")).cast("int")
    late = lines.select("dt", "log_type", lag.alias("lag_days")).where(F.col("lag_days") >= 1)
    return late.groupBy("dt", "log_type", "lag_days").agg(F.count(F.lit(1)).alias("lines"))


def net_type_mix_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines per app version and network type across all log types and days."""
    lines = usable(scanned_lines(spark, tables_dir))
    ctx = F.col("f.ctx")
    return with_fields(lines, "ctx STRUCT<app: STRING, net: STRING>").groupBy(
        ctx["app"].alias("app"), ctx["net"].alias("net")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def payload_key_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines whose payload carries its own serialNumber or bizCode at the root."""
    lines = usable(landed_lines(spark, tables_dir))
    lines = with_fields(lines, "serialNumber VARIANT, bizCode VARIANT")
    keys = F.col("f")
    pairs = F.array(
        F.struct(F.lit("serialNumber").alias("field"), keys["serialNumber"].alias("v"),
                 F.col("serialNumber").alias("envelope_value")),
        F.struct(F.lit("bizCode").alias("field"), keys["bizCode"].alias("v"),
                 F.col("bizCode").alias("envelope_value")),
    )
    present = F.filter(pairs, lambda p: p["v"].isNotNull())
    out = lines.select("line_id", F.inline(present))
    return out.select(
        "line_id", "field", F.try_variant_get("v", "$", "string").alias("payload_value"), "envelope_value"
    )


# Reference SQL (DuckDB) of the reports above; see ``plans.landed.LANDED_LINES_SQL``.

BIZ_CODE_DAILY_COUNTS_SQL = LANDED_LINES_SQL + """
SELECT dt, log_type, bizCode, count(*) AS lines FROM scans WHERE kept GROUP BY ALL
"""

DAILY_ACTIVE_SERIALS_SQL = LANDED_LINES_SQL + """
SELECT dt, log_type, count(DISTINCT serialNumber) AS serials FROM scans WHERE kept GROUP BY ALL
"""

TOP_SERIALS_SQL = LANDED_LINES_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY lines DESC, serialNumber)::INTEGER AS rank, serialNumber, lines,
         lines / sum(lines) OVER () AS share
  FROM (SELECT serialNumber, count(*) AS lines FROM scans WHERE kept GROUP BY serialNumber))
WHERE rank <= 20
"""

EVENT_TIMES_SQL = LANDED_LINES_SQL.replace("FROM usable_scans)", "FROM checked WHERE valid)") + """
SELECT line_id, event_ts FROM timed
"""

SERIAL_SPAN_SQL = LANDED_LINES_SQL + """
SELECT serialNumber, count(*) AS lines, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM timed GROUP BY serialNumber
"""

HOURLY_VOLUME_SQL = LANDED_LINES_SQL + """
SELECT log_type, date_trunc('hour', event_ts) AS event_hour, count(*) AS lines
FROM timed WHERE event_ts IS NOT NULL GROUP BY ALL
"""

LATE_EVENTS_SQL = LANDED_LINES_SQL + """
SELECT dt, log_type, lag_days, count(*) AS lines FROM (
  SELECT dt, log_type, date_diff('day', event_ts::DATE, strptime(dt, '%Y%m%d')::DATE)::INTEGER AS lag_days
  FROM timed WHERE event_ts IS NOT NULL)
WHERE lag_days >= 1 GROUP BY ALL
"""

NET_TYPE_MIX_SQL = LANDED_LINES_SQL + """
SELECT j ->> '$.ctx.app' AS app, j ->> '$.ctx.net' AS net, count(*) AS lines FROM usable_scans GROUP BY ALL
"""

KEY_OVERRIDES_SQL = LANDED_LINES_SQL + """
SELECT line_id, 'serialNumber' AS field, j ->> '$.serialNumber' AS payload_value, serialNumber AS envelope_value
FROM checked WHERE valid AND json_exists(j, '$.serialNumber')
UNION ALL
SELECT line_id, 'bizCode', j ->> '$.bizCode', bizCode
FROM checked WHERE valid AND json_exists(j, '$.bizCode')
"""

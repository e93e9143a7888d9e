"""What each subscriber did over time: sessions, orders after advertisements, and package history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.functions.event_time import with_event_time
from flatlog.operators.repeats import drop_duplicate_texts
from flatlog.operators.timeline import sessions, with_latest_mark, with_neighbours
from flatlog.plans.commerce import ORDERS, PACKAGES, usable_qty
from flatlog.plans.landed import LANDED_LINES_SQL, scanned_lines, usable, with_fields

CLICKS, READS = "MktClick", "MktRead"
SESSION_GAP_MINUTES = 30
ATTRIBUTION_HOURS = 24


def subscriber_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each subscriber's sessions over all log types; a resent line counts once."""
    lines = drop_duplicate_texts(scanned_lines(spark, tables_dir).select("table_name", "value"), "table_name", "value")
    events = with_event_time(usable(lines)).where("event_ts is not null")
    moments = events.groupBy("serialNumber", "event_ts").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("table_name") == CLICKS).alias("clicks"),
        F.count_if(F.col("table_name") == READS).alias("reads"),
        F.count_if(F.col("table_name") == ORDERS).alias("orders"),
    )
    counts = ["events", "clicks", "reads", "orders"]
    found = sessions(moments, "serialNumber", "event_ts", counts, gap_minutes)
    return found.select("serialNumber", "session_no", "started_at", "ended_at", *counts)


def ad_order_attribution(spark: SparkSession, tables_dir: str, hours: int = ATTRIBUTION_HOURS) -> DataFrame:
    """Orders and revenue per advertisement that the subscriber clicked last, at most ``hours`` before.

    Orders without such a click, or without a time, go to the null advertisement; a resent order counts once.
    """
    clicks = with_fields(with_event_time(usable(scanned_lines(spark, tables_dir, [CLICKS]))), "adId STRING")
    clicks = clicks.select("serialNumber", "event_ts", F.col("f.adId").alias("adId"))
    clicks = clicks.where("event_ts is not null and adId is not null")

    lines = drop_duplicate_texts(scanned_lines(spark, tables_dir, [ORDERS]).select("value"), "value")
    orders = with_fields(with_event_time(usable(lines)), "items ARRAY<STRUCT<qty: STRING, price: DOUBLE>>")
    revenue = F.aggregate(
        F.coalesce("f.items", F.array()), F.lit(0.0), lambda sum, x: sum + F.coalesce(usable_qty(x["qty"]) * x["price"], F.lit(0.0))
    )
    # Orders of one moment share their advertisement.
    orders = orders.groupBy("serialNumber", "event_ts").agg(F.count("*").alias("orders"), F.sum(revenue).alias("revenue"))
    timed = with_latest_mark(orders.where("event_ts is not null"), clicks, "serialNumber", "event_ts", "adId", hours)
    untimed = orders.where("event_ts is null").withColumn("adId", F.lit(None).cast("string"))
    return timed.unionByName(untimed).groupBy("adId").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))


def subscriber_package_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's packages with the time that they were valid, late changes in their place.

    Of changes at the same time the line that landed last counts.  ``linked`` is false where the change
    doesn't start from the package before it, so that one is missing in between.
    """
    lines = usable(scanned_lines(spark, tables_dir, [PACKAGES]))
    changes = with_fields(with_event_time(lines), "`from` STRUCT<pkg: STRING>, `to` STRUCT<pkg: STRING>")
    change = F.struct("line_id", F.col("f.from.pkg").alias("replaced"), F.col("f.to.pkg").alias("package"))
    changes = changes.where("event_ts is not null").groupBy("serialNumber", "event_ts").agg(F.max(change).alias("c"))
    changes = changes.select("serialNumber", "event_ts", "c.package", "c.replaced")
    linked = F.when(F.col("previous").isNotNull(), F.col("replaced").eqNullSafe(F.col("previous.package")))
    return with_neighbours(changes, "serialNumber", "event_ts").select(
        "serialNumber",
        F.col("event_ts").alias("valid_from"),
        F.col("next.event_ts").alias("valid_to"),
        "package",
        linked.alias("linked"),
    )


# Reference SQL (DuckDB) of the reports above; see ``plans.landed.LANDED_LINES_SQL``.
SESSIONS_SQL = LANDED_LINES_SQL + """
, events AS (
  SELECT DISTINCT table_name, value, serialNumber, event_ts FROM timed WHERE event_ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY serialNumber ORDER BY event_ts)
                     + INTERVAL 30 MINUTES, true) AS begins
  FROM events),
numbered AS (
  SELECT *, sum(begins::BIGINT) OVER (PARTITION BY serialNumber ORDER BY event_ts
                                      RANGE UNBOUNDED PRECEDING)::BIGINT AS session_no
  FROM marked)
SELECT serialNumber, session_no, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(*) FILTER (table_name = 'MktClick') AS clicks, count(*) FILTER (table_name = 'MktRead') AS reads,
       count(*) FILTER (table_name = 'Orders') AS orders
FROM numbered GROUP BY ALL
"""

ATTRIBUTION_SQL = LANDED_LINES_SQL + r"""
, clicks AS (
  SELECT serialNumber, event_ts, max(j ->> '$.adId') AS adId FROM timed
  WHERE table_name = 'MktClick' AND event_ts IS NOT NULL AND j ->> '$.adId' IS NOT NULL GROUP BY ALL),
orders AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT value, serialNumber, event_ts, j FROM timed WHERE table_name = 'Orders')),
revenues AS (
  SELECT id, sum((it ->> '$.qty')::BIGINT * (it ->> '$.price')::DOUBLE) AS revenue
  FROM (SELECT id, unnest(json_extract(j, '$.items[*]')) AS it FROM orders)
  WHERE regexp_full_match(it ->> '$.qty', '[+-]?[0-9]+') GROUP BY id)
SELECT CASE WHEN o.event_ts <= c.event_ts + INTERVAL 24 HOURS THEN c.adId END AS adId,
       count(*) AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM orders o ASOF LEFT JOIN clicks c ON o.serialNumber = c.serialNumber AND o.event_ts >= c.event_ts
LEFT JOIN revenues USING (id)
GROUP BY ALL
"""

PACKAGE_HISTORY_SQL = LANDED_LINES_SQL + """
, changes AS (
  SELECT serialNumber, event_ts, arg_max(j, line_id) AS j FROM timed
  WHERE table_name = 'PkgChg' AND event_ts IS NOT NULL GROUP BY ALL),
packages AS (
  SELECT serialNumber, event_ts, j ->> '$.to.pkg' AS package, j ->> '$.from.pkg' AS replaced,
         row_number() OVER w AS n, lag(j ->> '$.to.pkg') OVER w AS before, lead(event_ts) OVER w AS valid_to
  FROM changes WINDOW w AS (PARTITION BY serialNumber ORDER BY event_ts))
SELECT serialNumber, event_ts AS valid_from, valid_to, package,
       CASE WHEN n > 1 THEN replaced IS NOT DISTINCT FROM before END AS linked
FROM packages
"""

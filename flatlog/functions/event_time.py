"""Event time of a payload, sent in several forms, as one wall-clock timestamp.

Accepted forms of the root ``ts`` value:

* text ``yyyy-MM-dd HH:mm:ss``, taken as is;
* text ``yyyy-MM-ddTHH:mm:ss.SSS+08:00``, the wall-clock time with milliseconds, offset dropped;
* a JSON integer, epoch milliseconds shown as wall-clock time at UTC+08:00.

Anything else (NULL, absent, other text, fractions, texts of digits) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.functions.payload import JSON_OPTIONS
from flatlog.operators.computed import with_computed

_PLAIN_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}\+08:00\z"
_UTC8_MILLIS = 8 * 3600 * 1000
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the representable range.
_MIN_MILLIS, _MAX_MILLIS = -62135596800000, 253402300799999


def ts_variant(payload: Column) -> Column:
    """The payload's root ``ts`` as a variant (keeps numbers apart from texts)."""
    return F.from_json(payload, "ts VARIANT", JSON_OPTIONS)["ts"]


def _wall_clock(text: Column, with_millis: bool) -> Column:
    """timestamp_ntz from a text already checked against one of the accepted layouts."""
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    seconds = F.substring(text, 18, 6 if with_millis else 2).try_cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)


def event_time_from_variant(ts: Column) -> Column:
    """timestamp_ntz of a ``ts`` variant by the accepted forms, else NULL."""
    kind = F.schema_of_variant(ts)
    text = F.try_variant_get(ts, "$", "string")
    millis = F.try_variant_get(ts, "$", "bigint")
    plain = F.when(text.rlike(_PLAIN_RE), _wall_clock(text, with_millis=False))
    iso = F.when(text.rlike(_ISO_RE), _wall_clock(text, with_millis=True))
    in_range = millis.between(_MIN_MILLIS, _MAX_MILLIS - _UTC8_MILLIS)
    shifted_seconds = (millis + F.lit(_UTC8_MILLIS)).cast("decimal(20,0)") / F.lit(1000)
    from_millis = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), shifted_seconds.cast("decimal(18,6)")
    )
    return F.when(kind == "STRING", F.coalesce(plain, iso)).when(
        (kind == "BIGINT") & in_range, from_millis
    )


def event_time(payload: Column) -> Column:
    """timestamp_ntz event time of a payload's root ``ts`` (see module doc)."""
    return event_time_from_variant(ts_variant(payload))


def with_event_time(df: DataFrame, payload_col: str = "payload", out_col: str = "event_ts") -> DataFrame:
    """Add the payload's event time as ``out_col``.

    The ``ts`` value is parsed once into its own column, and its kind and text are taken
    once, before the forms are tried, so no part of the work repeats per reference.
    """
    ts = df.withColumn("_ts", ts_variant(F.col(payload_col)))
    ts = ts.withColumn("_ts_kind", F.schema_of_variant("_ts")).withColumn(
        "_ts_text", F.try_variant_get("_ts", "$", "string")).withColumn(
        "_ts_millis", F.try_variant_get("_ts", "$", "bigint"))
    text, millis, kind = F.col("_ts_text"), F.col("_ts_millis"), F.col("_ts_kind")
    plain = F.when(text.rlike(_PLAIN_RE), _wall_clock(text, with_millis=False))
    iso = F.when(text.rlike(_ISO_RE), _wall_clock(text, with_millis=True))
    in_range = millis.between(_MIN_MILLIS, _MAX_MILLIS - _UTC8_MILLIS)
    shifted_seconds = (millis + F.lit(_UTC8_MILLIS)).cast("decimal(20,0)") / F.lit(1000)
    from_millis = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), shifted_seconds.cast("decimal(18,6)")
    )
    value = F.when(kind == "STRING", F.coalesce(plain, iso)).when((kind == "BIGINT") & in_range, from_millis)
    return with_computed(ts, {out_col: value}).drop("_ts", "_ts_kind", "_ts_text", "_ts_millis")

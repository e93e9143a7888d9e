"""A content-addressed WARC archive: payload bytes once, record headers apart, joined on reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: The profile that the WARC standard gives to revisits of a payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of the bytes in bare upper-case base 32, as WARC headers carry it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def _headers() -> Column:
    """The exact header block of a record, up to its empty line."""
    is_revisit = F.col("refers_to").isNotNull()
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    page = F.col("page_id").cast("string")
    # Line ends would start a header of their own.
    url = F.regexp_replace("url", "[\\r\\n]", "%0A")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.coalesce(url, F.concat(F.lit("urn:page:"), F.coalesce(page, F.lit(""))))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(is_revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        # A revisit holds no payload of its own.
        line("Content-Length", F.when(is_revisit, "0").otherwise(F.col("payload_bytes").cast("string"))),
        F.coalesce(line("Page-ID", page), F.lit("")),
        F.coalesce(line("Refers-To-Page-ID", F.col("refers_to").cast("string")), F.lit("")),
    )


def write_archive(
    pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", payload: str = "html", least: int = 0
) -> None:
    """Write one WARC record per page below ``folder``: ``headers`` and ``payloads``, both Parquet.

    Payloads are UTF-8 bytes (null: empty), stored once under their SHA-256.  Of the records with
    equal payloads of at least ``least`` bytes, the one with the largest page id is the response
    and the others revisit it; rows that repeat that page id are responses too.  A record without
    page id is a response unless another has one.  Smaller payloads are all responses.
    Every record has an id of its own, and the time of writing as its date.  A page without
    ``url`` gets ``urn:page:`` and its page id.
    """
    bytes_ = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), bytes_.alias("payload"))
    # Only digests are grouped and joined; payloads travel once, when one row of each is stored.
    described = records.select(
        "page_id",
        "url",
        F.sha2("payload", 256).alias("digest"),
        sha1_base32(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    latest = described.groupBy("digest").agg(F.max("page_id").alias("latest"))
    revisits = (F.col("payload_bytes") >= least) & ~F.col("latest").eqNullSafe(F.col("page_id"))
    described = described.join(latest, "digest").withColumn("refers_to", F.when(revisits, F.col("latest")))
    described.select("digest", _headers().alias("headers")).write.parquet(f"{folder}/headers")
    stored = records.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"])
    stored.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, rebuilt by a join: ``headers``, ``payload``, its ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in base 32).

    Sizes and digests are taken from the stored bytes, before the join repeats them.  Fails if
    stored bytes don't match the digest they are stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    payloads = payloads.withColumn("payload", intact).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": sha1_base32(F.col("payload"))}
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").drop("digest")


def header(name: str) -> Column:
    """The value of a header field of a record; null if it has none."""
    value = F.regexp_extract("headers", f"\\r\\n{name}: ([^\\r]*)\\r\\n", 1)
    return F.when(value != "", value)

"""Publish a request log without telling who the clients were."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest

COLUMNS = ["client", "path", "status", "content_size", "time"]


def pseudonym(host: Column, secret: str) -> Column:
    """HMAC-SHA256 of the host under ``secret``, in hex.

    Equal hosts get equal pseudonyms. Without the secret nobody can test
    whether a guessed host belongs to a pseudonym.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, host.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def anonymous_log(log: DataFrame, secret: str) -> DataFrame:
    """The log with pseudonyms for hosts and paths without query strings."""
    return log.select(
        pseudonym(F.col("host"), secret).alias("client"),
        F.substring_index("path", "?", 1).alias("path"),
        "status",
        "content_size",
        "time",
    )


def common_log_line() -> Column:
    """A Common Log Format line per row of :func:`anonymous_log`.

    The wall clock is written as UTC, because the log keeps no offset. A row
    without a path gets an empty request.
    """
    month = F.element_at(F.array(*[F.lit(m) for m in clf.MONTHS]), F.month("time"))
    time = F.concat(
        F.date_format("time", "dd/"), month, F.lit("/"), F.lpad(F.year("time").cast("string"), 4, "0"),
        F.date_format("time", ":HH:mm:ss"),
    )
    request = F.when(F.col("path") == "", F.lit("")).otherwise(F.concat(F.lit("GET "), F.col("path"), F.lit(" HTTP/1.1")))
    status = F.coalesce(F.col("status").cast("string"), F.lit("-"))
    return F.format_string('%s - - [%s +0000] "%s" %s %d', "client", time, request, status, "content_size")


def _checksum() -> list[Column]:
    """Row count and an order-free checksum of all columns."""
    row_hash = F.xxhash64(*COLUMNS).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("checksum")]


def publish_anonymous_log(log: DataFrame, secret: str, output_path: str) -> DataFrame:
    """Write the anonymous log as text files and return what they parse back to.

    Raises when the files don't hold exactly the rows that were written. The
    log is read once: the checksum is taken while the files are written.
    """
    written = Observation("published")
    rows = anonymous_log(log, secret).observe(written, *_checksum())
    rows.select(common_log_line().alias("value")).write.text(output_path)
    published = read_anonymous_log(log.sparkSession, output_path)
    found = published.agg(*_checksum()).first().asDict()
    if found != written.get:
        raise ValueError(f"{output_path} parses back to {found}, but {written.get} was written")
    return published


def read_anonymous_log(spark: SparkSession, path: str) -> DataFrame:
    """The rows of text files written by :func:`publish_anonymous_log`."""
    log = ingest.build_access_log(spark.read.option("lineSep", "\n").text(path))
    return log.withColumnRenamed("host", "client").select(*COLUMNS)

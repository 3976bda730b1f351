"""The ingest job: raw lines to a stored, date-partitioned request log.

One parse and one write serve both outputs: lines with a valid time go to the
log table (partitioned by calendar date of ``time``), the rest to a quarantine
table with the reason. The stored log is handed back as a Parquet read for
the reports to reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import ingest
from logscope.operators.ingest import PARSED_LINES_SQL

LOG_COLUMNS = ["host", "path", "status", "content_size", "time"]


def log_table_path(output_path: str) -> str:
    """Folder of the request log written by :func:`ingest_access_log`."""
    return f"{output_path.rstrip('/')}/table=log"


def quarantine_table_path(output_path: str) -> str:
    """Folder of the quarantine written by :func:`ingest_access_log`."""
    return f"{output_path.rstrip('/')}/table=quarantine"


def ingest_access_log(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse ``lines`` once and write the log and the quarantine in one job.

    ``lines`` may come from the line table (``log_file, line_no, received_at,
    value``) or from :func:`logscope.sources.readers.read_log_lines` (just
    ``value``). Every row is routed to ``table=log`` (partitioned by
    ``date``) or ``table=quarantine`` under ``output_path``: one scan, one
    parse and one write, with no cached copy of the raw lines. Returns the
    stored log, typed and columnar, for the reports to reuse.
    """
    wide = ingest.fill_missing_size(ingest.parse_wide(lines))
    keys = [c for c in ("log_file", "line_no", "received_at") if c in lines.columns]
    usable = F.col("time").isNotNull()
    routed = wide.select(
        F.when(usable, F.lit("log")).otherwise(F.lit("quarantine")).alias("table"),
        F.to_date("time").alias("date"),
        *[F.when(usable, F.col(c)).alias(c) for c in LOG_COLUMNS],
        *[F.when(~usable, F.col(c)).alias(c) for c in keys],
        F.when(~usable, F.col("value")).alias("value"),
        ingest.quarantine_reason().alias("reason"),
    )
    # A row without a time or reason in each table makes both exist when no
    # line belongs there; the readers leave it out.
    both = lines.sparkSession.sql("SELECT explode(array('log', 'quarantine')) AS table")
    routed = routed.unionByName(both, allowMissingColumns=True)
    # REBALANCE lets adaptive execution give each date a few well-sized files
    # (splitting a busy date, merging quiet ones) instead of one small file
    # per task and date.
    (
        routed.hint("rebalance", "table", "date")
        .write.mode("overwrite")
        .partitionBy("table", "date")
        .parquet(output_path)
    )
    return read_stored_log(lines.sparkSession, output_path).select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """The quarantined lines of an ingest run, with their reason."""
    stored = spark.read.parquet(quarantine_table_path(output_path))
    keys = [c for c in ("log_file", "line_no", "received_at") if c in stored.columns]
    return stored.where("reason IS NOT NULL").select(*keys, "value", "reason")


def backfill_access_log_dates(
    lines: DataFrame,
    output_path: str,
    first_date: dt.date | str,
    last_date: dt.date | str,
) -> DataFrame:
    """Rebuild the stored log of an ingest run for ``first_date``..``last_date``.

    The range is inclusive. All date partitions in range are overwritten
    (dynamic partition overwrite), also those that have no rows any more; other
    dates stay as they were, and running it twice gives the same table.
    Returns the rebuilt rows of the range, read back.
    """
    first = dt.date.fromisoformat(str(first_date))
    last = dt.date.fromisoformat(str(last_date))
    log = ingest.build_access_log(lines).withColumn("date", F.to_date("time"))
    in_range = log.where(F.col("date").between(F.lit(first), F.lit(last)))
    # A row without a time overwrites the partition of a date that has no rows.
    dates = lines.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    (
        in_range.unionByName(dates, allowMissingColumns=True)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(log_table_path(output_path))
    )
    stored = read_stored_log(lines.sparkSession, output_path)
    return stored.where(F.col("date").between(F.lit(first), F.lit(last)))


def read_stored_log(spark: SparkSession, output_path: str) -> DataFrame:
    """The stored request log of an ingest run, with its ``date`` column."""
    stored = spark.read.parquet(log_table_path(output_path)).where("time IS NOT NULL")
    return stored.select(F.col("date").cast("date").alias("date"), *LOG_COLUMNS)


# Reference SQL (DuckDB) for a backfill of 2024-06-20 to 2024-06-30.
BACKFILL_ACCESS_LOG_DATES_SQL = PARSED_LINES_SQL + """
SELECT CAST(time AS DATE) AS date, host, path, status, content_size, time FROM log
WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-20' AND DATE '2024-06-30'
"""

"""One timeline of all servers' requests, with the errors of their clocks taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import clients, ingest
from logscope.operators.ingest import ALL_PARSED_LINES_SQL, each_line_once_sql

MINUTE, DAY = 60_000_000, 86_400_000_000
COLUMNS = ["seq", "at", "log_file", "line_no", "host", "path", "status", "content_size"]


def received_rows(lines: DataFrame) -> DataFrame:
    """Log rows with their logged time, ``instant``, and how much later they were received, ``skew``.

    ``lines`` holds each line once, with ``received_at``. Both times are in
    microseconds, the logged one since 1970, UTC.
    """
    instant = clf.instant_epoch_seconds("time", "offset_seconds") * 1_000_000
    return ingest.log_rows(lines).select(
        "log_file", "line_no", "host", "path", "status", "content_size",
        instant.cast("long").alias("instant"),
        (F.unix_micros("received_at") - instant).cast("long").alias("skew"),
    )


def merged_server_log(rows: DataFrame) -> DataFrame:
    """All rows in order of their corrected time ``at``, numbered from 1 by ``seq``.

    ``rows`` comes from :func:`received_rows`; store it first, as it is read
    several times. Each log file is moved by the median delay of its lines. Rows are
    numbered within their minute, after the rows of all minutes before, so no
    task sorts the whole log. ``date`` is that of ``at`` in UTC. Each partition holds
    the rows of a run of minutes, so :func:`write_timeline` needn't move them again.
    """
    skews = rows.groupBy("log_file", "skew").agg(F.count("*").alias("n"))
    medians = clients.server_clock_skew(skews, (0.5,), by=("log_file",)).select(
        "log_file", F.round(F.col("median_seconds") * 1_000_000).cast("long").alias("correction")
    )
    # One correction per log file, so the rows stay where they are.
    moved = rows.join(F.broadcast(medians), "log_file").withColumn("micros", F.col("instant") + F.col("correction"))
    moved = moved.withColumn("minute", F.floor(F.col("micros") / MINUTE))
    # This window has one row per minute of the log.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moved.groupBy("minute").agg(F.count("*").alias("n")).select(
        "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("minute").orderBy("micros", "log_file", "line_no"))
    numbered = moved.repartitionByRange("minute").withColumn("place", place).join(F.broadcast(minutes), "minute")
    return numbered.select(
        (F.col("before") + F.col("place")).alias("seq"),
        F.timestamp_micros("micros").alias("at"),
        *COLUMNS[2:],
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("micros") / DAY).cast("int")).alias("date"),
    )


def write_timeline(timeline: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`merged_server_log` by ``date``, in order of ``seq``, and read it back."""
    timeline.sortWithinPartitions("date", "seq").write.partitionBy("date").parquet(path)
    return timeline.sparkSession.read.schema(timeline.schema).parquet(path).select(*COLUMNS)


# Reference SQL (DuckDB) over ``access_lines`` and ``edge_lines``.
MERGED_SERVER_LOG_SQL = each_line_once_sql(ALL_PARSED_LINES_SQL) + """
, skews AS (
  SELECT *, epoch_us(time) - CAST(offset_seconds AS BIGINT) * 1000000 AS instant, epoch_us(received_at) - instant AS skew
  FROM parsed WHERE time IS NOT NULL
), ranked AS (
  SELECT log_file, skew, row_number() OVER (PARTITION BY log_file ORDER BY skew) AS n,
         count(*) OVER (PARTITION BY log_file) AS lines
  FROM skews
), corrections AS (SELECT log_file, min(skew) AS correction FROM ranked WHERE 2 * n >= lines GROUP BY log_file)
SELECT row_number() OVER (ORDER BY instant + correction, log_file, line_no) AS seq,
       make_timestamp(CAST(instant + correction AS BIGINT)) AS at, log_file, line_no, host, path, status,
       coalesce(content_size, 0) AS content_size
FROM skews JOIN corrections USING (log_file)
"""

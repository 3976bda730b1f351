"""Streaming host sessions: bursts of requests split by 30 minutes of silence.

The stream keeps, per host and 30-minute bucket of wall-clock time, the first
and last request time and the request count. Two requests in one bucket are
less than 30 minutes apart, so a session boundary never falls inside a bucket:
stitching a host's buckets in time order, with a new session wherever the gap
between buckets exceeds 30 minutes, gives the sessions exactly. The stitching
runs when the result is read, over bucket rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.sessions import GAP_SECONDS, stitch_buckets
from logscope.streaming import common
from logscope.streaming.windows import KEPT_ROWS_SQL

BUCKETS = "host string, window_start timestamp_ntz, start timestamp_ntz, end timestamp_ntz, requests bigint"


def count_host_buckets(rows: DataFrame) -> DataFrame:
    """Per host and bucket: first and last time and requests."""
    return common.in_windows(rows, f"{GAP_SECONDS} seconds").groupBy("date", "host", "window_start").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("requests")
    )


def host_sessions_result(spark: SparkSession, run_path: str) -> DataFrame:
    """Sessions stitched from the buckets of all batches."""
    buckets = common.read_counts(spark, run_path, BUCKETS).groupBy("host", F.col("window_start").alias("bucket")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("requests").alias("requests")
    )
    return stitch_buckets(buckets).groupBy("host", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("requests").alias("requests")
    )


# Reference SQL (DuckDB) for the final sessions, over ``access_lines``.
STREAM_HOST_SESSIONS_SQL = KEPT_ROWS_SQL + """
, gaps AS (
  SELECT host, time,
         CASE WHEN lag(time) OVER (PARTITION BY host ORDER BY time) IS NULL
                OR epoch(time) - epoch(lag(time) OVER (PARTITION BY host ORDER BY time)) > 1800
              THEN 1 ELSE 0 END AS brk
  FROM kept
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY host ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps
)
SELECT host, min(time) AS session_start, max(time) AS session_end, count(*) AS requests
FROM numbered GROUP BY host, sid
"""

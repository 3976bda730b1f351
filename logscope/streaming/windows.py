"""Windowed streaming reports on the logged wall clock.

Each report has a *count* function, which a stream applies to the kept rows of
every micro-batch, and a *result* function, which combines the counts of all
batches. Results include windows that are still open. Counts are small: one row
per batch, window and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators.ingest import PARSED_LINES_SQL
from logscope.streaming import common

HOURS = "window_start timestamp_ntz, requests bigint"
STATUS_WINDOWS = "window_start timestamp_ntz, status_class string, requests bigint"
ERROR_WINDOWS = "window_start timestamp_ntz, requests bigint, errors bigint"
ALERTS = "window_start timestamp_ntz, requests bigint, errors bigint, error_share double"
PATH_HOURS = "window_start timestamp_ntz, path string, requests bigint"


def _requests() -> F.Column:
    return F.count(F.lit(1)).alias("requests")


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("requests").alias("requests"))


def count_not_found_per_hour(rows: DataFrame) -> DataFrame:
    """404 requests per wall-clock hour."""
    missing = common.in_windows(rows.where(F.col("status") == 404), "1 hour")
    return missing.groupBy("date", "window_start").agg(_requests())


def hourly_totals(counts: DataFrame) -> DataFrame:
    return _summed(counts, "window_start")


def not_found_per_hour_result(spark: SparkSession, run_path: str) -> DataFrame:
    return hourly_totals(common.read_counts(spark, run_path, HOURS))


def count_status_per_5min(rows: DataFrame) -> DataFrame:
    """Requests per five-minute window and status class."""
    status = clf.status_class("status").alias("status_class")
    return common.in_windows(rows, "5 minutes").groupBy("date", "window_start", status).agg(_requests())


def status_per_5min_result(spark: SparkSession, run_path: str) -> DataFrame:
    return _summed(common.read_counts(spark, run_path, STATUS_WINDOWS), "window_start", "status_class")


def count_daily_hosts(rows: DataFrame) -> DataFrame:
    """The different hosts of each date."""
    return rows.select("date", "host").distinct()


def daily_unique_hosts_result(spark: SparkSession, run_path: str) -> DataFrame:
    pairs = common.read_counts(spark, run_path, "date date, host string").distinct()
    return pairs.groupBy("date").agg(F.count("host").alias("hosts"))


def count_paths_per_hour(rows: DataFrame) -> DataFrame:
    """Requests per wall-clock hour and exact path."""
    return common.in_windows(rows, "1 hour").groupBy("date", "window_start", "path").agg(_requests())


def top_paths_hourly_result(spark: SparkSession, run_path: str, k: int = 10) -> DataFrame:
    counts = _summed(common.read_counts(spark, run_path, PATH_HOURS), "window_start", "path")
    w = Window.partitionBy("window_start").orderBy(F.desc("requests"), F.asc("path"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "path", "requests")
    )


def count_errors_per_5min(rows: DataFrame) -> DataFrame:
    """Requests and errors (status 400-599) per five-minute window."""
    errors = F.count_if(F.col("status").between(400, 599)).alias("errors")
    return common.in_windows(rows, "5 minutes").groupBy("date", "window_start").agg(_requests(), errors)


def error_spikes(counts: DataFrame, min_requests: int = 20, share: float = 0.2) -> DataFrame:
    """Windows with at least ``min_requests`` of which more than ``share`` are errors."""
    windows = counts.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return windows.withColumn("error_share", F.col("errors") / F.col("requests")).where(
        (F.col("requests") >= min_requests) & (F.col("error_share") > share)
    )


def error_spikes_result(spark: SparkSession, run_path: str) -> DataFrame:
    return error_spikes(common.read_counts(spark, run_path, ERROR_WINDOWS))


# Reference SQL (DuckDB) for the final results, over ``access_lines``.
KEPT_ROWS_SQL = PARSED_LINES_SQL + """
, kept AS (
  SELECT * FROM parsed
  WHERE time IS NOT NULL
    AND epoch_us(received_at) - (CAST(epoch(time) AS BIGINT) - offset_seconds) * 1000000
        <= CAST(6 * 3600 AS BIGINT) * 1000000
)
"""

STREAM_NOT_FOUND_PER_HOUR_SQL = KEPT_ROWS_SQL + """
SELECT date_trunc('hour', time) AS window_start, count(*) AS requests
FROM kept WHERE status = 404 GROUP BY 1
"""

STREAM_STATUS_PER_5MIN_SQL = KEPT_ROWS_SQL + """
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       count(*) AS requests
FROM kept GROUP BY 1, 2
"""

STREAM_ERROR_SPIKE_ALERTS_SQL = KEPT_ROWS_SQL + """
SELECT window_start, requests, errors, errors / requests AS error_share FROM (
  SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors
  FROM kept GROUP BY 1)
WHERE requests >= 20 AND errors / requests > 0.2
"""

STREAM_DAILY_UNIQUE_HOSTS_SQL = KEPT_ROWS_SQL + """
SELECT CAST(time AS DATE) AS date, count(DISTINCT host) AS hosts FROM kept GROUP BY 1
"""

STREAM_TOP_PATHS_HOURLY_SQL = KEPT_ROWS_SQL + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, path, requests FROM (
  SELECT window_start, path, requests,
         row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, path) AS rank
  FROM (SELECT date_trunc('hour', time) AS window_start, path, count(*) AS requests
        FROM kept GROUP BY 1, 2))
WHERE rank <= 10
"""

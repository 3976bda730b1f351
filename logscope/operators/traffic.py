"""Traffic reports over the request log.

``log`` is the output of :func:`logscope.operators.ingest.build_access_log`:
``host, path, status, content_size, time``. Every report is one aggregation
built from Spark built-ins: partial aggregation runs before each shuffle, so a
host or path that carries a large share of all requests collapses to one row
per task before it is exchanged. Top-k reports plan as
``TakeOrderedAndProject`` and never sort the whole table.

Day buckets follow ``grain``: ``'day_of_month'`` (1 to 31, so the same day
number in different months is one group) or ``'date'`` (calendar date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators.ingest import PARSED_LINES_SQL

GRAINS = ("day_of_month", "date")


def day_bucket(grain: str = "day_of_month") -> Column:
    """The day of a request: day of month (``int``) or calendar ``date``."""
    if grain == "day_of_month":
        return F.dayofmonth("time")
    if grain == "date":
        return F.to_date("time")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def request_count(df: DataFrame) -> DataFrame:
    """``requests``: the number of rows (0 on no rows)."""
    return df.agg(F.count(F.lit(1)).alias("requests"))


def content_size_summary(log: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum size."""
    return log.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("content_size").alias("mean"),
        F.stddev_samp("content_size").alias("stddev"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )


def content_size_stats(log: DataFrame) -> DataFrame:
    """Minimum, mean and maximum response size; filled zeros count."""
    return log.agg(
        F.min("content_size").alias("min_size"),
        F.avg("content_size").alias("avg_size"),
        F.max("content_size").alias("max_size"),
    )


def status_counts(log: DataFrame) -> DataFrame:
    """Requests per status (NULL is a group), ascending by status."""
    return (
        log.groupBy("status")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("status").asc_nulls_first())
    )


def status_code_count(log: DataFrame) -> DataFrame:
    """Number of distinct statuses, NULL counting as one group."""
    return log.select("status").distinct().agg(F.count(F.lit(1)).alias("statuses"))


def status_log_counts(log: DataFrame) -> DataFrame:
    """Requests per status and the natural logarithm of each count."""
    return status_counts(log).withColumn("log_requests", F.ln("requests"))


def host_counts(log: DataFrame) -> DataFrame:
    """Requests per exact host text."""
    return log.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def frequent_hosts(log: DataFrame, more_than: int = 10) -> DataFrame:
    """Hosts with strictly more than ``more_than`` requests."""
    return host_counts(log).where(F.col("requests") > more_than).select("host")


def _counts_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))


def _most_first(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc("requests"), F.asc(key))


def path_counts(log: DataFrame) -> DataFrame:
    """Requests per exact path (``''`` included), most requested first."""
    return _most_first(_counts_by(log, "path"), "path")


def non_ok_path_counts(log: DataFrame) -> DataFrame:
    """Requests per path among statuses other than 200 (NULL excluded)."""
    return _most_first(_counts_by(log.where(F.col("status") != 200), "path"), "path")


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with most ``requests``; ties by ``key`` ascending."""
    return counts.orderBy(F.desc("requests"), F.asc(key)).limit(k)


def top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths."""
    return top_k(_counts_by(log, "path"), "path", k)


def top_non_ok_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` paths with the most non-200 responses."""
    return top_k(_counts_by(log.where(F.col("status") != 200), "path"), "path", k)


def path_rank_curve(log: DataFrame, k: int = 1000) -> DataFrame:
    """Hits by popularity rank (from 1) for the ``k`` most requested paths.

    Ranks are numbered after the top-k cut, so the single-partition window
    only ever sees ``k`` rows.
    """
    top = top_paths(log, k)
    w = Window.orderBy(F.desc("requests"), F.asc("path"))
    return top.select(F.row_number().over(w).alias("rank"), "path", "requests")


def unique_host_count(log: DataFrame) -> DataFrame:
    """Exact number of distinct host texts."""
    return log.agg(F.count_distinct("host").alias("hosts"))


def host_day_pairs(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Each request's host and day; duplicates stay."""
    return log.select("host", day_bucket(grain).alias("day"))


def daily_unique_hosts(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Exact distinct hosts per day, ordered by day."""
    return (
        log.groupBy(day_bucket(grain).alias("day"))
        .agg(F.count_distinct("host").alias("hosts"))
        .orderBy("day")
    )


def daily_requests(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Requests per day, ordered by day."""
    return (
        log.groupBy(day_bucket(grain).alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("day")
    )


def avg_daily_requests_per_host(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """Requests per distinct host for each day, and that ratio truncated.

    One scan and one aggregation replace joining daily requests with daily
    distinct hosts: both come from the same rows and the same days.
    """
    ratio = F.col("requests") / F.col("hosts")
    return (
        log.groupBy(day_bucket(grain).alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))
        .select(
            "day",
            ratio.alias("avg_reqs_per_host_per_day"),
            ratio.cast("int").alias("avg_requests"),
        )
        .orderBy("day")
    )


def daily_traffic_summary(log: DataFrame) -> DataFrame:
    """Per calendar date: requests, distinct hosts, bytes, 404s, 5xx, ratio."""
    return (
        log.groupBy(F.to_date("time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("host").alias("hosts"),
            F.sum("content_size").alias("bytes"),
            F.count_if(F.col("status") == 404).alias("not_found"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        )
        .withColumn("reqs_per_host", F.col("requests") / F.col("hosts"))
        .orderBy("date")
    )


def hourly_status_classes(log: DataFrame) -> DataFrame:
    """Requests per date, hour and status class (``'1xx'``..``'5xx'``, ``'other'``)."""
    return (
        log.groupBy(
            F.to_date("time").alias("date"),
            F.hour("time").alias("hour"),
            clf.status_class("status").alias("status_class"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("date", "hour", "status_class")
    )


def path_error_rates(log: DataFrame) -> DataFrame:
    """Per path: requests, 4xx, 5xx and the share of both among requests."""
    return (
        log.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        )
        .withColumn(
            "error_share",
            (F.col("client_errors") + F.col("server_errors")) / F.col("requests"),
        )
    )


def host_activity_profile(log: DataFrame) -> DataFrame:
    """Per host: volume, distinct paths, bytes, 404s, first/last time, dates.

    Rows are first reduced to one per (host, path, date); the two distinct
    counts then expand only those rows, not every request.
    """
    per_key = log.groupBy("host", "path", F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("content_size").alias("bytes"),
        F.count_if(F.col("status") == 404).alias("nf"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    return per_key.groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.sum("bytes").alias("bytes"),
        F.sum("nf").alias("not_found"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("date").alias("active_dates"),
    )


def top_paths_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths of each calendar date, ranked from 1.

    The rank filter lets Spark cut each date's candidates to ``k`` before the
    window's shuffle (window group limit).
    """
    counts = log.groupBy(F.to_date("time").alias("date"), "path").agg(
        F.count(F.lit(1)).alias("requests")
    )
    w = Window.partitionBy("date").orderBy(F.desc("requests"), F.asc("path"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "path", "requests")
    )


def bytes_by_file_type(log: DataFrame) -> DataFrame:
    """Requests and bytes per lower-cased file extension of the path."""
    return log.groupBy(clf.file_extension("path").alias("extension")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").alias("bytes"),
    )


def largest_responses(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest responses; ties by time, host, then path."""
    return log.orderBy(
        F.desc("content_size"), F.asc("time"), F.asc("host"), F.asc("path")
    ).limit(k).select("host", "path", "status", "content_size", "time")


# Reference SQL (DuckDB) over the table ``access_lines``, used to check the
# reports above; each appends one SELECT to the shared parse.
REQUEST_COUNT_SQL = PARSED_LINES_SQL + "SELECT count(*) AS requests FROM log"

CONTENT_SIZE_SUMMARY_SQL = PARSED_LINES_SQL + """
SELECT count(*) AS n, avg(content_size) AS mean, stddev_samp(content_size) AS stddev,
       min(content_size) AS min_size, max(content_size) AS max_size FROM log
"""

CONTENT_SIZE_STATS_SQL = PARSED_LINES_SQL + """
SELECT min(content_size) AS min_size, avg(content_size) AS avg_size, max(content_size) AS max_size
FROM log
"""

STATUS_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT status, count(*) AS requests FROM log GROUP BY status ORDER BY status NULLS FIRST
"""

STATUS_CODE_COUNT_SQL = PARSED_LINES_SQL + """
SELECT count(*) AS statuses FROM (SELECT DISTINCT status FROM log)
"""

STATUS_LOG_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT status, count(*) AS requests, ln(count(*)) AS log_requests
FROM log GROUP BY status ORDER BY status NULLS FIRST
"""

HOST_COUNTS_SQL = PARSED_LINES_SQL + "SELECT host, count(*) AS requests FROM log GROUP BY host"

FREQUENT_HOSTS_SQL = PARSED_LINES_SQL + "SELECT host FROM log GROUP BY host HAVING count(*) > 10"

PATH_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests FROM log GROUP BY path ORDER BY requests DESC, path
"""

NON_OK_PATH_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests FROM log WHERE status <> 200
GROUP BY path ORDER BY requests DESC, path
"""

UNIQUE_HOST_COUNT_SQL = PARSED_LINES_SQL + "SELECT count(DISTINCT host) AS hosts FROM log"

HOST_DAY_PAIRS_SQL = PARSED_LINES_SQL + """
SELECT host, CAST(dayofmonth(time) AS INTEGER) AS day FROM log
"""

DAILY_UNIQUE_HOSTS_SQL = PARSED_LINES_SQL + """
SELECT CAST(dayofmonth(time) AS INTEGER) AS day, count(DISTINCT host) AS hosts
FROM log GROUP BY 1 ORDER BY 1
"""

DAILY_REQUESTS_SQL = PARSED_LINES_SQL + """
SELECT CAST(dayofmonth(time) AS INTEGER) AS day, count(*) AS requests FROM log GROUP BY 1 ORDER BY 1
"""

AVG_DAILY_REQUESTS_PER_HOST_SQL = PARSED_LINES_SQL + """
SELECT day, r AS avg_reqs_per_host_per_day, CAST(floor(r) AS INTEGER) AS avg_requests
FROM (SELECT CAST(dayofmonth(time) AS INTEGER) AS day, count(*) / count(DISTINCT host) AS r
      FROM log GROUP BY 1)
ORDER BY day
"""

TOP_PATHS_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests FROM log GROUP BY path ORDER BY requests DESC, path LIMIT 10
"""

PATH_RANK_CURVE_SQL = PARSED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM (SELECT path, count(*) AS requests FROM log GROUP BY path
      ORDER BY requests DESC, path LIMIT 1000)
"""

TOP_NON_OK_PATHS_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests FROM log WHERE status <> 200
GROUP BY path ORDER BY requests DESC, path LIMIT 10
"""

DAILY_TRAFFIC_SUMMARY_SQL = PARSED_LINES_SQL + """
SELECT CAST(time AS DATE) AS date, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(content_size) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) / count(DISTINCT host) AS reqs_per_host
FROM log GROUP BY 1 ORDER BY 1
"""

HOURLY_STATUS_CLASSES_SQL = PARSED_LINES_SQL + """
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
            ELSE 'other' END AS status_class,
       count(*) AS requests
FROM log GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

PATH_ERROR_RATES_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_share
FROM log GROUP BY path
"""

HOST_ACTIVITY_PROFILE_SQL = PARSED_LINES_SQL + """
SELECT host, count(*) AS requests, count(DISTINCT path) AS distinct_paths,
       CAST(sum(content_size) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status = 404) AS not_found,
       min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT CAST(time AS DATE)) AS active_dates
FROM log GROUP BY host
"""

TOP_PATHS_PER_DAY_SQL = PARSED_LINES_SQL + """
SELECT date, CAST(rank AS INTEGER) AS rank, path, requests FROM (
  SELECT date, path, requests,
         row_number() OVER (PARTITION BY date ORDER BY requests DESC, path) AS rank
  FROM (SELECT CAST(time AS DATE) AS date, path, count(*) AS requests FROM log GROUP BY 1, 2))
WHERE rank <= 10
"""

BYTES_BY_FILE_TYPE_SQL = PARSED_LINES_SQL + """
SELECT CASE WHEN contains(seg, '.') THEN lower(split_part(seg, '.', -1)) ELSE '' END AS extension,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM (SELECT split_part(split_part(path, '?', 1), '/', -1) AS seg, content_size FROM log)
GROUP BY 1
"""

LARGEST_RESPONSES_SQL = PARSED_LINES_SQL + """
SELECT host, path, status, content_size, time FROM log
ORDER BY content_size DESC, time, host, path LIMIT 20
"""

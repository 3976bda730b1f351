"""Reports on requests answered with 404 (not found).

All of them start from :func:`not_found_requests`, a filter on the request
log, and reuse the traffic operators for counting and ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators import traffic
from logscope.operators.ingest import PARSED_LINES_SQL


def not_found_requests(log: DataFrame, status: int = 404) -> DataFrame:
    """Log rows whose status is ``status``; NULL status is never selected."""
    return log.where(F.col("status") == status)


def distinct_not_found_paths(log: DataFrame) -> DataFrame:
    """Distinct paths (``''`` included) answered with 404."""
    return not_found_requests(log).select("path").distinct()


def not_found_by_day(log: DataFrame, grain: str = "day_of_month") -> DataFrame:
    """404s per day, ordered by day; days without 404s are absent."""
    return traffic.daily_requests(not_found_requests(log), grain)


def not_found_by_hour(log: DataFrame) -> DataFrame:
    """404s per wall-clock hour (0-23) pooled over all days, ordered by hour."""
    return (
        not_found_requests(log)
        .groupBy(F.hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("hour")
    )


def top_not_found_paths(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths with the most 404s; ties by path ascending."""
    return traffic.top_paths(not_found_requests(log), k)


def top_not_found_hosts(log: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` hosts with the most 404s; ties by host ascending."""
    return traffic.top_k(traffic.host_counts(not_found_requests(log)), "host", k)


def top_not_found_days(log: DataFrame, grain: str = "day_of_month", k: int = 5) -> DataFrame:
    """The ``k`` days with the most 404s; ties by the smaller day."""
    by_day = not_found_requests(log).groupBy(traffic.day_bucket(grain).alias("day")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return traffic.top_k(by_day, "day", k)


def sample_not_found_paths(log: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` distinct 404 paths in code-point order (``''`` first)."""
    return distinct_not_found_paths(log).orderBy("path").limit(n)


def not_found_spike_hours(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(date, hour) cells whose 404 count is far above that hour's usual count.

    For every date with log rows and every hour 0-23, ``c`` is the number of
    404s (0 when none). Per hour of day, ``m`` and ``s`` are the mean and
    population standard deviation of ``c`` over the dates. A cell is a spike
    when ``s > 0`` and ``(c - m) / s > threshold``. All of it is derived from
    one count per date and hour, which grows with the calendar, not the data.
    """
    per_hour = log.groupBy(F.to_date("time").alias("date"), F.hour("time").alias("hour")).agg(
        F.count_if(F.col("status") == 404).alias("n")
    )
    by_date = per_hour.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("found"))
    cells = by_date.select("date", "found", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "date", "hour", F.coalesce(F.try_element_at("found", F.col("hour")), F.lit(0)).alias("not_found")
    )
    dates = Window.partitionBy("hour")
    mean, deviation = F.avg("not_found").over(dates), F.stddev_pop("not_found").over(dates)
    return (
        cells.select("*", mean.alias("m"), deviation.alias("s"))
        .where(F.col("s") > 0)
        .select("date", "hour", "not_found", ((F.col("not_found") - F.col("m")) / F.col("s")).alias("z"))
        .where(F.col("z") > threshold)
        .orderBy("date", "hour")
    )


# Reference SQL (DuckDB) over the table ``access_lines``.
NOT_FOUND_REQUESTS_SQL = PARSED_LINES_SQL + "SELECT * FROM log WHERE status = 404"

DISTINCT_NOT_FOUND_PATHS_SQL = PARSED_LINES_SQL + "SELECT DISTINCT path FROM log WHERE status = 404"

NOT_FOUND_BY_DAY_SQL = PARSED_LINES_SQL + """
SELECT CAST(dayofmonth(time) AS INTEGER) AS day, count(*) AS requests
FROM log WHERE status = 404 GROUP BY 1 ORDER BY 1
"""

NOT_FOUND_BY_HOUR_SQL = PARSED_LINES_SQL + """
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS requests
FROM log WHERE status = 404 GROUP BY 1 ORDER BY 1
"""

TOP_NOT_FOUND_PATHS_SQL = PARSED_LINES_SQL + """
SELECT path, count(*) AS requests FROM log WHERE status = 404
GROUP BY path ORDER BY requests DESC, path LIMIT 20
"""

TOP_NOT_FOUND_HOSTS_SQL = PARSED_LINES_SQL + """
SELECT host, count(*) AS requests FROM log WHERE status = 404
GROUP BY host ORDER BY requests DESC, host LIMIT 25
"""

TOP_NOT_FOUND_DAYS_SQL = PARSED_LINES_SQL + """
SELECT CAST(dayofmonth(time) AS INTEGER) AS day, count(*) AS requests FROM log WHERE status = 404
GROUP BY 1 ORDER BY requests DESC, day LIMIT 5
"""

SAMPLE_NOT_FOUND_PATHS_SQL = PARSED_LINES_SQL + """
SELECT DISTINCT path FROM log WHERE status = 404 ORDER BY path LIMIT 40
"""

NOT_FOUND_SPIKE_HOURS_SQL = PARSED_LINES_SQL + """
, dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM log)
, grid AS (SELECT date, CAST(h AS INTEGER) AS hour FROM dates, range(24) t(h))
, counts AS (SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS c
             FROM log WHERE status = 404 GROUP BY 1, 2)
, cells AS (SELECT g.date, g.hour, coalesce(c.c, 0) AS not_found
            FROM grid g LEFT JOIN counts c USING (date, hour))
, stats AS (SELECT hour, avg(not_found) AS m, stddev_pop(not_found) AS s FROM cells GROUP BY hour)
SELECT date, hour, not_found, (not_found - m) / s AS z
FROM cells JOIN stats USING (hour)
WHERE s > 0 AND (not_found - m) / s > 3
ORDER BY date, hour
"""

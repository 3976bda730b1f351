"""Capacity planning: forecast hourly request volume.

The hourly series has one row per hour of the log's span, so it grows with
the calendar, not with the data; every step is still a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest
from logscope.operators.ingest import PARSED_LINES_SQL

HOURS_PER_WEEK = 168


def dated_near_receipt(lines: DataFrame, days_late: int | None = 30) -> DataFrame:
    """Log rows whose time fits the time of their receipt.

    A row dated more than a day after it was received comes from a wrong clock,
    and so, most likely, does one dated over ``days_late`` days before. Old logs
    that were received late need a higher limit, or None.
    """
    instant, received = clf.instant_epoch_seconds("time", "offset_seconds"), F.unix_seconds("received_at")
    rows = ingest.log_rows(lines).where(instant <= received + 86400)
    if days_late is not None:
        rows = rows.where(instant >= received - days_late * 86400)
    return rows.select(*ingest.LOG_FIELDS)


def hourly_requests(log: DataFrame) -> DataFrame:
    """Requests per wall-clock hour over the log's whole span, gaps as 0.

    A gap is cut into months before its hours are listed, so that even one of
    thousands of years, as a wrong clock may leave, fits into memory.
    """
    counts = log.groupBy(F.date_trunc("hour", "time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    # Each counted hour also yields the empty hours up to the next counted one.
    hour, month = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 MONTH")
    following = F.lead("hour_start").over(Window.orderBy("hour_start"))
    until = F.coalesce(following - hour, F.col("hour_start"))
    months = counts.select("*", until.alias("until")).select(
        F.col("hour_start").alias("counted"), "requests", "until",
        F.explode(F.sequence(F.date_trunc("month", "hour_start"), "until", month)).alias("month"),
    )
    inside = F.sequence(F.greatest("counted", "month"), F.least("until", F.col("month") + month - hour), hour)
    hours = months.select("counted", "requests", F.explode(inside).alias("hour_start"))
    requests = F.when(F.col("hour_start") == F.col("counted"), F.col("requests")).otherwise(0)
    return hours.select("hour_start", requests.alias("requests"))


def request_volume_forecast(series: DataFrame, horizon_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Forecast hourly requests for the ``horizon_hours`` after ``series`` ends.

    ``series`` comes from :func:`hourly_requests`; store it first, as it is
    read twice. Seasonal-median model: the forecast for an hour is the median
    of the counts at the same hour of the week over the whole series, which
    keeps the weekly and daily cycle and ignores one-off outages or spikes.
    ``low`` and ``high`` are the smallest and largest of those counts.
    """
    last = series.agg(F.max("hour_start").alias("last"))
    slot = (F.dayofweek("hour_start") - 1) * 24 + F.hour("hour_start")
    profile = series.groupBy(slot.alias("slot")).agg(
        F.median("requests").alias("forecast"),
        F.min("requests").alias("low"),
        F.max("requests").alias("high"),
        F.count(F.lit(1)).alias("weeks_seen"),
    )
    future = last.select(
        F.explode(
            F.sequence(
                F.col("last") + F.expr("INTERVAL 1 HOUR"),
                F.col("last") + F.make_dt_interval(F.lit(0), F.lit(horizon_hours)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    )
    return (
        future.withColumn("slot", slot)
        .join(profile, "slot", "left")
        .select(
            "hour_start",
            F.coalesce("forecast", F.lit(0.0)).alias("forecast_requests"),
            F.coalesce("low", F.lit(0)).cast("bigint").alias("low"),
            F.coalesce("high", F.lit(0)).cast("bigint").alias("high"),
        )
        .orderBy("hour_start")
    )



# Reference SQL (DuckDB) for the hourly series, over ``access_lines``.
HOURLY_REQUEST_SERIES_SQL = PARSED_LINES_SQL + """
, hours AS (
  SELECT unnest(generate_series(min(date_trunc('hour', time)), max(date_trunc('hour', time)),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM log
), counts AS (SELECT date_trunc('hour', time) AS hour_start, count(*) AS requests FROM log GROUP BY 1)
SELECT h.hour_start, coalesce(c.requests, 0) AS requests
FROM hours h LEFT JOIN counts c USING (hour_start)
"""

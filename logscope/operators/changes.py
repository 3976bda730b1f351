"""When hosts come back, and when the error rate of a path changed for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest
from logscope.operators.ingest import ALL_PARSED_LINES_SQL

#: Score from which a change of the error rate is no accident.
SHIFT_SCORE = 30


def first_two_dates(lines: DataFrame) -> DataFrame:
    """``first, second, last, hosts``: how many hosts came first and again on which dates.

    ``second`` is NULL for hosts seen on one date only; ``last`` is the last date
    of all. Rows dated more than a day after their receipt come from a wrong
    clock and are left out. The result has at most one row for every two dates.
    """
    instant = clf.instant_epoch_seconds("time", "offset_seconds")
    rows = ingest.log_rows(lines).where(instant <= F.unix_seconds("received_at") + 86400)
    seen = rows.select("host", F.to_date("time").alias("date")).distinct()
    dates = seen.groupBy("host").agg(F.array_sort(F.collect_set("date")).alias("dates"))
    counts = dates.groupBy(F.get("dates", F.lit(0)).alias("first"), F.get("dates", F.lit(1)).alias("second")).agg(
        F.count("*").alias("hosts"), F.max(F.element_at("dates", -1)).alias("latest")
    )
    return counts.select("first", "second", F.max("latest").over(Window.partitionBy()).alias("last"), "hosts")


def host_return_times(dates: DataFrame) -> DataFrame:
    """The chance that a new host returns within so many days.

    ``dates`` comes from :func:`first_two_dates`. For each number of days after
    which hosts return, ``at_risk`` counts the hosts that hadn't returned before
    and whose first date is long enough ago for the log to show it, and
    ``returned`` those that do so then. ``return_share`` is the Kaplan-Meier
    estimate, in which hosts count for as long as the log follows them.
    """
    hosts = dates.select(
        F.date_diff("second", "first").alias("gap"), F.date_diff("last", "first").alias("followed"), "hosts"
    )
    days = hosts.where("gap is not null").groupBy(F.col("gap").alias("days")).agg(F.sum("hosts").alias("returned"))
    # Both sides have a few rows for each date of the calendar.
    waiting = (F.col("gap").isNull() | (F.col("gap") >= F.col("days"))) & (F.col("followed") >= F.col("days"))
    counted = days.join(hosts, waiting).groupBy("days", "returned").agg(F.sum("hosts").alias("at_risk"))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return counted.select("days", "at_risk", "returned", (1 - stayed_away).alias("return_share"))


def hourly_errors(lines: DataFrame) -> DataFrame:
    """``path, hour, requests, errors`` for every path and hour (UTC) with log rows."""
    hour = F.floor(clf.instant_epoch_seconds("time", "offset_seconds") / 3600) * 3600
    return (
        ingest.log_rows(lines)
        .groupBy("path", F.timestamp_seconds(hour).alias("hour"))
        .agg(F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"))
    )


def _log_likelihood(errors: Column, requests: Column) -> Column:
    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / requests)).otherwise(0.0)

    return part(errors) + part(requests - errors)


def error_rate_shifts(hourly: DataFrame, least_score: float = SHIFT_SCORE) -> DataFrame:
    """The hour at which each path's error rate changed most.

    ``hourly`` comes from :func:`hourly_errors`. A path's hours are cut in two
    where separate error rates explain its requests best, by the likelihood
    ratio. ``is_shift`` says whether that is more than chance would bring about.
    Paths without errors, with errors alone or with a single hour are left out.
    A path has one row per hour, however much traffic it gets.
    """
    whole = Window.partitionBy("path")
    before = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = hourly.select(
        "path",
        "hour",
        F.sum("requests").over(before).alias("requests_before"),
        F.sum("errors").over(before).alias("errors_before"),
        F.sum("requests").over(whole).alias("all_requests"),
        F.sum("errors").over(whole).alias("all_errors"),
    ).where("requests_before is not null and all_errors > 0 and all_errors < all_requests")
    after = F.col("all_errors") - F.col("errors_before"), F.col("all_requests") - F.col("requests_before")
    score = 2 * (
        _log_likelihood(F.col("errors_before"), F.col("requests_before"))
        + _log_likelihood(*after)
        - _log_likelihood(F.col("all_errors"), F.col("all_requests"))
    )
    rates = F.struct(
        "hour",
        (F.col("errors_before") / F.col("requests_before")).alias("rate_before"),
        (after[0] / after[1]).alias("rate_after"),
        "score",
    )
    scored = sums.withColumn("score", score).withColumn("most", F.max("score").over(whole))
    best = scored.where("score >= most - 0.000001").groupBy("path").agg(F.min(rates).alias("best"))
    return best.select(
        "path",
        F.col("best.hour").alias("shift_hour"),
        "best.rate_before",
        "best.rate_after",
        F.round("best.score", 4).alias("score"),
        (F.col("best.score") >= least_score).alias("is_shift"),
    )


# Reference SQL (DuckDB) over ``access_lines`` and ``edge_lines``.
HOST_RETURN_TIMES_SQL = ALL_PARSED_LINES_SQL + """
, seen AS (
  SELECT DISTINCT host, CAST(time AS DATE) AS date FROM parsed
  WHERE time IS NOT NULL AND epoch(time) - offset_seconds <= floor(epoch(received_at)) + 86400
), hosts AS (
  SELECT list_sort(list(date)) AS dates, dates[2] - dates[1] AS gap, (SELECT max(date) FROM seen) - dates[1] AS followed
  FROM seen GROUP BY host
), days AS (SELECT gap AS days, count(*) AS returned FROM hosts WHERE gap IS NOT NULL GROUP BY gap),
counted AS (
  SELECT days, returned, count(*) AS at_risk
  FROM days JOIN hosts ON (gap IS NULL OR gap >= days) AND followed >= days GROUP BY 1, 2
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS return_share
FROM counted
"""

ERROR_RATE_SHIFTS_SQL = ALL_PARSED_LINES_SQL + """
, hourly AS (
  SELECT path, date_trunc('hour', time - to_seconds(offset_seconds)) AS hour, count(*) AS n,
         count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS e
  FROM parsed WHERE time IS NOT NULL GROUP BY 1, 2
), sums AS (
  SELECT path, hour, sum(n) OVER w AS n1, sum(e) OVER w AS e1,
         sum(n) OVER (PARTITION BY path) AS n0, sum(e) OVER (PARTITION BY path) AS e0
  FROM hourly WINDOW w AS (PARTITION BY path ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), split AS (
  SELECT *, unnest([{'k': 1, 'n': n1, 'e': e1}, {'k': 1, 'n': n0 - n1, 'e': e0 - e1}, {'k': -1, 'n': n0, 'e': e0}], recursive := true)
  FROM sums WHERE n1 IS NOT NULL AND e0 > 0 AND e0 < n0
), scored AS (
  SELECT path, hour, any_value(e1 / n1) AS rate_before, any_value((e0 - e1) / (n0 - n1)) AS rate_after,
         2 * sum(k * (CASE WHEN e > 0 THEN e * ln(e / n) ELSE 0 END
                      + CASE WHEN n > e THEN (n - e) * ln((n - e) / n) ELSE 0 END)) AS score
  FROM split GROUP BY path, hour
), near AS (SELECT * FROM scored QUALIFY score >= max(score) OVER (PARTITION BY path) - 0.000001)
SELECT path, hour AT TIME ZONE 'UTC' AS shift_hour, rate_before, rate_after, round(score, 4) AS score, score >= 30 AS is_shift
FROM near QUALIFY row_number() OVER (PARTITION BY path ORDER BY hour) = 1
"""

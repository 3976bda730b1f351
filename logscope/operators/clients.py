"""What clients do over time: downloads, crawling, probing and return visits.

All reports treat hosts as exact text and start from parsed lines. A busy
proxy's requests are aggregated per time slice before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest, requests
from logscope.operators.ingest import ALL_PARSED_LINES_SQL

CRAWLER_WORDS = ["bot", "crawler", "spider"]


def slow_download_hosts(log: DataFrame, prefix: str = "/downloads/") -> DataFrame:
    """Per host, what it downloaded below ``prefix`` and the bytes per active hour.

    An active hour is a wall-clock hour with at least one download.
    """
    per_file = (
        log.where(F.col("path").startswith(prefix))
        .groupBy("host", "path", F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("bytes"))
    )
    hosts = per_file.groupBy("host").agg(
        F.sum("n").alias("downloads"),
        F.count_distinct("path").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("hour").alias("active_hours"),
    )
    return hosts.withColumn("bytes_per_hour", F.col("bytes") / F.col("active_hours"))


def crawler_politeness(lines: DataFrame) -> DataFrame:
    """How hard each self-declared crawler hits the site.

    A host is a crawler when any of its user agents names one; then all its
    requests count. ``peak_per_minute`` is its busiest clock minute.
    """
    rows = requests.with_referer_and_agent(requests.usable_requests(lines))
    minute = F.floor(clf.instant_epoch_seconds("time", "offset_seconds") / 60)
    per_minute = rows.groupBy("host", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.substring_index("path", "?", 1) == "/robots.txt").alias("robots"),
        F.count_if(F.col("status").between(400, 499)).alias("errors"),
        F.bool_or(F.col("agent").rlike("(?i)" + "|".join(CRAWLER_WORDS))).alias("crawler"),
    )
    hosts = per_minute.groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.max("n").alias("peak_per_minute"),
        F.sum("robots").alias("robots_fetches"),
        (F.sum("errors") / F.sum("n")).alias("client_error_share"),
        F.bool_or("crawler").alias("crawler"),
    )
    return hosts.where("crawler").drop("crawler")


def weekly_host_retention(log: DataFrame) -> DataFrame:
    """Share of the hosts first seen in a week that return in each later week."""
    weeks = log.select("host", F.trunc(F.to_date("time"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("host"))
    returns = (
        weeks.select(first.alias("cohort_week"), "week")
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("hosts"))).over(Window.partitionBy("cohort_week"))
    return returns.withColumn("share", F.col("hosts") / cohort)


def probe_hosts(lines: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Per host, the most different missing or forbidden paths tried in one window.

    A window starts at a failed request (403 or 404) and lasts
    ``window_seconds``. A path is in the window that starts at ``t`` exactly
    when its first failure at or after ``t`` lies in it. So a failure at ``s``
    adds one path to the windows starting after the path's previous failure
    and no more than the window's length before ``s``. Summing where these
    ranges begin and end gives the number of paths in every window. Ranges
    are cut at fixed time slices, so no task orders a host's whole history.
    """
    failed = requests.usable_requests(lines).where(F.col("status").isin(403, 404))
    at = clf.instant_epoch_seconds("time", "offset_seconds")
    tries = failed.groupBy("host", "path", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag("at").over(Window.partitionBy("host", "path").orderBy("at"))
    tries = tries.withColumn("previous", previous).withColumn(
        "since", F.greatest(F.col("previous") + 1, F.col("at") - (window_seconds - 1))
    )

    def slice_of(second):
        return F.floor(second / window_seconds)

    def event(time_slice, second, change, n, first):
        return F.struct(
            time_slice.alias("slice"),
            second.alias("second"),
            F.lit(change).alias("change"),
            n.cast("long").alias("n"),
            first.cast("long").alias("first"),
        )

    none = F.lit(0)
    start, end = slice_of(F.col("since")), slice_of(F.col("at"))
    events = F.array(
        event(start, F.col("since"), 1, none, none),
        event(end, F.col("at"), 0, F.col("n"), F.col("previous").isNull()),
        event(end, F.col("at") + 1, -1, none, none),
    )
    # A range that began in the slice before counts from this slice's start.
    carried = event(end, end * window_seconds, 1, none, none)
    changes = (
        tries.select("host", F.inline(F.when(start < end, F.array_append(events, carried)).otherwise(events)))
        .groupBy("host", "slice", "second")
        .agg(F.sum("change").alias("change"), F.sum("n").alias("n"), F.sum("first").alias("first"))
    )
    running = Window.partitionBy("host", "slice").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    windows = changes.withColumn("paths", F.sum("change").over(running)).where("n > 0")
    return windows.groupBy("host").agg(
        F.sum("n").alias("failed"),
        F.sum("first").alias("failed_paths"),
        F.max("paths").alias("peak_paths"),
        F.timestamp_seconds(F.max_by("second", F.struct("paths", -F.col("second")))).alias("peak_start"),
    )


def clock_skews(lines: DataFrame) -> DataFrame:
    """Lines ``n`` per server, date and ``skew``: microseconds from logged time to receipt."""
    micros = F.unix_micros("received_at") - 1_000_000 * clf.instant_epoch_seconds("time", "offset_seconds")
    return (
        ingest.log_rows(lines)
        .groupBy(clf.server_of("log_file").alias("server"), F.to_date("time").alias("date"), micros.alias("skew"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def server_clock_skew(skews: DataFrame, quantiles=(0.25, 0.5, 0.75), by=("server", "date")) -> DataFrame:
    """Per server and date, or other columns ``by``, how long after its logged time a line was received.

    ``skews`` comes from :func:`clock_skews`; store it first, as it is read
    twice. Negative skews come from clocks that run ahead. Quantiles are exact values
    of the data: the smallest skew that the given share of lines don't exceed.
    Lines are counted per whole second first; only the seconds that hold a
    quantile are looked at more closely, so no task sorts a server's lines.
    """
    day = list(by)
    skews = skews.withColumn("second", F.floor(F.col("skew") / 1_000_000))
    seconds = skews.groupBy(*day, "second").agg(
        F.sum("n").alias("n"), F.min("skew").alias("low"), F.max("skew").alias("high")
    )
    whole = Window.partitionBy(*day)
    seconds = seconds.select(
        *day,
        "second",
        F.sum("n").over(whole).alias("lines"),
        F.min("low").over(whole).alias("min"),
        F.max("high").over(whole).alias("max"),
        (F.sum("n").over(whole.orderBy("second")) - F.col("n")).alias("before"),
        "n",
    )
    ranks = F.array(*[F.ceil(F.lit(q) * F.col("lines")) for q in quantiles])
    wanted = seconds.select("*", F.posexplode(ranks).alias("quantile", "rank")).where(
        (F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n"))
    )
    inside = Window.partitionBy(*day, "second").orderBy("skew")
    near = skews.join(wanted.select(*day, "second"), [*day, "second"], "left_semi")
    counted = near.select(*day, "second", "skew", F.sum("n").over(inside).alias("up_to"))
    found = counted.join(wanted.drop("n"), [*day, "second"]).where(
        F.col("before") + F.col("up_to") >= F.col("rank")
    )

    def in_seconds(skew):
        return skew / 1_000_000

    return found.groupBy(*day).agg(
        F.first("lines").alias("lines"),
        in_seconds(F.first("min")).alias("min_seconds"),
        *[
            in_seconds(F.min(F.when(F.col("quantile") == i, F.col("skew")))).alias(name)
            for i, name in enumerate(_quantile_names(quantiles))
        ],
        in_seconds(F.first("max")).alias("max_seconds"),
    )


def _quantile_names(quantiles) -> list[str]:
    return ["median_seconds" if q == 0.5 else f"q{round(100 * q)}_seconds" for q in quantiles]


# Reference SQL (DuckDB) over the tables ``access_lines`` and ``edge_lines``.
SLOW_DOWNLOAD_HOSTS_SQL = ALL_PARSED_LINES_SQL + """
SELECT host, count(*) AS downloads, count(DISTINCT path) AS files,
       CAST(sum(content_size) AS BIGINT) AS bytes,
       count(DISTINCT date_trunc('hour', time)) AS active_hours, sum(content_size) / active_hours AS bytes_per_hour
FROM log WHERE starts_with(path, '/downloads/') GROUP BY host
"""

CRAWLER_POLITENESS_SQL = ALL_PARSED_LINES_SQL + f"""
, minutes AS (
  SELECT host, epoch(time) - offset_seconds AS instant, path, status,
         regexp_extract(value, '{requests.COMBINED_TAIL_PATTERN_SQL}', 2) AS agent
  FROM parsed WHERE time IS NOT NULL
), per_minute AS (
  SELECT host, floor(instant / 60) AS minute, count(*) AS n,
         count(*) FILTER (WHERE split_part(path, '?', 1) = '/robots.txt') AS robots,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors,
         bool_or(regexp_matches(lower(agent), 'bot|crawler|spider')) AS crawler
  FROM minutes GROUP BY 1, 2
)
SELECT host, CAST(sum(n) AS BIGINT) AS requests, max(n) AS peak_per_minute,
       CAST(sum(robots) AS BIGINT) AS robots_fetches, sum(errors) / sum(n) AS client_error_share
FROM per_minute GROUP BY host HAVING bool_or(crawler)
"""

WEEKLY_HOST_RETENTION_SQL = ALL_PARSED_LINES_SQL + """
, weeks AS (SELECT DISTINCT host, CAST(date_trunc('week', time) AS DATE) AS week FROM log),
cohorts AS (SELECT host, min(week) AS cohort_week FROM weeks GROUP BY host),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS hosts,
       count(*) / any_value(size) AS share
FROM weeks JOIN cohorts USING (host) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

PROBE_HOSTS_SQL = ALL_PARSED_LINES_SQL + """
, failed AS (
  SELECT host, path, CAST(epoch(time) - offset_seconds AS BIGINT) AS instant
  FROM parsed WHERE time IS NOT NULL AND status IN (403, 404)
), windows AS (
  SELECT a.host, a.instant, count(DISTINCT b.path) AS paths
  FROM (SELECT DISTINCT host, instant FROM failed) a
  JOIN (SELECT DISTINCT * FROM failed) b ON a.host = b.host AND b.instant >= a.instant AND b.instant < a.instant + 600
  GROUP BY 1, 2
), peaks AS (
  SELECT host, max(paths) AS peak_paths, arg_min(instant, (-paths, instant)) AS peak_at FROM windows GROUP BY host
)
SELECT host, count(*) AS failed, count(DISTINCT path) AS failed_paths,
       any_value(peak_paths) AS peak_paths, to_timestamp(any_value(peak_at)) AS peak_start
FROM failed JOIN peaks USING (host) GROUP BY host
"""

SERVER_CLOCK_SKEW_SQL = ALL_PARSED_LINES_SQL + """
, skews AS (
  SELECT split_part(log_file, '/', 1) AS server, CAST(time AS DATE) AS date,
         (epoch_us(received_at) - epoch_us(time) + 1000000 * CAST(offset_seconds AS BIGINT)) / 1000000 AS skew
  FROM parsed WHERE time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server, date ORDER BY skew) AS place,
         count(*) OVER (PARTITION BY server, date) AS lines
  FROM skews
)
SELECT server, date, count(*) AS lines, min(skew) AS min_seconds,
       min(skew) FILTER (WHERE place >= 0.25 * lines) AS q25_seconds,
       min(skew) FILTER (WHERE place >= 0.5 * lines) AS median_seconds,
       min(skew) FILTER (WHERE place >= 0.75 * lines) AS q75_seconds, max(skew) AS max_seconds
FROM ranked GROUP BY server, date
"""

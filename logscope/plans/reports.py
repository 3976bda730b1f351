"""Whole analysis runs: parse once, then produce many reports from one log.

The request log should be a stored table: every report is a separate
aggregation that reads only the columns it needs, written as its own Parquet
table under an output folder. The returned DataFrame lists the reports with
their row counts and locations.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import not_found, traffic
from logscope.operators.ingest import PARSED_LINES_SQL

Report = Callable[[DataFrame], DataFrame]

NOT_FOUND_REPORTS: dict[str, Report] = {
    "not_found_count": traffic.request_count,
    "distinct_not_found_paths": not_found.distinct_not_found_paths,
    "sample_not_found_paths": not_found.sample_not_found_paths,
    "top_not_found_paths": not_found.top_not_found_paths,
    "top_not_found_hosts": not_found.top_not_found_hosts,
    "not_found_by_day": not_found.not_found_by_day,
    "top_not_found_days": not_found.top_not_found_days,
    "not_found_by_hour": not_found.not_found_by_hour,
}

TRAFFIC_REPORTS: dict[str, Report] = {
    "request_count": traffic.request_count,
    "content_size_summary": traffic.content_size_summary,
    "content_size_stats": traffic.content_size_stats,
    "status_counts": traffic.status_counts,
    "status_code_count": traffic.status_code_count,
    "status_log_counts": traffic.status_log_counts,
    "host_counts": traffic.host_counts,
    "frequent_hosts": traffic.frequent_hosts,
    "path_counts": traffic.path_counts,
    "top_paths": traffic.top_paths,
    "path_rank_curve": traffic.path_rank_curve,
    "non_ok_path_counts": traffic.non_ok_path_counts,
    "top_non_ok_paths": traffic.top_non_ok_paths,
    "unique_host_count": traffic.unique_host_count,
    "daily_unique_hosts": traffic.daily_unique_hosts,
    "daily_requests": traffic.daily_requests,
    "avg_daily_requests_per_host": traffic.avg_daily_requests_per_host,
    "daily_traffic_summary": traffic.daily_traffic_summary,
    "hourly_status_classes": traffic.hourly_status_classes,
    "path_error_rates": traffic.path_error_rates,
    "host_activity_profile": traffic.host_activity_profile,
    "top_paths_per_day": traffic.top_paths_per_day,
    "bytes_by_file_type": traffic.bytes_by_file_type,
    "largest_responses": traffic.largest_responses,
}


def run_reports(
    log: DataFrame, reports: dict[str, Report], output_path: str, parallel_jobs: int = 4
) -> DataFrame:
    """Write every report over ``log`` under ``output_path``; list them.

    Every report reads ``log`` again, so it should be a stored table.
    Each report is one Spark job; only its row count comes back.
    """
    spark = log.sparkSession

    def write(item):
        name, report = item
        path = f"{output_path.rstrip('/')}/{name}"
        report(log).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    # Reports are independent jobs; submitting a few at once keeps the
    # executors busy while small jobs start and finish.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(write, reports.items()))
    return spark.createDataFrame(written, "report string, rows bigint, path string")


def web_log_report(log: DataFrame, output_path: str) -> DataFrame:
    """Every traffic, status, host, path and 404 report from one stored log."""
    traffic_part = run_reports(log, TRAFFIC_REPORTS, output_path)
    return traffic_part.unionByName(not_found_report(log, output_path))


def not_found_report(log: DataFrame, output_path: str) -> DataFrame:
    """All 404 analyses: count, listing, top paths and hosts, by day and hour."""
    return run_reports(not_found.not_found_requests(log), NOT_FOUND_REPORTS, output_path)


def traffic_overview(log: DataFrame) -> DataFrame:
    """The main traffic and 404 reports as one table: report, item, requests.

    Items are text; a missing status is ``''``. Give it a stored log, which
    each part reads column by column.
    """
    parts = {
        "status": traffic.status_counts(log),
        "path": traffic.top_paths(log),
        "non_ok_path": traffic.top_non_ok_paths(log),
        "not_found_path": not_found.top_not_found_paths(log),
        "not_found_host": not_found.top_not_found_hosts(log),
        "not_found_day": not_found.not_found_by_day(log),
        "not_found_hour": not_found.not_found_by_hour(log),
    }
    overview = None
    for report, counts in parts.items():
        item = next(c for c in counts.columns if c != "requests")
        rows = counts.select(
            F.lit(report).alias("report"),
            F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
            "requests",
        )
        overview = rows if overview is None else overview.unionByName(rows)
    return overview


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """One written report of a run."""
    return spark.read.parquet(f"{output_path.rstrip('/')}/{name}")


# Reference SQL (DuckDB) for the overview of the lines that text files can hold.
TRAFFIC_OVERVIEW_SQL = PARSED_LINES_SQL + """
, nf AS (SELECT * FROM log WHERE status = 404)
SELECT 'status' AS report, coalesce(CAST(status AS VARCHAR), '') AS item, count(*) AS requests FROM log GROUP BY 2
UNION ALL (SELECT 'path', path, count(*) AS n FROM log GROUP BY path ORDER BY n DESC, path LIMIT 10)
UNION ALL (SELECT 'non_ok_path', path, count(*) AS n FROM log WHERE status != 200
           GROUP BY path ORDER BY n DESC, path LIMIT 10)
UNION ALL (SELECT 'not_found_path', path, count(*) AS n FROM nf GROUP BY path ORDER BY n DESC, path LIMIT 20)
UNION ALL (SELECT 'not_found_host', host, count(*) AS n FROM nf GROUP BY host ORDER BY n DESC, host LIMIT 25)
UNION ALL SELECT 'not_found_day', CAST(day(time) AS VARCHAR), count(*) FROM nf GROUP BY 2
UNION ALL SELECT 'not_found_hour', CAST(hour(time) AS VARCHAR), count(*) FROM nf GROUP BY 2
"""

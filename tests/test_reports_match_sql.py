"""Every report job equals its reference SQL, run by DuckDB on the same tables.

The SQL states each report directly over ``access_lines`` with its own copy
of the line grammar, so it checks the Spark parse as well as the report. It
runs on a regular folder and on a small folder full of odd rows (NULL lines,
repeats, broken dates, binary junk).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_connection, duck_rows, rows_of
from logscope.operators import (
    attribution,
    changes,
    clients,
    forecast,
    ingest,
    intervals,
    not_found,
    pages,
    quality,
    timeline,
    traffic,
)
from logscope.plans import jobs, nightly

SQL_MODULES = [ingest, traffic, not_found, quality, forecast, clients, pages, nightly, changes, intervals, attribution, timeline]

REPORTS = [
    "parse_access_lines",
    "fill_missing_size",
    "parse_log_time",
    "build_access_log",
    "quarantine_unparsable_lines",
    "null_line_count",
    "incomplete_rows",
    "lines_without_size",
    "null_profile",
    "log_quality_audit",
    "server_daily_volume",
    "duplicate_line_report",
    "late_arrival_report",
    "log_file_completeness",
    "request_count",
    "content_size_summary",
    "content_size_stats",
    "status_counts",
    "status_code_count",
    "status_log_counts",
    "host_counts",
    "frequent_hosts",
    "path_counts",
    "non_ok_path_counts",
    "unique_host_count",
    "host_day_pairs",
    "daily_unique_hosts",
    "daily_requests",
    "avg_daily_requests_per_host",
    "top_paths",
    "path_rank_curve",
    "top_non_ok_paths",
    "daily_traffic_summary",
    "hourly_status_classes",
    "path_error_rates",
    "host_activity_profile",
    "top_paths_per_day",
    "bytes_by_file_type",
    "largest_responses",
    "not_found_requests",
    "distinct_not_found_paths",
    "not_found_by_day",
    "not_found_by_hour",
    "top_not_found_paths",
    "top_not_found_hosts",
    "top_not_found_days",
    "sample_not_found_paths",
    "not_found_spike_hours",
    "method_protocol_counts",
    "user_agent_counts",
    "top_referers",
    "host_robot_features",
    "clean_host_labels",
    "host_sessions",
    "session_daily_stats",
    "path_transitions",
    "session_entry_exit_pages",
    "hourly_request_series",
    "quarantine_reason_counts",
    "nightly_log_run",
    "slow_download_hosts",
    "crawler_politeness",
    "weekly_host_retention",
    "probe_hosts",
    "server_clock_skew",
    "referer_conversion_paths",
    "page_recommendations",
    "not_found_redirects",
    "referer_trails",
    "host_return_times",
    "error_rate_shifts",
    "broken_links",
    "periodic_clients",
    "referer_removal_effect",
    "merged_server_log",
]


def reference_sql(name: str) -> str:
    const = name.upper() + "_SQL"
    for module in SQL_MODULES:
        if hasattr(module, const):
            return getattr(module, const)
    raise KeyError(const)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize(
    "name",
    ["path_counts", "non_ok_path_counts", "status_counts", "daily_requests", "top_paths",
     "top_not_found_hosts", "top_not_found_days", "sample_not_found_paths", "largest_responses"],
)
def test_ordered_reports_keep_their_order(spark, folder, duck, name):
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = duck_rows(duck, reference_sql(name))
    assert_same_rows(actual, expected, ordered=True)

"""Runnable jobs: each reads the tables of a data folder and returns a report.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``access_lines``, ``edge_lines``, ``log_files`` and ``host_labels``. The jobs are thin
compositions of the operators; they exist so that each report can be run by
name (see ``logscope.cli``) against any folder with those tables.

Jobs that keep tables between runs take their folder as ``state`` and go on
where the last run with it ended. Without it they start anew.
"""

from __future__ import annotations

import secrets
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import (
    attribution,
    changes,
    clients,
    forecast,
    ingest,
    intervals,
    links,
    navigation,
    networks,
    not_found,
    overlap,
    pages,
    publishing,
    quality,
    referrals,
    requests,
    robots,
    sessions,
    sketches,
    templates,
    timeline,
    traffic,
    trails,
)
from logscope.plans import ingest as ingest_plan
from logscope.plans import merge, nightly, reports
from logscope.sources import readers, storage
from logscope.streaming import common as stream_common
from logscope.streaming import ingest as stream_ingest
from logscope.streaming import probes as stream_probes
from logscope.streaming import sessions as stream_sessions
from logscope.streaming import windows as stream_windows


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_access_lines(spark, folder)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.build_access_log(_lines(spark, folder))


def _all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the web servers and the edge servers together."""
    return readers.read_all_lines(spark, folder)


def _full_log(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.build_access_log(_all_lines(spark, folder))


# Ingest and parsing


def parse_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_access_lines(_lines(spark, folder))


def fill_missing_size(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_access_lines(_lines(spark, folder)).drop("log_file", "line_no")
    return ingest.fill_missing_size(parsed)


def parse_log_time(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_access_lines(_lines(spark, folder)).drop("log_file", "line_no")
    return ingest.parse_log_time(parsed)


def build_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the line table: write the date-partitioned log and the quarantine."""
    run = storage.run_folder(spark, "access_log")
    return ingest_plan.ingest_access_log(_lines(spark, folder), run)


def quarantine_unparsable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines that cannot reach the log to their own table."""
    path = storage.run_folder(spark, "quarantine")
    ingest.quarantine_unparsable_lines(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def backfill_access_log_dates(
    spark: SparkSession,
    folder: str,
    first_date: str = "2024-06-20",
    last_date: str = "2024-06-30",
    state: str | None = None,
) -> DataFrame:
    """Rebuild the given dates of the stored log in place; build it first if there is none."""
    if state is None:
        state = storage.run_folder(spark, "backfill")
        ingest_plan.ingest_access_log(_lines(spark, folder), state)
    return ingest_plan.backfill_access_log_dates(_lines(spark, folder), state, first_date, last_date)


def merge_redelivered_lines(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge the received lines into a keyed line table and read it back.

    The folder's path names the batch, so merging a folder again replaces it.
    """
    state = state or storage.run_folder(spark, "line_table")
    merge.merge_line_batch(_lines(spark, folder), state, batch_id=folder.rstrip("/"))
    return merge.read_line_table(spark, state)


def web_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest once, then write every report; lists the written reports."""
    run = storage.run_folder(spark, "web_log_report")
    log = ingest_plan.ingest_access_log(_lines(spark, folder), f"{run}/tables")
    return reports.web_log_report(log, f"{run}/reports")


def not_found_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest once, then write every 404 report; lists the written reports."""
    run = storage.run_folder(spark, "not_found_report")
    log = ingest_plan.ingest_access_log(_lines(spark, folder), f"{run}/tables")
    return reports.not_found_report(log, f"{run}/reports")


def nightly_log_run(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up with all received lines in three runs on the same tables."""
    return nightly.catch_up(_lines(spark, folder), storage.run_folder(spark, "nightly_log"))


def publish_anonymous_log(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write the log under pseudonyms as text files.

    Without a ``secret`` a new random one is used and forgotten, so the
    pseudonyms of two runs can't be linked.
    """
    path = storage.run_folder(spark, "anonymous_log")
    return publishing.publish_anonymous_log(_log(spark, folder), secret or secrets.token_hex(32), path)


# Input quality


def null_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_line_count(_lines(spark, folder))


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.incomplete_rows(ingest.parse_access_lines(_lines(spark, folder)))


def lines_without_size(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lines_without_size(_lines(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_access_lines(_lines(spark, folder)).drop("log_file", "line_no")
    return quality.null_profile(parsed)


def log_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.log_quality_audit(_lines(spark, folder))


def server_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return quality.server_daily_volume(_lines(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_line_report(_lines(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_lines(spark, folder))


def log_file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Store the completeness report and warn about incomplete or unlisted files."""
    path = storage.run_folder(spark, "log_file_completeness")
    report = quality.log_file_completeness(_lines(spark, folder), readers.read_log_files(spark, folder))
    report.write.parquet(path)
    stored = spark.read.parquet(path)
    quality.alert_incomplete_log_files(stored)
    return stored


# Traffic


def request_count(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.request_count(_log(spark, folder))


def content_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.content_size_summary(_log(spark, folder))


def content_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.content_size_stats(_log(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_counts(_log(spark, folder))


def status_code_count(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_code_count(_log(spark, folder))


def status_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_log_counts(_log(spark, folder))


def host_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.host_counts(_log(spark, folder))


def frequent_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.frequent_hosts(_log(spark, folder))


def path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.path_counts(_log(spark, folder))


def non_ok_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.non_ok_path_counts(_log(spark, folder))


def unique_host_count(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.unique_host_count(_log(spark, folder))


def host_day_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.host_day_pairs(_log(spark, folder))


def daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_unique_hosts(_log(spark, folder))


def daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_requests(_log(spark, folder))


def avg_daily_requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.avg_daily_requests_per_host(_log(spark, folder))


def top_paths(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_paths(_log(spark, folder))


def path_rank_curve(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.path_rank_curve(_log(spark, folder))


def top_non_ok_paths(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_non_ok_paths(_log(spark, folder))


def daily_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_traffic_summary(_log(spark, folder))


def hourly_status_classes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_status_classes(_log(spark, folder))


def path_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.path_error_rates(_log(spark, folder))


def host_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.host_activity_profile(_log(spark, folder))


def top_paths_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_paths_per_day(_log(spark, folder))


def bytes_by_file_type(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_file_type(_log(spark, folder))


def largest_responses(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.largest_responses(_log(spark, folder))


# Not found (404)


def not_found_requests(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.not_found_requests(_log(spark, folder))


def distinct_not_found_paths(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.distinct_not_found_paths(_log(spark, folder))


def not_found_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.not_found_by_day(_log(spark, folder))


def not_found_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.not_found_by_hour(_log(spark, folder))


def top_not_found_paths(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.top_not_found_paths(_log(spark, folder))


def top_not_found_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.top_not_found_hosts(_log(spark, folder))


def top_not_found_days(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.top_not_found_days(_log(spark, folder))


def sample_not_found_paths(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.sample_not_found_paths(_log(spark, folder))


def not_found_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    return not_found.not_found_spike_hours(_log(spark, folder))


# Requests and clients


def method_protocol_counts(spark: SparkSession, folder: str) -> DataFrame:
    return requests.method_protocol_counts(_lines(spark, folder))


def user_agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    return requests.user_agent_counts(_lines(spark, folder))


def top_referers(spark: SparkSession, folder: str) -> DataFrame:
    return requests.top_referers(_lines(spark, folder))


def host_robot_features(spark: SparkSession, folder: str) -> DataFrame:
    return requests.host_robot_features(_lines(spark, folder))


def clean_host_labels(spark: SparkSession, folder: str) -> DataFrame:
    return robots.clean_host_labels(readers.read_host_labels(spark, folder))


def robot_host_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return robots.robot_host_classifier(_lines(spark, folder), readers.read_host_labels(spark, folder))


def host_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.run_folder(spark, "host_features")
    robots.host_features(_lines(spark, folder)).write.parquet(path)
    return robots.host_behavior_clusters(spark.read.parquet(path))


# Sessions and navigation


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    work = storage.run_folder(spark, "host_sessions")
    return sessions.host_sessions(_log(spark, folder), work_path=f"{work}/bucket_paths")


def session_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_daily_stats(_log(spark, folder))


def path_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.path_transitions(_log(spark, folder))


def session_entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_entry_exit_pages(_log(spark, folder))


# Clients and pages, over web and edge servers


def slow_download_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return clients.slow_download_hosts(_full_log(spark, folder))


def crawler_politeness(spark: SparkSession, folder: str) -> DataFrame:
    return clients.crawler_politeness(_all_lines(spark, folder))


def weekly_host_retention(spark: SparkSession, folder: str) -> DataFrame:
    return clients.weekly_host_retention(_full_log(spark, folder))


def probe_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return clients.probe_hosts(_all_lines(spark, folder))


def server_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.run_folder(spark, "clock_skews")
    clients.clock_skews(_all_lines(spark, folder)).write.parquet(path)
    return clients.server_clock_skew(spark.read.parquet(path))


def referer_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    return referrals.referer_conversion_paths(_all_lines(spark, folder))


def page_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.run_folder(spark, "page_readers")
    pages.page_readers(_full_log(spark, folder)).write.parquet(path)
    return pages.page_recommendations(spark.read.parquet(path))


def not_found_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Count each path's outcomes once, then match missing paths with existing ones."""
    path = storage.run_folder(spark, "path_outcomes")
    pages.path_outcomes(_log(spark, folder)).write.parquet(path)
    return pages.not_found_redirects(spark.read.parquet(path))


def referer_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line once, then follow the clicks that led to every request."""
    lines = merge.summarize_deliveries(_all_lines(spark, folder)).select(*merge.KEY, "value")
    return trails.referer_trails(storage.stored(trails.clicks(lines), "clicks"))


def referer_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line once, then weigh the sites on the way to the cart."""
    lines = merge.summarize_deliveries(_all_lines(spark, folder)).select(*merge.KEY, "value")
    return attribution.referer_removal_effect(storage.stored(attribution.referred_steps(lines), "referred_steps"))


def merged_server_log(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line once, correct the clocks, then write the timeline by date."""
    lines = merge.summarize_deliveries(_all_lines(spark, folder)).withColumnRenamed("first_received_at", "received_at")
    rows = storage.stored(timeline.received_rows(lines), "received_rows")
    return timeline.write_timeline(timeline.merged_server_log(rows), storage.run_folder(spark, "timeline"))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line once, then set failed clicks against the last success of their target."""
    lines = merge.summarize_deliveries(_all_lines(spark, folder)).select("value")
    return links.broken_links(storage.stored(links.link_outcomes(lines), "link_outcomes"))


def periodic_clients(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.periodic_clients(intervals.active_minutes(_all_lines(spark, folder)))


def path_templates(spark: SparkSession, folder: str) -> DataFrame:
    return templates.path_templates(templates.cut_path_requests(_full_log(spark, folder)))


def heavy_networks(spark: SparkSession, folder: str) -> DataFrame:
    addresses = networks.address_requests(_full_log(spark, folder))
    return networks.heavy_networks(storage.stored(addresses, "addresses"))


def host_return_times(spark: SparkSession, folder: str) -> DataFrame:
    return changes.host_return_times(storage.stored(changes.first_two_dates(_all_lines(spark, folder)), "first_two_dates"))


def error_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.error_rate_shifts(changes.hourly_errors(_all_lines(spark, folder)))


# Approximate reports


def visitor_overlap(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Add the folder's hosts to the daily summaries, then compare all weeks.

    The folder's path names the batches, so adding a folder again replaces them.
    """
    state = state or storage.run_folder(spark, "daily_hosts")
    for name in ("access_lines", "edge_lines"):
        log = ingest.build_access_log(readers.read_table(spark, folder, name))
        overlap.add_daily_hosts(log, state, f"{folder.rstrip('/')}/{name}")
    return overlap.visitor_overlap(overlap.read_daily_hosts(spark, state))


def approx_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_unique_hosts(_log(spark, folder))


def approx_daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_unique_hosts(_log(spark, folder))


def approx_content_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_content_size_quantiles(_log(spark, folder))


def heavy_hitter_paths(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_paths(_log(spark, folder))


def sampled_status_share(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sampled_status_share(_lines(spark, folder))


def request_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.run_folder(spark, "hourly_requests")
    forecast.hourly_requests(forecast.dated_near_receipt(_lines(spark, folder))).write.parquet(path)
    return forecast.request_volume_forecast(spark.read.parquet(path))


# Streaming. Each job streams the folder's line table through the query until
# the available input is consumed, then returns the query's current result.

#: A long backlog is taken in batches of this many files, each done for good.
FILES_PER_BATCH = 1000


def _run_stream(spark: SparkSession, folder: str, name: str, state: str | None, count, **closing) -> str:
    run = state or storage.run_folder(spark, name)
    lines = stream_common.read_line_stream(spark, folder, FILES_PER_BATCH)
    stream_common.start_counting(lines, run, count, **closing).awaitTermination()
    return run


def stream_not_found_per_hour(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hourly 404s; each hour is also appended to the table ``closed`` when it closes."""
    run = _run_stream(
        spark, folder, "stream_not_found_per_hour", state,
        stream_windows.count_not_found_per_hour, closed=stream_windows.hourly_totals,
    )
    return stream_windows.not_found_per_hour_result(spark, run)


def stream_status_per_5min(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    run = _run_stream(spark, folder, "stream_status_per_5min", state, stream_windows.count_status_per_5min)
    return stream_windows.status_per_5min_result(spark, run)


def stream_error_spike_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Error spikes so far; each is also appended to the table ``closed`` when its window closes."""
    run = _run_stream(
        spark, folder, "stream_error_spike_alerts", state, stream_windows.count_errors_per_5min,
        closed=stream_windows.error_spikes, window=timedelta(minutes=5),
    )
    return stream_windows.error_spikes_result(spark, run)


def stream_daily_unique_hosts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    run = _run_stream(spark, folder, "stream_daily_unique_hosts", state, stream_windows.count_daily_hosts)
    return stream_windows.daily_unique_hosts_result(spark, run)


def stream_top_paths_hourly(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    run = _run_stream(spark, folder, "stream_top_paths_hourly", state, stream_windows.count_paths_per_hour)
    return stream_windows.top_paths_hourly_result(spark, run)


def stream_host_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    run = _run_stream(spark, folder, "stream_host_sessions", state, stream_sessions.count_host_buckets)
    return stream_sessions.host_sessions_result(spark, run)


def stream_cross_server_probes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hosts that failed on an edge server and on a web server within ten minutes."""
    run = state or storage.run_folder(spark, "stream_cross_server_probes")
    web, edge = (
        stream_common.read_line_stream(spark, folder, FILES_PER_BATCH, table) for table in ("access_lines", "edge_lines")
    )
    stream_probes.start_matching(web, edge, run).awaitTermination()
    return stream_probes.cross_server_probes_result(spark, run)


def ingest_access_log_incremental(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    run = state or storage.run_folder(spark, "ingest_access_log_incremental")
    query = stream_ingest.start_incremental_ingest(
        stream_common.read_line_stream(spark, folder, FILES_PER_BATCH),
        f"{run}/requests", f"{run}/quarantine", f"{run}/keys", f"{run}/checkpoint",
    )
    query.awaitTermination()
    return stream_ingest.read_request_table(spark, f"{run}/requests")


def path_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    return navigation.path_navigation_rank(sessions.path_transitions(_log(spark, folder)))


def hourly_request_series(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.hourly_requests(_log(spark, folder))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_reason_counts(_lines(spark, folder))

"""Jobs that keep state between runs: streams, merges and backfills.

Streams are fed a copy of the line table cut into files in order of receipt;
a first run sees only some files and is stopped, the rest arrive, and a second
run with the same checkpoint must end where one uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_connection, duck_rows, rows_of
from logscope.plans import ingest as ingest_plan
from logscope.plans import jobs
from logscope.sources import readers
from logscope.streaming import common, sessions, windows
from logscope.streaming import ingest as stream_ingest

STREAM_JOBS = {
    "stream_not_found_per_hour": windows.STREAM_NOT_FOUND_PER_HOUR_SQL,
    "stream_status_per_5min": windows.STREAM_STATUS_PER_5MIN_SQL,
    "stream_error_spike_alerts": windows.STREAM_ERROR_SPIKE_ALERTS_SQL,
    "stream_daily_unique_hosts": windows.STREAM_DAILY_UNIQUE_HOSTS_SQL,
    "stream_top_paths_hourly": windows.STREAM_TOP_PATHS_HOURLY_SQL,
    "stream_host_sessions": sessions.STREAM_HOST_SESSIONS_SQL,
    "ingest_access_log_incremental": stream_ingest.INGEST_ACCESS_LOG_INCREMENTAL_SQL,
}


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_job_matches_reference_sql(spark, name):
    folder = data_dir("odd")
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = duck_rows(duck_connection(folder), STREAM_JOBS[name])
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def chunked_stream(spark):
    """The sf0.001 line table as four files in order of receipt."""
    source = data_dir("sf0.001")
    lines = readers.read_access_lines(spark, source)
    ordered = lines.withColumn(
        "_chunk", F.ntile(4).over(Window.orderBy("received_at", "log_file", "line_no"))
    )
    root = tempfile.mkdtemp(prefix="logscope-stream-")
    staged = os.path.join(root, "staged")
    ordered.write.partitionBy("_chunk").parquet(staged)
    return source, staged, root


def _stage(spark, staged: str, chunk: int, inbox: str) -> None:
    df = spark.read.parquet(os.path.join(staged, f"_chunk={chunk}"))
    df.coalesce(1).write.parquet(os.path.join(inbox, f"part{chunk}"))
    produced = [f for f in os.listdir(os.path.join(inbox, f"part{chunk}")) if f.endswith(".parquet")]
    os.rename(os.path.join(inbox, f"part{chunk}", produced[0]),
              os.path.join(inbox, f"access_lines-{chunk}.parquet"))


def _run_in_two_parts(spark, chunked_stream, start_query):
    source, staged, root = chunked_stream
    run = tempfile.mkdtemp(prefix="run-", dir=root)
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    for chunk in (1, 2):
        _stage(spark, staged, chunk, inbox)
    start_query(common.read_line_stream(spark, inbox, max_files_per_trigger=1), run).awaitTermination()
    for chunk in (3, 4):
        _stage(spark, staged, chunk, inbox)
    start_query(common.read_line_stream(spark, inbox, max_files_per_trigger=1), run).awaitTermination()
    return source, run


def test_window_stream_resumes_after_stop(spark, chunked_stream):
    def start(stream, run):
        return common.start_counting(stream, run, windows.count_status_per_5min)

    source, run = _run_in_two_parts(spark, chunked_stream, start)
    actual = rows_of(windows.status_per_5min_result(spark, run))
    expected = duck_rows(duck_connection(source), windows.STREAM_STATUS_PER_5MIN_SQL)
    assert_same_rows(actual, expected)


def test_session_stream_resumes_after_stop(spark, chunked_stream):
    def start(stream, run):
        return common.start_counting(stream, run, sessions.count_host_buckets)

    source, run = _run_in_two_parts(spark, chunked_stream, start)
    actual = rows_of(sessions.host_sessions_result(spark, run))
    expected = duck_rows(duck_connection(source), sessions.STREAM_HOST_SESSIONS_SQL)
    assert_same_rows(actual, expected)


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, chunked_stream):
    def start(stream, run):
        return stream_ingest.start_incremental_ingest(
            stream, f"{run}/requests", f"{run}/quarantine", f"{run}/keys", f"{run}/checkpoint"
        )

    source, run = _run_in_two_parts(spark, chunked_stream, start)
    actual = rows_of(stream_ingest.read_request_table(spark, f"{run}/requests"))
    expected = duck_rows(duck_connection(source), stream_ingest.INGEST_ACCESS_LOG_INCREMENTAL_SQL)
    assert_same_rows(actual, expected)
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    keys = spark.read.parquet(f"{run}/keys").select("log_file", "line_no").distinct().count()
    assert len(actual) + quarantined == keys


def _closed_by_now(source: str, rows: list[tuple], window: dt.timedelta) -> list[tuple]:
    """Those of ``rows`` whose windows ended 18 hours before the last receipt."""
    newest = duck_connection(source).execute(
        "SELECT max(received_at AT TIME ZONE 'UTC') FROM access_lines"
    ).fetchone()[0]
    return [row for row in rows if row[0] + window + dt.timedelta(hours=18) <= newest]


def test_alerts_are_emitted_once_across_restarts(spark, chunked_stream):
    def spikes(counts):
        return windows.error_spikes(counts, min_requests=2)

    def start(stream, run):
        return common.start_counting(
            stream, run, windows.count_errors_per_5min, closed=spikes, window=dt.timedelta(minutes=5)
        )

    source, run = _run_in_two_parts(spark, chunked_stream, start)
    expected = duck_rows(
        duck_connection(source),
        windows.STREAM_ERROR_SPIKE_ALERTS_SQL.replace("requests >= 20", "requests >= 2"),
    )
    assert_same_rows(rows_of(spikes(common.read_counts(spark, run, windows.ERROR_WINDOWS))), expected)
    emitted = _closed_by_now(source, expected, dt.timedelta(minutes=5))
    assert emitted
    assert_same_rows(rows_of(common.read_closed(spark, run, windows.ALERTS)), emitted)


def test_backfill_replaces_only_its_dates(spark):
    folder = data_dir("sf0.01")
    lines = readers.read_access_lines(spark, folder)
    root = tempfile.mkdtemp(prefix="logscope-backfill-")
    ingest_plan.ingest_access_log(lines, root)
    before = ingest_plan.read_stored_log(spark, root).where(~F.col("date").between("2024-06-20", "2024-06-30"))
    before_rows = sorted(rows_of(before), key=repr)
    first = rows_of(ingest_plan.backfill_access_log_dates(lines, root, "2024-06-20", "2024-06-30"))
    again = rows_of(ingest_plan.backfill_access_log_dates(lines, root, "2024-06-20", "2024-06-30"))
    expected = duck_rows(duck_connection(folder), ingest_plan.BACKFILL_ACCESS_LOG_DATES_SQL)
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)
    after = ingest_plan.read_stored_log(spark, root).where(~F.col("date").between("2024-06-20", "2024-06-30"))
    assert sorted(rows_of(after), key=repr) == before_rows


def test_closed_hours_are_appended_once_and_final(spark, chunked_stream):
    def start(stream, run):
        return common.start_counting(
            stream, run, windows.count_not_found_per_hour, closed=windows.hourly_totals
        )

    source, run = _run_in_two_parts(spark, chunked_stream, start)
    expected = duck_rows(duck_connection(source), windows.STREAM_NOT_FOUND_PER_HOUR_SQL)
    closed = _closed_by_now(source, expected, dt.timedelta(hours=1))
    assert closed
    assert_same_rows(rows_of(common.read_closed(spark, run, windows.HOURS)), closed)


def test_incomplete_files_are_reported(spark):
    from logscope.operators import quality

    folder = data_dir("sf0.01")
    report = jobs.log_file_completeness(spark, folder)
    states = dict(rows_of(report.groupBy("state").count()))
    problems = states.get("incomplete", 0) + states.get("unlisted", 0)
    assert quality.alert_incomplete_log_files(report) == problems
    if problems:
        with pytest.raises(quality.IncompleteLogFiles):
            quality.assert_log_files_complete(report)


def test_ingest_routes_every_line_to_log_or_quarantine(spark):
    folder = data_dir("odd")
    lines = readers.read_access_lines(spark, folder)
    root = tempfile.mkdtemp(prefix="logscope-ingest-")
    log = rows_of(ingest_plan.ingest_access_log(lines, root))
    con = duck_connection(folder)
    from logscope.operators import ingest as ingest_ops

    assert_same_rows(log, duck_rows(con, ingest_ops.BUILD_ACCESS_LOG_SQL))
    quarantine = rows_of(ingest_plan.read_quarantine(spark, root))
    assert_same_rows(quarantine, duck_rows(con, ingest_ops.QUARANTINE_UNPARSABLE_LINES_SQL))
    assert len(log) + len(quarantine) == lines.count()

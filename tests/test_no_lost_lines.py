"""Lines that arrive, are logged or are stored in unusual ways are not lost."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from logscope.operators import ingest
from logscope.plans import ingest as ingest_plan
from logscope.sources import readers
from logscope.streaming import common, windows

# Log lines made up for these tests.
DAY = dt.datetime(2024, 6, 20, 12, tzinfo=dt.timezone.utc)


def line(time: dt.datetime, status: int = 404, agent: bytes = b"x") -> bytes:
    return b'h - - [%s +0000] "GET /a HTTP/1.1" %d 5 "-" "%s"' % (time.strftime("%d/%b/%Y:%H:%M:%S").encode(), status, agent)


def table(spark, rows):
    values = [("web01a/f.log", i, received, bytearray(value)) for i, (received, value) in enumerate(rows)]
    frame = spark.createDataFrame(values, "log_file string, line_no long, received_at timestamp, value binary")
    return frame.withColumn("value", frame["value"].cast("string"))


@pytest.mark.parametrize("invalid", [0, 4, 40])
def test_lines_with_invalid_bytes_parse(spark, invalid):
    lines = table(spark, [(DAY, line(DAY, agent=b"\xe9" * invalid))])
    assert [r.path for r in ingest.build_access_log(lines).select("path").collect()] == ["/a"]


def test_stream_reads_folder_tables_and_survives_a_fast_clock(spark, tmp_path):
    ahead = DAY + dt.timedelta(days=5)
    for i, time in enumerate([DAY, ahead, DAY, DAY]):
        table(spark, [(DAY, line(time))]).write.mode("append").parquet(str(tmp_path / "in" / "access_lines.parquet"))
    stream = common.read_line_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    run = str(tmp_path / "run")
    common.start_counting(stream, run, windows.count_not_found_per_hour).awaitTermination()
    counts = [r.requests for r in windows.not_found_per_hour_result(spark, run).collect()]
    assert sorted(counts) == [1, 3]


def test_hours_close_by_receipt_and_only_once(spark, tmp_path):
    hours, run = dt.timedelta(hours=1), str(tmp_path / "run")
    received = [(DAY, DAY), (DAY, DAY + 120 * hours), (DAY + 5 * hours, DAY), (DAY + 19 * hours, DAY + 19 * hours)]
    closed = []
    for at, time in received:
        table(spark, [(at, line(time))]).write.mode("append").parquet(str(tmp_path / "in" / "access_lines.parquet"))
        stream = common.read_line_stream(spark, str(tmp_path / "in"))
        common.start_counting(
            stream, run, windows.count_not_found_per_hour, closed=windows.hourly_totals
        ).awaitTermination()
        closed.append([tuple(r) for r in common.read_closed(spark, run, windows.HOURS).collect()])
    assert closed == [[], [], [], [(DAY.replace(tzinfo=None), 2)]]


def test_backlog_out_of_order_reaches_closed_windows(spark, tmp_path):
    hour, later = DAY.replace(tzinfo=None), DAY + dt.timedelta(hours=40)
    # Files in the order they are read: the newest comes before most of the first hour's.
    batches = [[(DAY, 500)], [(later, 200)], [(DAY, 404), (DAY, 200)], [(DAY, 404)], [(DAY, 200)] * 4]
    for rows in batches:
        rows = [(at, line(at, status)) for at, status in rows]
        table(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "access_lines.parquet"))
        time.sleep(0.01)

    def run(name, count, closed):
        stream = common.read_line_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        common.start_counting(stream, str(tmp_path / name), count, closed=closed).awaitTermination()
        return str(tmp_path / name)

    hours = run("hours", windows.count_not_found_per_hour, windows.hourly_totals)
    assert [tuple(r) for r in common.read_closed(spark, hours, windows.HOURS).collect()] == [(hour, 2)]

    # Three errors in eight requests: a spike above 0.2 that is none above 0.5.
    for share, alerts in [(0.2, [8]), (0.5, [])]:
        found = run(f"alerts-{share}", windows.count_errors_per_5min, lambda x: windows.error_spikes(x, 1, share))
        assert [r.requests for r in common.read_closed(spark, found, windows.ALERTS).collect()] == alerts


def test_closing_windows_reads_only_their_dates(spark, tmp_path):
    counts = spark.createDataFrame([(DAY.date(), DAY.replace(tzinfo=None), 1)], "date date, " + windows.HOURS)
    counts.write.partitionBy("date").parquet(str(tmp_path / "counts"))
    newest = int(DAY.timestamp()) * 1_000_000
    found = common._closed_between(
        spark.read.parquet(str(tmp_path / "counts")), newest - 3_600_000_000, newest, dt.timedelta(hours=1)
    )
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_backfill_takes_early_lines_and_clears_empty_dates(spark, tmp_path):
    path, next_day = str(tmp_path / "log"), DAY + dt.timedelta(days=1)
    ingest_plan.ingest_access_log(table(spark, [(DAY, line(DAY)), (DAY, line(next_day))]), path)
    early = table(spark, [(DAY - dt.timedelta(days=10), line(DAY))] * 2)
    found = ingest_plan.backfill_access_log_dates(early, path, "2024-06-20", "2024-06-21").collect()
    assert [str(r.date) for r in found] == ["2024-06-20"] * 2


def test_empty_input_gives_an_empty_log(spark, tmp_path):
    empty = spark.createDataFrame([], readers.ACCESS_LINES_SCHEMA)
    assert ingest_plan.ingest_access_log(empty, str(tmp_path / "log")).count() == 0
    assert ingest_plan.read_quarantine(spark, str(tmp_path / "log")).count() == 0

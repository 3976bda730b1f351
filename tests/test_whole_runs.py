"""Jobs that write many reports, publish a log or grow their tables night by night."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_connection, duck_rows, rows_of
from logscope.operators import ingest, publishing
from logscope.plans import jobs, nightly, reports
from logscope.sources import readers

# Made-up lines: a host with a clock-valid request, one without status, path and size, and junk.
LINES = [
    'a.test - - [01/Jan/2024:00:00:01 -0400] "GET /a"b?user=1 HTTP/1.0" 200 1',
    'A.test - - [02/Feb/0004:23:59:59 +0200] "" - -',
    'a.test - - [31/Dec/2024:00:00:01 -0400] "GET /? HTTP/1.0" 404 5000000000',
    "junk",
]


@pytest.fixture
def tables():
    return tempfile.mkdtemp(prefix="logscope-runs-") + "/tables"


@pytest.mark.parametrize("job", ["web_log_report", "not_found_report"])
def test_written_reports_equal_single_reports(spark, job):
    folder = data_dir("odd")
    log = ingest.build_access_log(readers.read_access_lines(spark, folder), cache=True)
    single = {**reports.TRAFFIC_REPORTS, **reports.NOT_FOUND_REPORTS}
    single["not_found_count"] = lambda log: log.where("status = 404").agg(F.count("*"))
    for row in getattr(jobs, job)(spark, folder).collect():
        expected = rows_of(single[row.report](log))
        assert row.rows == len(expected)
        assert_same_rows(rows_of(spark.read.parquet(row.path)), expected)
    log.unpersist()


def test_traffic_overview(spark):
    folder = data_dir("odd")
    log = ingest.build_access_log(readers.read_access_lines(spark, folder))
    expected = duck_rows(duck_connection(folder), reports.TRAFFIC_OVERVIEW_SQL)
    assert_same_rows(rows_of(reports.traffic_overview(log)), expected)


def test_published_log_hides_hosts_and_parses_back(spark, tables):
    log = ingest.build_access_log(spark.createDataFrame([(line,) for line in LINES], "value string"))
    published = publishing.publish_anonymous_log(log, "made-up secret", tables)
    rows = published.orderBy("time").collect()
    assert [(r.path, r.status, r.content_size) for r in rows] == [("", None, 0), ('/a"b', 200, 1), ("/", 404, 5000000000)]
    hosts = [b"A.test", b"a.test", b"a.test"]
    assert [r.client for r in rows] == [hmac.new(b"made-up secret", h, hashlib.sha256).hexdigest() for h in hosts]


def test_nightly_runs_in_any_division_and_repeated(spark, tables):
    folder = data_dir("odd")
    lines = readers.read_access_lines(spark, folder)
    expected = duck_rows(duck_connection(folder), nightly.NIGHTLY_LOG_RUN_SQL)
    assert_same_rows(rows_of(nightly.catch_up(lines, tables, runs=2)), expected)
    stored = nightly.read_lines(spark, tables).count()
    assert stored == lines.select("log_file", "line_no").distinct().count()
    assert_same_rows(rows_of(nightly.catch_up(lines, tables, runs=2)), expected)
    assert nightly.read_lines(spark, tables).count() == stored


def test_nightly_run_without_lines(spark, tables):
    lines = readers.read_access_lines(spark, data_dir("odd")).limit(0)
    assert nightly.nightly_log_run(lines, tables, "2024-06-10").count() == 0


def test_nightly_run_reads_only_runs_with_the_same_files(spark, tables):
    # Lines made up for the test; night 4 delivers the file of night 2 again.
    def night(day, *names):
        value = f'a.example - - [{day:02}/Jun/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
        rows = [(name, 1, dt.datetime(2024, 6, day), value) for name in names]
        return spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp, value string")

    for day in (1, 2, 3):
        nightly.nightly_log_run(night(day, f"web/{day}.log"), tables, f"night-{day}")
    again = night(4, "web/2.log", "web/4.log")
    assert nightly.runs_with_same_files(again, tables, "night-4") == ["night-2"]
    nightly.nightly_log_run(again, tables, "night-4")
    assert nightly.read_lines(spark, tables).count() == 4

    without_files = f"{tables}/copy"
    nightly.read_lines(spark, tables).write.partitionBy("table", "date", "run").parquet(f"{without_files}/lines")
    assert nightly.runs_with_same_files(night(5, "web/3.log"), without_files, "night-5") == ["night-3"]


def test_timeline_files_are_in_order(spark):
    by_date = {}
    for file in sorted(jobs.merged_server_log(spark, data_dir("odd")).inputFiles()):
        by_date.setdefault(file.split("/")[-2], []).extend(pq.read_table(file.removeprefix("file://"), partitioning=None)["seq"].to_pylist())
    numbers = [seq for date in sorted(by_date) for seq in by_date[date]]
    assert len(by_date) > 1 and numbers == list(range(1, len(numbers) + 1))

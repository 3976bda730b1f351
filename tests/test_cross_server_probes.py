"""The join of two streams of failed requests: results, restarts and what it forgets."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck_connection, duck_rows, rows_of
from logscope.plans import jobs
from logscope.streaming import common, probes


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_probes_match_reference_sql(spark, name):
    folder = data_dir(name)
    expected = duck_rows(duck_connection(folder), probes.STREAM_CROSS_SERVER_PROBES_SQL)
    assert expected or name == "odd"  # the small table has no match
    assert_same_rows(rows_of(jobs.stream_cross_server_probes(spark, folder)), expected)


def _write(spark, inbox, table, number, *rows):
    """Made-up lines: (host, path, minute of the request, minute of its receipt)."""
    start = dt.datetime(2024, 6, 10)
    lines = [
        (table, i, start + dt.timedelta(minutes=received),
         f'{host} - - [{start + dt.timedelta(minutes=at):%d/Jun/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 404 -')
        for i, (host, path, at, received) in enumerate(rows)
    ]
    schema = "log_file string, line_no long, received_at timestamp, value string"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{inbox}/{table}-{number}.parquet")


def test_matches_survive_restarts_and_old_rows_are_forgotten(spark, tmp_path):
    inbox, run = str(tmp_path / "inbox"), str(tmp_path / "run")

    def go():
        web, edge = (common.read_line_stream(spark, inbox, 1, table) for table in ("access_lines", "edge_lines"))
        query = probes.start_matching(web, edge, run)
        query.awaitTermination()
        found = {r.host: (r.first_at.hour * 60 + r.first_at.minute, r.failed_paths)
                 for r in probes.cross_server_probes_result(spark, run).collect()}
        return found, query.lastProgress.stateOperators[0].numRowsTotal

    # "b" has a clock a day ahead on the web server; "c" is eleven minutes apart.
    _write(spark, inbox, "access_lines", 1, ("a", "/x", 5, 5), ("a", "/x", 5, 5), ("b", "/y", 1500, 60), ("c", "/z", 9, 9))
    _write(spark, inbox, "edge_lines", 1, ("c", "/z", 20, 20))
    assert go()[0] == {}
    # The edge log lags behind: its line comes hours after the other, but is no later than six hours.
    _write(spark, inbox, "access_lines", 2, ("d", "/", 900, 900))
    _write(spark, inbox, "edge_lines", 2, ("a", "/w", 15, 300), ("a", "/v", 14, 375))
    assert go()[0] == {"a": (15, 2)}
    _write(spark, inbox, "edge_lines", 3, ("b", "/y", 1495, 1496), ("d", "/", 1400, 1400))
    found, before = go()
    assert found == {"a": (15, 2), "b": (60, 1)}
    for number, minute in ((3, 9000), (4, 9001)):
        _write(spark, inbox, "access_lines", number, ("e", "/", minute, minute))
        _write(spark, inbox, "edge_lines", number + 1, ("f", "/", minute, minute))
    found, after = go()
    assert found == {"a": (15, 2), "b": (60, 1)}
    assert after <= 8 < before

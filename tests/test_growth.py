"""What jobs write, keep and send grows no faster than their input."""

from __future__ import annotations

import datetime as dt
import glob
import re
import tracemalloc

import pyarrow as pa
import pytest

from logscope.operators import intervals, navigation, timeline
from logscope.streaming import ingest as stream_ingest
from logscope.streaming import common, probes

LINES = "log_file string, line_no long, received_at timestamp, value string"


def made_up_lines(spark, n: int, request=lambda i: (f"h{i}", f"f{i}", 404)):
    """Lines of one minute; ``request`` gives the host, log file and status of each."""
    at = dt.datetime(2024, 6, 10, 12)
    rows = [(file, i, at, f'{host} - - [10/Jun/2024:12:00:00 +0000] "GET /{i % 7} HTTP/1.1" {status} 5')
            for i in range(n) for host, file, status in [request(i)]]
    return spark.createDataFrame(rows, LINES)


def plan_of(frame) -> list[str]:
    """Steps of the physical plan, the last one first."""
    return re.findall(r"^[ :+*()0-9-]*(.*)$", frame._jdf.queryExecution().executedPlan().toString(), re.M)


def test_the_key_table_has_few_files_for_many_logs(spark, tmp_path):
    lines, out = made_up_lines(spark, 900), str(tmp_path)
    write = stream_ingest.ingest_writer(f"{out}/requests", f"{out}/quarantine", f"{out}/keys")
    for batch in (0, 1):
        write(lines, batch)
        assert len(glob.glob(f"{out}/keys/**/*.parquet", recursive=True)) <= stream_ingest.FILE_GROUPS
    assert stream_ingest.read_request_table(spark, f"{out}/requests").count() == 900


def test_hosts_share_groups_of_the_stream(spark, tmp_path):
    for table in ("access_lines", "edge_lines"):
        made_up_lines(spark, 500).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    web, edge = (common.read_line_stream(spark, str(tmp_path), 1, table) for table in ("access_lines", "edge_lines"))
    query = probes.start_matching(web, edge, f"{tmp_path}/run")
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 3 * probes.HOST_GROUPS
    assert probes.cross_server_probes_result(spark, f"{tmp_path}/run").count() == 500


def test_the_timeline_is_sorted_where_it_is_numbered(spark):
    schema = "log_file string, line_no long, host string, path string, status int, content_size long, instant long, skew long"
    rows = spark.createDataFrame([("f", i, "h", "/", 200, 1, i * 10**7, 5) for i in range(50)], schema)
    merged = timeline.merged_server_log(rows)
    plan = plan_of(merged)
    assert sum(step.startswith("Exchange rangepartitioning(minute") for step in plan) == 1
    assert not any(step.startswith("Exchange hashpartitioning(minute") and "REPARTITION" in step for step in plan)
    window = next(i for i, step in enumerate(plan) if step.startswith("Window [row_number() windowspecdefinition(minute"))
    assert next(step for step in plan[window:] if step.startswith("Exchange")).startswith("Exchange rangepartitioning(minute")
    assert [r.seq for r in merged.orderBy("at").collect()] == list(range(1, 51))


def test_intervals_of_busy_days_take_little_memory():
    days = pa.array([list(range(0, 2880, 2))] * 300, pa.list_(pa.int32()))
    tracemalloc.start()
    found = intervals._excesses.func(days)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 300 and peak < 60_000_000


def first_step_that_moves_or_groups(frame) -> str:
    """The first of the steps after the scan that sends rows to other tasks or keeps groups of them."""
    return next(step for step in reversed(plan_of(frame)) if re.match("Exchange|HashAggregate|SortAggregate", step))


def test_navigation_steps_hold_no_paths(spark, tmp_path):
    moves = spark.createDataFrame([("/a", "/b", 2), ("/b", "/a", 1), ("/b", "/c", 1)], "from_path string, to_path string, transitions long")
    found = navigation.path_navigation_rank(moves, work_path=str(tmp_path))
    assert {r.path for r in found.collect()} == {"/a", "/b", "/c"}
    assert "string" not in dict(spark.read.parquet(f"{tmp_path}/step=1").dtypes).values()

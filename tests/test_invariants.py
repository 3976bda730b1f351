"""Invariants between reports, both day grains, and plan properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from logscope.operators import ingest, not_found, traffic
from logscope.plans import jobs


@pytest.fixture(scope="module")
def log(spark):
    return jobs._log(spark, data_dir("odd")).persist()


def _total(df, col="requests"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_status_counts_sum_to_the_log(log):
    assert _total(traffic.status_counts(log)) == log.count()


def test_daily_and_hourly_404s_sum_to_the_404_total(log):
    total = not_found.not_found_requests(log).count()
    assert _total(not_found.not_found_by_day(log)) == total
    assert _total(not_found.not_found_by_hour(log)) == total
    assert _total(not_found.not_found_by_day(log, grain="date")) == total


def test_average_per_host_equals_the_join_of_two_reports(log):
    joined = (
        traffic.daily_requests(log)
        .join(traffic.daily_unique_hosts(log), "day")
        .select(
            "day",
            (F.col("requests") / F.col("hosts")).alias("avg"),
            (F.col("requests") / F.col("hosts")).cast("int").alias("avg_int"),
        )
    )
    assert_same_rows(rows_of(traffic.avg_daily_requests_per_host(log)), rows_of(joined))


def test_date_grain_splits_what_day_of_month_merges(log):
    by_day = rows_of(traffic.daily_requests(log))
    by_date = rows_of(traffic.daily_requests(log, grain="date"))
    assert sum(r[1] for r in by_day) == sum(r[1] for r in by_date)
    assert len(by_date) >= len(by_day)
    with pytest.raises(ValueError):
        traffic.daily_requests(log, grain="week")


def test_host_day_pairs_keep_every_row(log):
    assert traffic.host_day_pairs(log).count() == log.count()


def test_time_series_are_ordered_by_key(log):
    days = [r[0] for r in traffic.daily_requests(log).collect()]
    assert days == sorted(days)
    hours = [r[0] for r in not_found.not_found_by_hour(log).collect()]
    assert hours == sorted(hours)


@pytest.mark.parametrize(
    "name",
    ["build_access_log", "path_counts", "top_not_found_paths", "host_sessions", "log_quality_audit",
     "daily_traffic_summary", "method_protocol_counts"],
)
def test_report_plans_stay_on_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_parse_reads_only_the_value_column(spark):
    df = jobs.path_counts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_cache_flag_persists_the_log(spark):
    lines = spark.read.parquet(data_dir("sf0.001") + "/access_lines.parquet")
    cached = ingest.build_access_log(lines, cache=True)
    assert cached.is_cached
    cached.unpersist()
    assert not ingest.build_access_log(lines).is_cached


@pytest.mark.parametrize(
    "job", ["path_transitions", "hourly_request_series", "not_found_spike_hours", "heavy_hitter_paths", "top_referers"]
)
def test_lines_are_read_and_matched_once(spark, job):
    plan = getattr(jobs, job)(spark, data_dir("odd"))._jdf.queryExecution().sparkPlan().toString()
    tail = 1 if job == "top_referers" else 0
    uses = 2 if job == "path_transitions" else 1  # both sides share one shuffle
    assert plan.count("FileScan parquet") == uses
    assert plan.count("regexp_replace(") == uses + tail
    assert "Python" not in plan and "MapInPandas" not in plan

"""Estimating reports checked against exact answers and held-out data."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_connection, duck_rows, rows_of
from logscope.operators import forecast, sketches, traffic
from logscope.operators.ingest import PARSED_LINES_SQL
from logscope.plans import jobs
from logscope.sources import readers


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def log(spark, folder):
    return jobs._log(spark, folder).persist()


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


def test_approx_unique_hosts_within_five_percent(log, duck):
    est = rows_of(sketches.approx_unique_hosts(log))[0][0]
    exact = duck_rows(duck, PARSED_LINES_SQL + "SELECT count(DISTINCT host) FROM log")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_unique_hosts_is_zero_on_no_rows(log):
    assert rows_of(sketches.approx_unique_hosts(log.limit(0))) == [(0,)]


def test_approx_daily_unique_hosts_within_five_percent(log, duck):
    est = dict(rows_of(sketches.approx_daily_unique_hosts(log)))
    exact = dict(duck_rows(duck, PARSED_LINES_SQL + "SELECT CAST(time AS DATE), count(DISTINCT host) FROM log GROUP BY 1"))
    assert set(est) == set(exact)
    for day, hosts in exact.items():
        assert abs(est[day] - hosts) <= 0.05 * hosts


def test_quantiles_are_sizes_with_ranks_near_target(log, duck):
    sizes = sorted(r[0] for r in duck_rows(duck, PARSED_LINES_SQL + "SELECT content_size FROM log"))
    n = len(sizes)
    for q, size in rows_of(sketches.approx_content_size_quantiles(log)):
        assert size in set(sizes)
        # Some position of this value must lie within 0.01 n of q n.
        first = sizes.index(size)
        last = n - 1 - sizes[::-1].index(size)
        target = q * n
        assert first - 0.01 * n <= target <= last + 1 + 0.01 * n


def test_quantiles_on_no_rows_are_null(log):
    rows = rows_of(sketches.approx_content_size_quantiles(log.limit(0)))
    assert sorted(rows) == [(0.5, None), (0.9, None), (0.99, None)]


def test_heavy_hitters_report_every_heavy_path_and_no_light_one(log):
    exact = dict(rows_of(traffic.path_counts(log)))
    n = sum(exact.values())
    reported = dict(rows_of(sketches.heavy_hitter_paths(log)))
    for path, count in exact.items():
        if count >= 0.01 * n:
            assert path in reported
        if count < 0.005 * n:
            assert path not in reported
    for path, est in reported.items():
        assert abs(est - exact[path]) <= 0.001 * n


def test_heavy_hitters_among_more_paths_than_are_tracked(spark):
    # Made up: two heavy paths among 20,000 that occur once or twice.
    n = 40_000
    path = F.when(F.col("id") % 10 == 0, "/a").when(F.col("id") % 50 == 1, "/b").otherwise(
        F.concat(F.lit("/rare/"), (F.col("id") % 20_000).cast("string"))
    )
    reported = dict(rows_of(sketches.heavy_hitter_paths(spark.range(n).select(path.alias("path")), tracked=4000)))
    assert set(reported) == {"/a", "/b"}
    assert abs(reported["/a"] - n / 10) <= 0.001 * n and abs(reported["/b"] - n / 50) <= 0.001 * n


def test_sampled_status_share_within_bound(spark, folder, log):
    exact = dict(rows_of(traffic.status_counts(log)))
    n = sum(exact.values())
    shares = dict(rows_of(sketches.sampled_status_share(readers.read_access_lines(spark, folder), seed=11)))
    for status, share in shares.items():
        s = exact[status] / n
        assert abs(share - s) <= 3 * math.sqrt(s * (1 - s) / (0.1 * n)) + 0.001
    assert abs(sum(shares.values()) - 1.0) < 1e-9


def test_forecast_beats_a_flat_average_on_a_held_out_week(log):
    series = forecast.hourly_requests(log)
    last = series.agg(F.max("hour_start")).first()[0]
    cut = F.lit(last) - F.expr("INTERVAL 7 DAYS")
    history = log.where(F.col("time") <= cut)
    history_end = forecast.hourly_requests(history).agg(F.max("hour_start")).first()[0]
    held_out = dict(rows_of(series.where(F.col("hour_start") > F.lit(history_end))))
    predicted = dict(
        (r[0], r[1]) for r in rows_of(forecast.request_volume_forecast(forecast.hourly_requests(history), horizon_hours=len(held_out)))
    )
    assert set(predicted) == set(held_out)
    flat = sum(r[1] for r in rows_of(forecast.hourly_requests(history))) / max(
        1, forecast.hourly_requests(history).count()
    )
    mae = sum(abs(predicted[h] - held_out[h]) for h in held_out) / len(held_out)
    mae_flat = sum(abs(flat - held_out[h]) for h in held_out) / len(held_out)
    assert mae < mae_flat


def test_clusters_cover_every_host(log, spark, folder):
    rows = rows_of(jobs.host_behavior_clusters(spark, folder).select("host", "cluster", "cluster_hosts"))
    assert len(rows) == traffic.host_counts(log).count()
    sizes = Counter(cluster for _, cluster, _ in rows)
    assert all(sizes[cluster] == size for _, cluster, size in rows)


def test_wrong_clocks_change_no_forecast(spark, folder, tmp_path):
    # Made-up lines from servers whose clocks are years ahead and behind.
    lines = spark.read.parquet(f"{folder}/access_lines.parquet")
    wrong = spark.createDataFrame(
        [("w/f", i, f'h - - [01/Jan/{year}:00:00:00 +0000] "GET / HTTP/1.1" 200 1') for i, year in enumerate((1970, 2031, 9999))],
        "log_file string, line_no long, value string",
    ).withColumn("received_at", F.lit("2024-07-01 00:00:00").cast("timestamp"))
    lines.unionByName(wrong).write.parquet(str(tmp_path / "access_lines.parquet"))
    expected = rows_of(jobs.request_volume_forecast(spark, folder))
    assert len(expected) == 168 and rows_of(jobs.request_volume_forecast(spark, str(tmp_path))) == expected
    series = forecast.hourly_requests(jobs._log(spark, str(tmp_path)))
    assert series.agg(F.sum("requests")).first()[0] == jobs._log(spark, str(tmp_path)).count()

"""Approximate reports that run in one pass with bounded memory.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna based ``percentile_approx``; both are mergeable partial
aggregates, so they scale with the data without a large shuffle. Heavy
hitters use its frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators import ingest

# Relative standard deviation asked of HyperLogLog++; 1% keeps estimates well
# inside a 5% error bound.
HLL_RSD = 0.01


def approx_unique_hosts(log: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Estimated number of distinct host texts (0 on no rows)."""
    return log.agg(F.approx_count_distinct("host", rsd).alias("hosts"))


def approx_daily_unique_hosts(log: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Estimated distinct hosts per calendar date."""
    return (
        log.groupBy(F.to_date("time").alias("date"))
        .agg(F.approx_count_distinct("host", rsd).alias("hosts"))
        .orderBy("date")
    )


def approx_content_size_quantiles(
    log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``content_size``: one row per ``q``.

    Each size is a value of the data whose rank is within ``n / accuracy`` of
    ``q * n``. ``size`` is NULL when there are no rows.
    """
    qs = [float(q) for q in quantiles]
    est = log.agg(
        F.percentile_approx("content_size", qs, accuracy).alias("sizes")
    )
    rows = F.array(
        *[
            F.struct(F.lit(q).alias("q"), F.col("sizes").getItem(i).alias("size"))
            for i, q in enumerate(qs)
        ]
    )
    return est.select(F.inline(rows)).select("q", F.col("size").cast("bigint").alias("size"))


def heavy_hitter_paths(log: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Paths with at least ``share`` of all requests, with estimated counts.

    A frequent-items sketch of ``tracked`` paths is built per task and merged.
    It bounds memory whatever the number of distinct paths, and its estimates
    are off by less than ``4 / tracked`` of all requests. The same margin is
    granted to the threshold, so every path with ``share`` is reported.
    """
    most = int(1 / share) * 2  # no more paths can have half of the share
    found = log.agg(F.expr(f"approx_top_k(path, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select(F.inline("top"), "n")
        .where(F.col("count") >= (share - 4 / tracked) * F.col("n"))
        .select(F.col("item").alias("path"), F.col("count").alias("requests"))
        .orderBy(F.desc("requests"), F.asc("path"))
    )


def sampled_status_share(lines: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Each status's share of a Bernoulli sample of the log (NULL a group).

    Raw lines are sampled, so only the sample is parsed.
    """
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = ingest.build_access_log(sample).groupBy("status").agg(F.count(F.lit(1)).alias("c"))
    # One row per status, so the global window sees a handful of rows.
    total = F.sum("c").over(Window.partitionBy())
    return counts.select("status", (F.col("c") / total).alias("share")).orderBy(
        F.col("status").asc_nulls_first()
    )

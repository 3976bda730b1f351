"""How many visitors any two periods share, from small summaries of each day.

A day's hosts are summarized in a theta sketch, whose size has a fixed limit
however many hosts there are. Sketches can be united and intersected, so ranges
of dates are compared without the log, and new lines only add summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.ingest import ALL_PARSED_LINES_SQL

#: Hosts a sketch keeps, as a power of two. Above that, estimates have a
#: standard error of 1 / sqrt(2 ** 14), 0.8 %.
SKETCH_SIZE = 14

SUMMARY_SCHEMA = "date date, hosts binary, batch string"


def summarize_daily_hosts(log: DataFrame) -> DataFrame:
    """``date, hosts``: a sketch of each calendar date's hosts."""
    return log.groupBy(F.to_date("time").alias("date")).agg(F.theta_sketch_agg("host", SKETCH_SIZE).alias("hosts"))


def add_daily_hosts(log: DataFrame, path: str, batch: str) -> None:
    """Add the hosts of one ``batch`` of log rows to the summaries at ``path``.

    Earlier batches aren't read. Adding a batch again replaces its summaries.
    """
    (
        summarize_daily_hosts(log)
        .withColumn("batch", F.lit(batch))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_daily_hosts(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of all batches at ``path``."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def weeks_of(summaries: DataFrame) -> DataFrame:
    """``start, end`` of every week, Monday to Sunday, with log rows."""
    monday = F.to_date(F.date_trunc("week", "date"))
    return summaries.select(monday.alias("start")).distinct().withColumn("end", F.date_add("start", 6))


def visitor_overlap(summaries: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Estimated hosts of every two date ranges, and of both.

    ``summaries`` comes from :func:`read_daily_hosts`. ``ranges`` has ``start``
    and ``end``, both dates included; by default these are the weeks with log
    rows. Ranges may overlap but must start on different dates. One without log
    rows has no hosts. Columns: ``a_start, b_start, a_hosts, b_hosts,
    shared_hosts``.
    """
    ranges = weeks_of(summaries) if ranges is None else ranges
    days = ranges.select("start", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("date"))
    # One row per range, so the pairs are no more than those asked for.
    found = (
        days.join(summaries, "date", "left")
        .groupBy("start")
        .agg(F.theta_union_agg("hosts", SKETCH_SIZE).alias("hosts"))
    )
    a, b = (found.select(F.col("start").alias(f"{x}_start"), F.col("hosts").alias(x)) for x in "ab")
    return a.join(b, F.col("a_start") < F.col("b_start")).select(
        "a_start",
        "b_start",
        F.theta_sketch_estimate("a").alias("a_hosts"),
        F.theta_sketch_estimate("b").alias("b_hosts"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_hosts"),
    )


# Exact figures that the estimates come near to (DuckDB, over ``access_lines``
# and ``edge_lines``).
WEEKLY_VISITOR_OVERLAP_SQL = ALL_PARSED_LINES_SQL + """
, weekly AS (SELECT DISTINCT CAST(date_trunc('week', time) AS DATE) AS week, host FROM log),
sizes AS (SELECT week, count(*) AS hosts FROM weekly GROUP BY week),
shared AS (
  SELECT a.week AS a_start, b.week AS b_start, count(*) AS hosts
  FROM weekly a JOIN weekly b ON a.host = b.host AND a.week < b.week GROUP BY 1, 2
)
SELECT a.week AS a_start, b.week AS b_start, a.hosts AS a_hosts, b.hosts AS b_hosts, coalesce(s.hosts, 0) AS shared_hosts
FROM sizes a JOIN sizes b ON a.week < b.week LEFT JOIN shared s ON s.a_start = a.week AND s.b_start = b.week
"""

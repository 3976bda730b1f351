"""Nightly job: add the lines received since the last run and refresh the daily report.

Four tables live below one folder and grow from run to run:

* ``lines/table=log``, the request log, and ``lines/table=quarantine``, lines
  without a valid time, both with the run that added them;
* ``files``, the log files of which each run received lines;
* ``daily``, the report, one partition per date.

Runs have names that sort in the order of receipt, such as dates. A run adds
only lines whose ``(log_file, line_no)`` no earlier run has added, in
partitions of its own. It looks for them only in the runs that received lines of
the same log files, so a night costs the same however long the log has grown.
Then it recomputes the report of the dates it touched from
the stored log. So a failed or repeated run replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import ingest
from logscope.operators.ingest import PARSED_LINES_SQL
from logscope.plans.merge import KEY, summarize_deliveries
from logscope.sources.storage import read_if_written

LINES_SCHEMA = (
    "log_file string, line_no bigint, received_at timestamp, value string, reason string, host string, "
    "path string, status int, content_size bigint, time timestamp_ntz, table string, date date, run string"
)


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All lines added so far: log rows and quarantined lines."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{tables}/lines")


def _write_files(files: DataFrame, tables: str) -> None:
    """Store ``log_file, run``, in place of what the same runs wrote before."""
    (
        files.distinct()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(f"{tables}/files")
    )


def runs_with_same_files(lines: DataFrame, tables: str, run: str) -> list[str]:
    """The runs before ``run`` that received lines of the log files in ``lines``.

    Tables that have lines but no ``files`` yet get them here, from all lines.
    """
    spark = lines.sparkSession
    if read_if_written(spark, f"{tables}/files") is None:
        if read_if_written(spark, f"{tables}/lines") is None:
            return []
        _write_files(read_lines(spark, tables).select("log_file", "run"), tables)
    files = spark.read.schema("log_file string, run string").parquet(f"{tables}/files")
    same = files.where(F.col("run") < run).join(lines.select("log_file").distinct(), "log_file", "left_semi")
    return [row.run for row in same.select("run").distinct().collect()]  # one name per run


def add_received_lines(lines: DataFrame, tables: str, run: str) -> None:
    """Parse and store the lines that no earlier run has added.

    Of several copies of a line the one received first counts.
    """
    new = summarize_deliveries(lines).select(*KEY, F.col("first_received_at").alias("received_at"), "value")
    runs = runs_with_same_files(lines, tables, run)
    # Before the lines, so that none are ever stored without their files.
    _write_files(lines.select("log_file", F.lit(run).alias("run")), tables)
    if runs and read_if_written(lines.sparkSession, f"{tables}/lines") is not None:
        earlier = read_lines(lines.sparkSession, tables).where(F.col("run").isin(runs))
        new = new.join(earlier, KEY, "left_anti")
    usable = F.col("time").isNotNull()
    rows = ingest.fill_missing_size(ingest.parse_wide(new)).select(
        *KEY,
        "received_at",
        F.when(~usable, F.col("value")).alias("value"),
        ingest.quarantine_reason().alias("reason"),
        *ingest.LOG_FIELDS,
        F.when(usable, F.lit("log")).otherwise(F.lit("quarantine")).alias("table"),
        F.to_date("time").alias("date"),
        F.lit(run).alias("run"),
    )
    (
        rows.hint("rebalance", "table", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table", "date", "run")
        .parquet(f"{tables}/lines")
    )


def refresh_daily_report(spark: SparkSession, tables: str, run: str) -> None:
    """Recompute the report of every date to which ``run`` added log rows."""
    log = read_lines(spark, tables).where("table = 'log'")
    # One row per calendar date, which then prunes the scan of the log.
    dates = [row.date for row in log.where(F.col("run") == run).select("date").distinct().collect()]
    report = (
        log.where(F.col("date").isin(dates))
        .groupBy("date", "host")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("content_size").alias("bytes"),
            F.count_if(F.col("status") == 404).alias("not_found"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
            F.max("received_at").alias("last_received_at"),
        )
        .groupBy("date")
        .agg(
            F.sum("requests").alias("requests"),
            F.count(F.lit(1)).alias("hosts"),
            *[F.sum(name).alias(name) for name in ("bytes", "not_found", "server_errors")],
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(f"{tables}/daily")
    )


def read_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """The daily report as the last run left it."""
    schema = (
        "date date, requests bigint, hosts bigint, bytes bigint, not_found bigint, "
        "server_errors bigint, last_received_at timestamp"
    )
    report = spark.read.schema(schema).parquet(f"{tables}/daily")
    return report.select("date", *[c for c in report.columns if c != "date"])


def nightly_log_run(lines: DataFrame, tables: str, run: str) -> DataFrame:
    """Add one night's received ``lines`` to the ``tables`` and return the report."""
    add_received_lines(lines, tables, run)
    refresh_daily_report(lines.sparkSession, tables, run)
    return read_daily_report(lines.sparkSession, tables)


def catch_up(lines: DataFrame, tables: str, runs: int = 3) -> DataFrame:
    """Work through a backlog in ``runs`` runs of equally long periods of receipt.

    Each run is named after the start of its period.
    """
    spark = lines.sparkSession
    second = F.unix_seconds("received_at")
    first, last = lines.agg(F.min(second), F.max(second)).first()
    first, last = first or 0, last or 0
    length = (last - first) // runs + 1
    for start in range(first, first + runs * length, length):
        period = lines.where((second >= start) & (second < start + length))
        nightly_log_run(period, tables, f"received-{start:012d}")
    return read_daily_report(spark, tables)


# Reference SQL (DuckDB) for the report after all runs, over ``access_lines``.
NIGHTLY_LOG_RUN_SQL = PARSED_LINES_SQL.replace(
    "FROM access_lines",
    """FROM (SELECT * FROM access_lines QUALIFY row_number() OVER (
         PARTITION BY log_file, line_no ORDER BY received_at, value NULLS LAST) = 1)""",
) + """
SELECT CAST(time AS DATE) AS date, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(coalesce(content_size, 0)) AS BIGINT) AS bytes, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, max(received_at) AS last_received_at
FROM parsed WHERE time IS NOT NULL GROUP BY 1
"""

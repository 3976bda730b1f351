"""Streaming ingest of raw lines into a deduplicated request table.

Each line is identified by ``(log_file, line_no)``. The first delivery of a
key decides: if its value parses with a valid time the row goes to the
request table, otherwise to the quarantine; later copies of the key are
ignored, even with a different value.

Every micro-batch (``foreachBatch``):

1. keeps the earliest delivery of each key within the batch,
2. drops keys already recorded by an earlier batch (anti-join with the key
   table, which is partitioned by groups of log files, so the join reads only
   the groups the batch touches),
3. writes new rows to the request table (partitioned by ``date`` and batch)
   and to the quarantine (partitioned by batch), and only then
4. records the batch's keys.

Writes of a batch replace that batch's own partitions, so a batch re-run
after a failure gives the same tables; keys recorded twice are harmless. The
streaming checkpoint keeps the source position, so a stopped query resumes
where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import ingest
from logscope.operators.ingest import PARSED_LINES_SQL
from logscope.plans.ingest import LOG_COLUMNS
from logscope.sources.storage import read_if_written

KEY = ["log_file", "line_no"]
#: Partitions of the key table, however many log files there are.
FILE_GROUPS = 256
TABLE_COLUMNS = ["log_file", "line_no", "received_at", *LOG_COLUMNS]
TABLE_SCHEMA = (
    "log_file string, line_no bigint, received_at timestamp, host string, path string, "
    "status int, content_size bigint, time timestamp_ntz"
)


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _file_group() -> Column:
    return F.pmod(F.xxhash64("log_file"), F.lit(FILE_GROUPS)).cast("int").alias("file_group")


def recorded_keys(batch: DataFrame, keys_path: str, batch_id: int) -> DataFrame | None:
    """Keys that earlier batches recorded for the log files of this one.

    Only the groups of these log files are read.
    """
    keys = read_if_written(batch.sparkSession, keys_path)
    if keys is None:
        return None
    groups = [row.file_group for row in batch.select(_file_group()).distinct().collect()]
    return keys.where(F.col("file_group").isin(groups) & (F.col("batch") < batch_id)).select(*KEY)


def ingest_writer(table_path: str, quarantine_path: str, keys_path: str):
    """``foreachBatch`` function of the incremental ingest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("received_at", F.col("value").isNull(), "value")
        first = batch.groupBy(*KEY).agg(
            F.min_by(F.struct("received_at", "value"), order).alias("_first")
        ).select(*KEY, "_first.received_at", "_first.value")
        seen = recorded_keys(batch, keys_path, batch_id)
        new = first if seen is None else first.join(seen, KEY, "left_anti")
        # Each line is parsed once; only the quarantine needs its text.
        text = F.when(F.col("time").isNull(), F.col("value")).alias("value")
        parsed = ingest.parse_wide(new).select(*TABLE_COLUMNS, text).persist()
        try:
            good = ingest.fill_missing_size(parsed.where(F.col("time").isNotNull()))
            rows = good.select(*TABLE_COLUMNS).withColumn("date", F.to_date("time")).withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            _overwrite_partitions(rows, table_path, "date", "batch")
            bad = parsed.where(F.col("time").isNull()).select(
                *KEY, "received_at", "value", ingest.quarantine_reason().alias("reason"), F.lit(batch_id).cast("long").alias("batch")
            )
            _overwrite_partitions(bad, quarantine_path, "batch")
            keys = parsed.select(*KEY, F.lit(batch_id).cast("long").alias("batch"), _file_group())
            # One task writes a group, so the number of files doesn't grow with that of tasks or logs.
            keys = keys.repartition("file_group").sortWithinPartitions("file_group", *KEY)
            keys.write.mode("append").partitionBy("file_group").parquet(keys_path)
        finally:
            parsed.unpersist()

    return write


def start_incremental_ingest(lines: DataFrame, table_path: str, quarantine_path: str,
                             keys_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the ingest query over a stream of raw lines."""
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(ingest_writer(table_path, quarantine_path, keys_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_request_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated request table written by the ingest."""
    table = read_if_written(spark, table_path)
    return spark.createDataFrame([], TABLE_SCHEMA) if table is None else table.select(*TABLE_COLUMNS)


# Reference SQL (DuckDB): the earliest delivery of each key, when it parses.
INGEST_ACCESS_LOG_INCREMENTAL_SQL = PARSED_LINES_SQL.replace(
    "  FROM access_lines\n",
    """  FROM (SELECT log_file, line_no,
               arg_min(received_at, (received_at, value IS NULL, value)) AS received_at,
               arg_min_null(value, (received_at, value IS NULL, value)) AS value
        FROM access_lines GROUP BY log_file, line_no)
""",
) + """
SELECT log_file, line_no, received_at, host, path, status,
       coalesce(content_size, 0) AS content_size, time
FROM parsed WHERE time IS NOT NULL
"""

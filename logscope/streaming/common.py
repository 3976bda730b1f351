"""Shared pieces of the streaming jobs.

Rows: a stream of raw lines (``log_file, line_no, received_at, value``) is
parsed with the batch parser. A row is *kept* when its line parses with a
valid time and it arrived at most ``MAX_DELAY`` after the request's UTC
instant (wall time minus offset). That rule looks at one row only, so the
result does not depend on how the stream is cut into micro-batches.

Counts: every micro-batch adds its own *partial* counts per window to a table
partitioned by date and batch, and readers combine them. The stream itself
holds no state, so a batch costs what its own lines cost. Re-running a batch
after a failure overwrites its own partitions: each line counts once.

Closing: a window is closed once lines received ``CLOSE_AFTER`` past its end
have arrived. No line received later can still be kept for it. Logged times
have no say in this, so a server whose clock runs ahead closes nothing. Files
of a backlog may come out of order, so a batch can still hold lines for a closed
window. That window is then closed again with all its counts, and readers take
what was written last.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.operators import ingest, quality
from logscope.sources import readers
from logscope.sources.storage import read_if_written

MAX_DELAY = timedelta(hours=6)
#: Wall clocks are at most 12 hours behind UTC.
CLOSE_AFTER = MAX_DELAY + timedelta(hours=12)

#: Turns kept rows, or the counts of a table, into something else.
Step = Callable[[DataFrame], DataFrame]


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, table: str = "access_lines"
) -> DataFrame:
    """Stream the ``<table>*.parquet`` files, or folders of part files, of ``folder``."""
    reader = spark.readStream.schema(readers.ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def kept_rows(lines: DataFrame) -> DataFrame:
    """Parsed rows with a valid time that arrived in time, with their ``date``."""
    rows = ingest.log_rows(lines)
    delay = quality.delay_micros(F.col("received_at"), F.col("time"), F.col("offset_seconds"))
    return rows.where(delay <= MAX_DELAY // timedelta(microseconds=1)).withColumn("date", F.to_date("time"))


def in_windows(rows: DataFrame, size: str) -> DataFrame:
    """``rows`` with the ``window_start`` of the wall-clock window they fall into."""
    return rows.withColumn("window_start", F.window("time", size)["start"])


def start_counting(
    lines: DataFrame,
    run_path: str,
    count: Step,
    closed: Step | None = None,
    window: timedelta = timedelta(hours=1),
    available_now: bool = True,
) -> StreamingQuery:
    """Count a stream of lines into tables under ``run_path``.

    ``count`` aggregates the kept rows of a batch and keeps their ``date``. If
    ``closed`` is given, it gets the partial counts of the windows (of length
    ``window``) that a batch closes, and its result is appended to the table of
    closed windows. A window is handed to it once, and again with all its counts
    if a later batch adds lines received before it closed. ``closed`` keeps the
    ``window_start``; :func:`read_closed` returns the last result of each window.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(count(kept_rows(batch)), f"{run_path}/counts", batch_id, "date")
        if closed is None:
            return
        before = _newest_received(spark, run_path, batch_id - 1)
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        newest = max((x for x in (before, newest) if x is not None), default=None)
        _write_batch(spark.createDataFrame([(newest,)], "newest long"), f"{run_path}/received", batch_id)
        counts = read_if_written(spark, f"{run_path}/counts")
        if newest is None or counts is None:
            return
        closing = _closed_between(counts, before, newest, window)
        if before is not None:
            late = counts.where((F.col("_batch") == batch_id) & _closed_by(before, window))
            late = late.select("date", "window_start").distinct()
            dates = [row.date for row in late.select("date").distinct().collect()]
            if dates:
                _write_batch(late.select("window_start"), f"{run_path}/reopened", batch_id)
                again = counts.where(F.col("date").isin(dates)).join(late, ["date", "window_start"], "left_semi")
                closing = closing.unionByName(again)
        _write_batch(closed(closing), f"{run_path}/closed", batch_id)

    writer = lines.writeStream.option("checkpointLocation", f"{run_path}/checkpoint").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (
        rows.withColumn("_batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "_batch")
        .parquet(path)
    )


def _newest_received(spark: SparkSession, run_path: str, batch_id: int) -> int | None:
    """Newest time of receipt up to a batch, in microseconds since 1970."""
    received = read_if_written(spark, f"{run_path}/received/_batch={batch_id}")
    return None if received is None else received.first()[0]


def _closed_between(counts: DataFrame, before: int | None, newest: int, window: timedelta) -> DataFrame:
    """Counts of the windows closed by ``newest`` but not yet by ``before``; reads only their dates."""

    found = counts.where(_closed_by(newest, window))
    if before is not None:
        start = _last_start(before, window)
        found = found.where((F.col("date") >= F.lit(start.date())) & (F.col("window_start") > _wall_clock(start)))
    return found


def _closed_by(received: int, window: timedelta) -> F.Column:
    """Whether a line received at this time closes the window."""
    start = _last_start(received, window)
    return (F.col("date") <= F.lit(start.date())) & (F.col("window_start") <= _wall_clock(start))


def _last_start(received: int, window: timedelta) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=received) - CLOSE_AFTER - window


def _wall_clock(time: datetime) -> F.Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def read_counts(spark: SparkSession, run_path: str, schema: str) -> DataFrame:
    """Partial counts of all batches; none (in ``schema``) before the first."""
    return _read(spark, f"{run_path}/counts", schema)


def read_closed(spark: SparkSession, run_path: str, schema: str) -> DataFrame:
    """The last result of every closed window, in the columns of ``schema``."""
    closed = _read(spark, f"{run_path}/closed", f"{schema}, _batch long")
    again = _read(spark, f"{run_path}/reopened", "window_start timestamp_ntz, _batch long")
    last = again.groupBy("window_start").agg(F.max("_batch").alias("last"))
    found = closed.join(last, "window_start", "left").where("last IS NULL OR _batch >= last")
    return found.select(*[c for c in closed.columns if c != "_batch"])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    nothing = spark.createDataFrame([], schema)
    table = read_if_written(spark, path)
    return nothing if table is None else table.select(*nothing.columns)

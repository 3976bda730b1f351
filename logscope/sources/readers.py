"""Readers for raw access log input.

Two shapes of input are supported:

* a line table (Parquet) with ``log_file, line_no, received_at, value`` as a
  log collector stores it, and
* plain or gzip-compressed text files, one request per line.

Both are ordinary Spark scans: the Parquet reader prunes columns and pushes
filters into the files, and the text reader splits plain files into many
tasks. A gzip file cannot be split, so a large log should arrive as many
files to be read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = "log_file string, line_no bigint, received_at timestamp, value string"
LOG_FILES_SCHEMA = (
    "log_file string, server string, rotated_at timestamp, delivered_at timestamp, "
    "line_count bigint, compression string"
)
HOST_LABELS_SCHEMA = "host string, label string, labeled_at timestamp, analyst string"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_access_lines(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The collector's line table: ``log_file, line_no, received_at, value``.

    ``partitions`` shuffles the lines into so many tasks before they are
    parsed, for input that Spark can't split, such as one large row group.
    """
    lines = read_table(spark, folder, "access_lines")
    return lines.repartition(partitions) if partitions else lines


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the web servers and of the edge servers in front of them."""
    return read_access_lines(spark, folder).unionByName(read_table(spark, folder, "edge_lines"))


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archive manifest: one row per delivery of a rotated log file."""
    return read_table(spark, folder, "log_files")


def read_host_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Analysts' robot or human labels for client hosts."""
    return read_table(spark, folder, "host_labels")


def read_log_lines(
    spark: SparkSession, paths: str | Iterable[str], line_ending: str = "\n"
) -> DataFrame:
    """Read text log files, plain or gzip, into one ``value`` row per line.

    ``paths`` may name files, folders or globs; a folder is read whole in one
    scan. All lines end in ``line_ending``, which is ``"\\n"`` or ``"\\r\\n"``.
    Nothing else is removed: other carriage returns and invalid UTF-8 bytes
    stay as read. A blank line gives ``''``; no row is NULL.
    """
    if line_ending not in ("\n", "\r\n"):
        raise ValueError(f"lines end in a newline, after a carriage return or not, not {line_ending!r}")
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", line_ending).option("recursiveFileLookup", True).text(paths)

"""Audits of raw input: NULLs, unparsable lines, duplicates, lateness, gaps.

These read the raw line table (``log_file, line_no, received_at, value``)
or the archive manifest rather than the request log, because they explain
what the log leaves out.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest
from logscope.operators.ingest import PARSED_LINES_SQL

PARSED_FIELDS = ingest.PARSED_FIELDS


def null_line_count(lines: DataFrame) -> DataFrame:
    """``null_lines``: raw lines that are NULL; a blank line is not NULL."""
    return lines.agg(F.count_if(F.col("value").isNull()).alias("null_lines"))


def any_field_null(fields=PARSED_FIELDS):
    """True when any of ``fields`` is NULL."""
    cond = F.lit(False)
    for c in fields:
        cond = cond | F.col(c).isNull()
    return cond


def incomplete_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows missing any field; ``''`` is not missing."""
    return parsed.where(any_field_null()).select(*PARSED_FIELDS)


def lines_without_size(lines: DataFrame) -> DataFrame:
    """Non-NULL raw lines whose last character is not an ASCII digit."""
    return lines.where(F.col("value").isNotNull() & ~F.col("value").rlike("[0-9]\\z")).select(
        "value"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column of ``df``, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def log_quality_audit(lines: DataFrame) -> DataFrame:
    """One-row audit of a raw log, computed in a single scan.

    Lines, NULL lines, lines without a trailing size digit, incomplete parses,
    NULLs per parsed field, and NULL sizes left after the zero fill.
    """
    wide = ingest.parse_wide(lines)
    filled_size = F.coalesce(F.col("content_size"), F.lit(0).cast("bigint"))
    return wide.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("null_lines"),
        F.count_if(F.col("value").isNotNull() & ~F.col("value").rlike("[0-9]\\z")).alias(
            "lines_without_size"
        ),
        F.count_if(any_field_null()).alias("incomplete_rows"),
        F.count_if(F.col("host").isNull()).alias("null_host"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("path").isNull()).alias("null_path"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("content_size").isNull()).alias("null_size"),
        F.count_if(filled_size.isNull()).alias("null_size_after_fill"),
    )


def server_daily_volume(lines: DataFrame) -> DataFrame:
    """Per server and parsed date: lines received, usable and unusable.

    Lines without a valid time fall in the server's NULL-date row.
    """
    wide = ingest.parse_wide(lines)
    return (
        wide.groupBy(clf.server_of("log_file").alias("server"), F.to_date("time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("time").isNotNull()).alias("usable"),
        )
        .withColumn("unusable", F.col("lines") - F.col("usable"))
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """(log_file, line_no) keys delivered in more than one row."""
    return (
        lines.groupBy("log_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


# Delay bands of late_arrival_report, by inclusive lower bound in seconds.
DELAY_BANDS = [("under_1m", None), ("1m_to_1h", 60), ("1h_to_24h", 3600), ("over_24h", 86400)]


def delay_band(delay_micros) -> "F.Column":
    band = F.lit(DELAY_BANDS[0][0])
    for name, lower in DELAY_BANDS[1:]:
        band = F.when(delay_micros >= F.lit(lower * 1_000_000), F.lit(name)).otherwise(band)
    return band


def delay_micros(received_at, time, offset_seconds):
    """Microseconds from a request's UTC instant to its receipt."""
    return F.unix_micros(received_at) - clf.instant_epoch_seconds(time, offset_seconds) * 1_000_000


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Lines per server and delay band (receipt minus the request's instant)."""
    wide = ingest.parse_wide(lines).where(F.col("time").isNotNull())
    delay = delay_micros(F.col("received_at"), F.col("time"), F.col("offset_seconds"))
    return (
        wide.groupBy(clf.server_of("log_file").alias("server"), delay_band(delay).alias("band"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def log_file_completeness(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered lines against the archive manifest, one row per log file.

    ``state`` is ``unlisted`` (not in the manifest), ``no_lines``,
    ``unknown`` (no declared count), ``complete`` (distinct line numbers,
    declared count and largest line number agree) or ``incomplete``.
    """
    received = lines.groupBy("log_file").agg(
        F.count_distinct("line_no").alias("received_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    listed = manifest.groupBy("log_file").agg(
        F.max_by("line_count", "delivered_at").alias("declared_lines"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    joined = listed.join(received, "log_file", "full_outer")
    received_lines = F.coalesce("received_lines", F.lit(0).cast("bigint"))
    state = (
        F.when(F.col("deliveries").isNull(), F.lit("unlisted"))
        .when(received_lines == 0, F.lit("no_lines"))
        .when(F.col("declared_lines").isNull(), F.lit("unknown"))
        .when(
            (received_lines == F.col("declared_lines"))
            & (F.col("max_line_no") == F.col("declared_lines")),
            F.lit("complete"),
        )
        .otherwise(F.lit("incomplete"))
    )
    return joined.select(
        "log_file",
        "declared_lines",
        received_lines.alias("received_lines"),
        "max_line_no",
        F.coalesce("deliveries", F.lit(0).cast("bigint")).alias("deliveries"),
        state.alias("state"),
    )


class IncompleteLogFiles(RuntimeError):
    """Raised when delivered log files are incomplete or missing from the manifest."""


def _problem_files(completeness: DataFrame, sample: int) -> tuple[int, list[str]]:
    bad = completeness.where(F.col("state").isin("incomplete", "unlisted"))
    names = [r["log_file"] for r in bad.orderBy("log_file").select("log_file").take(sample)]
    return (bad.count() if names else 0), names


def alert_incomplete_log_files(completeness: DataFrame, sample: int = 20) -> int:
    """Log a warning naming incomplete or unlisted files; return their number.

    Only a count and at most ``sample`` file names reach the driver.
    """
    total, names = _problem_files(completeness, sample)
    if total:
        logging.getLogger("logscope").warning(
            "%d log files incomplete or unlisted, e.g. %s", total, ", ".join(names)
        )
    return total


def assert_log_files_complete(completeness: DataFrame, sample: int = 20) -> None:
    """Fail when any file is ``incomplete`` or ``unlisted``."""
    total, names = _problem_files(completeness, sample)
    if total:
        raise IncompleteLogFiles(f"{total} log files incomplete or unlisted, e.g. {names}")


# Reference SQL (DuckDB) over the tables ``access_lines`` and ``log_files``.

NULL_LINE_COUNT_SQL = "SELECT count(*) FILTER (WHERE value IS NULL) AS null_lines FROM access_lines"

INCOMPLETE_ROWS_SQL = PARSED_LINES_SQL + """
SELECT host, "timestamp", path, status, content_size FROM parsed
WHERE host IS NULL OR "timestamp" IS NULL OR path IS NULL OR status IS NULL OR content_size IS NULL
"""

LINES_WITHOUT_SIZE_SQL = """
SELECT value FROM access_lines WHERE value IS NOT NULL AND NOT regexp_matches(value, '[0-9]$')
"""

NULL_PROFILE_SQL = PARSED_LINES_SQL + """
SELECT count(*) FILTER (WHERE host IS NULL) AS host,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
       count(*) FILTER (WHERE path IS NULL) AS path,
       count(*) FILTER (WHERE status IS NULL) AS status,
       count(*) FILTER (WHERE content_size IS NULL) AS content_size
FROM parsed
"""

LOG_QUALITY_AUDIT_SQL = PARSED_LINES_SQL + """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL) AS null_lines,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(value, '[0-9]$'))
         AS lines_without_size,
       count(*) FILTER (WHERE host IS NULL OR "timestamp" IS NULL OR path IS NULL
                        OR status IS NULL OR content_size IS NULL) AS incomplete_rows,
       count(*) FILTER (WHERE host IS NULL) AS null_host,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE path IS NULL) AS null_path,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE content_size IS NULL) AS null_size,
       count(*) FILTER (WHERE coalesce(content_size, 0) IS NULL) AS null_size_after_fill
FROM parsed
"""

SERVER_DAILY_VOLUME_SQL = PARSED_LINES_SQL + """
SELECT split_part(log_file, '/', 1) AS server, CAST(time AS DATE) AS date, count(*) AS lines,
       count(time) AS usable, count(*) - count(time) AS unusable
FROM parsed GROUP BY 1, 2
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT log_file, line_no, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM access_lines GROUP BY log_file, line_no HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = PARSED_LINES_SQL + """
SELECT split_part(log_file, '/', 1) AS server,
       CASE WHEN d >= 86400000000 THEN 'over_24h' WHEN d >= 3600000000 THEN '1h_to_24h'
            WHEN d >= 60000000 THEN '1m_to_1h' ELSE 'under_1m' END AS band,
       count(*) AS lines
FROM (SELECT log_file,
             epoch_us(received_at) - (CAST(epoch(time) AS BIGINT) - offset_seconds) * 1000000 AS d
      FROM parsed WHERE time IS NOT NULL)
GROUP BY 1, 2
"""

LOG_FILE_COMPLETENESS_SQL = """
WITH received AS (
  SELECT log_file, count(DISTINCT line_no) AS received_lines, max(line_no) AS max_line_no
  FROM access_lines GROUP BY log_file
), listed AS (
  SELECT log_file, arg_max_null(line_count, delivered_at) AS declared_lines, count(*) AS deliveries
  FROM log_files GROUP BY log_file
)
SELECT coalesce(l.log_file, r.log_file) AS log_file, l.declared_lines,
       coalesce(r.received_lines, 0) AS received_lines, r.max_line_no,
       coalesce(l.deliveries, 0) AS deliveries,
       CASE WHEN l.log_file IS NULL THEN 'unlisted'
            WHEN coalesce(r.received_lines, 0) = 0 THEN 'no_lines'
            WHEN l.declared_lines IS NULL THEN 'unknown'
            WHEN r.received_lines = l.declared_lines AND r.max_line_no = l.declared_lines
              THEN 'complete'
            ELSE 'incomplete' END AS state
FROM listed l FULL OUTER JOIN received r ON l.log_file = r.log_file
"""


def quarantine_reason_counts(lines: DataFrame) -> DataFrame:
    """Quarantined lines per server and reason, to see which server breaks how."""
    return (
        ingest.quarantine_unparsable_lines(lines)
        .groupBy(clf.server_of("log_file").alias("server"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


QUARANTINE_REASON_COUNTS_SQL = PARSED_LINES_SQL + r"""
SELECT split_part(log_file, '/', 1) AS server,
       CASE WHEN value IS NULL THEN 'null_line'
            WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN host IS NULL THEN 'no_match'
            ELSE 'bad_time' END AS reason,
       count(*) AS lines
FROM parsed WHERE time IS NULL GROUP BY 1, 2
"""

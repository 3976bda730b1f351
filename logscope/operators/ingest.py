"""Ingest: raw access log lines to the typed request log.

``lines`` is any DataFrame with a string column ``value`` (one row per raw
line); other columns such as ``log_file``, ``line_no`` and ``received_at`` are
carried along where an operator says so. Every operator is a lazy
DataFrame -> DataFrame function, so they compose with ``df.transform``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions import clf

PARSED_FIELDS = ["host", "timestamp", "path", "status", "content_size"]
LOG_FIELDS = ["host", "path", "status", "content_size", "time"]
LINE_KEYS = ["log_file", "line_no"]


def _present(df: DataFrame, names) -> list[str]:
    return [n for n in names if n in df.columns]


def parse_wide(lines: DataFrame) -> DataFrame:
    """All input columns plus every field the reports derive from a line.

    Adds ``host, timestamp, request, path, status, content_size, time,
    offset_seconds``. The line regex runs once per row: its packed rewrite is
    computed in one projection and cut apart in the next, and the fields are
    emitted through a generator so that filters on them stay above the parse
    instead of being pushed down as copies of the regex.
    """
    carried = list(lines.columns)
    # Each step below references the previous step's outputs several times;
    # Catalyst keeps such projections apart instead of inlining (and so
    # repeating) an expensive expression into every reference.
    packed = lines.select(*carried, clf.pack_line("value").alias("_packed"))
    split = packed.select(*carried, clf.packed_parts("_packed", "value").alias("_parts"))
    cut = split.select(*carried, *[c.alias(n) for n, c in clf.unpack_line("_parts").items()])
    timed = cut.select(
        *carried,
        "_host", "_request", "_status_token", "_size_token",
        clf.valid_time_text(F.col("_time_text")).alias("_timestamp"),
    )
    fields = F.struct(
        F.col("_host").alias("host"),
        F.col("_timestamp").alias("timestamp"),
        F.col("_request").alias("request"),
        clf.request_path(F.col("_request")).alias("path"),
        clf.integer_token(F.col("_status_token"), "int").alias("status"),
        clf.integer_token(F.col("_size_token"), "bigint").alias("content_size"),
        clf.clf_wall_time(F.col("_timestamp"), validated=True).alias("time"),
        clf.clf_offset_seconds(F.col("_timestamp"), validated=True).alias("offset_seconds"),
    )
    # The generator is a barrier: filters on the fields stay above it rather
    # than being pushed down as copies of the whole parse.
    return timed.select(*carried, F.inline(F.array(fields)))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Split every raw line into host, time text, path, status and size.

    One row per input row, repeats and unparsable lines included (those give
    NULL fields). ``log_file`` and ``line_no`` are kept when present.
    """
    return parse_wide(lines).select(*_present(lines, LINE_KEYS), *PARSED_FIELDS)


def fill_missing_size(parsed: DataFrame, default: int = 0) -> DataFrame:
    """Replace a NULL ``content_size`` by ``default``; nothing else changes."""
    return parsed.withColumn("content_size", F.coalesce("content_size", F.lit(default).cast("bigint")))


def parse_log_time(parsed: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` text by ``time``, the wall clock it names.

    The UTC offset is ignored, months must be exactly ``Jan`` to ``Dec`` and
    impossible dates give NULL; the session time zone plays no part.
    """
    cols = [
        clf.clf_wall_time("timestamp").alias("time") if c == "timestamp" else F.col(c)
        for c in parsed.columns
    ]
    out = parsed.select(*cols)
    return out.select(*[c for c in out.columns if c != "time"], "time")


def log_rows(lines: DataFrame) -> DataFrame:
    """Wide parsed rows that reach the request log: valid time, size filled."""
    return fill_missing_size(parse_wide(lines)).where(F.col("time").isNotNull())


def build_access_log(lines: DataFrame, cache: bool = False) -> DataFrame:
    """The typed request log every report reads.

    One row per line that parses with a valid time; repeated rows all stay; a
    missing size becomes 0 and a NULL status keeps its row. With ``cache`` the
    result is persisted (memory, spilling to disk) for reuse by many reports.
    """
    log = log_rows(lines).select(*LOG_FIELDS)
    if cache:
        log = log.persist(StorageLevel.MEMORY_AND_DISK)
    return log


def quarantine_reason() -> Column:
    """Why a parsed row can't reach the log; NULL when it can."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_line"))
        .when(F.col("value").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("host").isNull(), F.lit("no_match"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
    )


def quarantine_unparsable_lines(lines: DataFrame) -> DataFrame:
    """Every raw line that cannot reach the request log, with the reason.

    ``null_line`` for a NULL value, ``blank`` for an empty or white-space
    line, ``no_match`` when the line does not parse, ``bad_time`` when it
    parses but its time is invalid. Quarantined rows plus log rows equal the
    input rows.
    """
    wide = parse_wide(lines)
    keep = _present(lines, ["log_file", "line_no", "received_at"])
    return (
        wide.select(*keep, "value", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB) for the parse, used to check the Spark operators. It
# states the same line grammar with explicit white-space classes, because
# DuckDB's regex engine does not count vertical tab as white space.
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_TOKEN = r'[^ \t\n\x0B\f\r"]'
LINE_PATTERN_SQL = (
    rf'(?s)^({_NWS}+){_WS}.*?\[([^\]]*)\]{_WS}+"(.*)"{_WS}+({_TOKEN}+)'
    rf"(?:{_WS}+({_TOKEN}+))?(?:{_WS}.*)?$"
)
PATH_PATTERN_SQL = rf"^{_WS}*{_NWS}+{_WS}+({_NWS}+){_WS}+HTTP{_NWS}*{_WS}*$"

# CTEs ``parsed`` (one row per line: keys, value, received_at, the parsed
# fields, request and offset) and ``log`` (the request log). Queries append a
# final SELECT.
PARSED_LINES_SQL = f"""
WITH matched AS (
  SELECT log_file, line_no, received_at, value,
         regexp_matches(value, '{LINE_PATTERN_SQL}') AS ok,
         regexp_extract(value, '{LINE_PATTERN_SQL}', ['host', 'tt', 'req', 'st', 'sz']) AS g
  FROM access_lines
), fields AS (
  SELECT log_file, line_no, received_at, value,
         CASE WHEN ok THEN g.host END AS host,
         CASE WHEN ok AND regexp_full_match(g.tt,
              '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
              THEN g.tt END AS "timestamp",
         CASE WHEN ok THEN g.req END AS request,
         CASE WHEN ok THEN regexp_extract(g.req, '{PATH_PATTERN_SQL}', 1) END AS path,
         CASE WHEN ok AND regexp_full_match(g.st, '[+-]?[0-9]+')
              THEN TRY_CAST(g.st AS INTEGER) END AS status,
         CASE WHEN ok AND regexp_full_match(g.sz, '[+-]?[0-9]+')
              THEN TRY_CAST(g.sz AS BIGINT) END AS content_size
  FROM matched
), parsed AS (
  SELECT *,
         CASE WHEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                 substr("timestamp", 4, 3)) IS NOT NULL
               AND CAST(substr("timestamp", 13, 2) AS INTEGER) < 24
               AND CAST(substr("timestamp", 16, 2) AS INTEGER) < 60
               AND CAST(substr("timestamp", 19, 2) AS INTEGER) < 60
              THEN TRY_CAST(printf('%s-%02d-%s %s', substr("timestamp", 8, 4),
                   list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                 substr("timestamp", 4, 3)),
                   substr("timestamp", 1, 2), substr("timestamp", 13, 8)) AS TIMESTAMP)
         END AS time,
         CASE WHEN substr("timestamp", 22, 1) = '-' THEN -1 ELSE 1 END
           * (CAST(substr("timestamp", 23, 2) AS INTEGER) * 3600
              + CAST(substr("timestamp", 25, 2) AS INTEGER) * 60) AS offset_seconds
  FROM fields
), log AS (
  SELECT host, path, status, coalesce(content_size, 0) AS content_size, time
  FROM parsed WHERE time IS NOT NULL
)
"""

# The same CTEs over the lines of the web servers and the edge servers together.
ALL_PARSED_LINES_SQL = PARSED_LINES_SQL.replace(
    "FROM access_lines", "FROM (FROM access_lines UNION ALL BY NAME FROM edge_lines)"
)


def each_line_once_sql(parsed: str) -> str:
    """``ALL_PARSED_LINES_SQL`` over the earliest delivery of every line alone."""
    lines = "(FROM access_lines UNION ALL BY NAME FROM edge_lines)"
    once = f"""(SELECT * FROM {lines} QUALIFY row_number() OVER (
         PARTITION BY log_file, line_no ORDER BY received_at, value NULLS LAST) = 1)"""
    return parsed.replace(lines, once)


PARSE_ACCESS_LINES_SQL = PARSED_LINES_SQL + """
SELECT log_file, line_no, host, "timestamp", path, status, content_size FROM parsed
"""

FILL_MISSING_SIZE_SQL = PARSED_LINES_SQL + """
SELECT host, "timestamp", path, status, coalesce(content_size, 0) AS content_size FROM parsed
"""

PARSE_LOG_TIME_SQL = PARSED_LINES_SQL + """
SELECT host, path, status, content_size, time FROM parsed
"""

BUILD_ACCESS_LOG_SQL = PARSED_LINES_SQL + """
SELECT host, path, status, content_size, time FROM log
"""

QUARANTINE_UNPARSABLE_LINES_SQL = PARSED_LINES_SQL + r"""
SELECT log_file, line_no, received_at, value,
       CASE WHEN value IS NULL THEN 'null_line'
            WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN host IS NULL THEN 'no_match'
            ELSE 'bad_time' END AS reason
FROM parsed WHERE time IS NULL
"""

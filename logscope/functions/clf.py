"""Column expressions that read Common Log Format (CLF) lines.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so parsing stays inside whole-stage code generation and never
crosses into a Python worker.

A line parses when it is::

    host WS anything [time text] WS "request" WS status [WS size] [WS anything]

The request ends at the last quote that is followed by white space and a
status token, so quotes inside the target and the ``"referer" "agent"`` tail
of the combined format are handled. An unparsable, blank or NULL line gives
NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line pattern. Groups: 1 host, 2 time text, 3 request, 4 status token,
# 5 size token. (?s) lets "anything" cross stray control characters.
LINE_PATTERN = (
    r'(?s)^(\S+)\s.*?\[([^\]]*)\]\s+"(.*)"\s+([^\s"]+)(?:\s+([^\s"]+))?(?:\s.*)?$'
)

# Same line, additionally requiring a size and the combined-format tail after
# it: groups 1 referer, 2 user agent.
COMBINED_TAIL_PATTERN = (
    r'(?s)^\S+\s.*?\[[^\]]*\]\s+".*"\s+[^\s"]+\s+[^\s"]+'
    r'\s+"([^"]*)"\s+"([^"]*)"(?:\s.*)?$'
)

# The bracketed time text: dd/Mon/yyyy:HH:mm:ss +hhmm or -hhmm.
TIME_TEXT_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"

# English month abbreviations in calendar order; the position is the month.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A three-token request whose third token starts with HTTP; group 1 is the path.
PATH_PATTERN = r"^\s*\S+\s+(\S+)\s+HTTP\S*\s*$"
METHOD_PATTERN = r"^\s*(\S+)"
PROTOCOL_PATTERN = r"^\s*\S+\s+\S+\s+(\S+)\s*$"

INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_token(token: Column, type_name: str) -> Column:
    """Cast a token to ``type_name`` when it is an integer literal, else NULL."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast(type_name))


def pack_line(value: Column | str) -> Column:
    """Rewrite a matching line as ``status size host time]request``.

    This is the only evaluation of the line regex. Status, size and host never
    hold white space and the time text never holds ``]``, so
    :func:`unpack_line` can cut the fields apart again without ambiguity. A
    rewrite is always shorter than its line, which tells a match from a miss
    (a miss returns the line unchanged).
    """
    return F.regexp_replace(F.make_valid_utf8(_as_col(value)), LINE_PATTERN, "$4 $5 $1 $2]$3")


def packed_parts(packed: Column | str, value: Column | str) -> Column:
    """``[status, size, host, time]request]`` of a packed line; NULL on a miss."""
    packed, value = _as_col(packed), F.make_valid_utf8(_as_col(value))
    return F.when(F.octet_length(packed) < F.octet_length(value), F.split(packed, " ", 4))


def unpack_line(parts: Column | str) -> dict[str, Column]:
    """Fields ``_host, _time_text, _request, _status_token, _size_token``.

    ``parts`` comes from :func:`packed_parts`; all fields are NULL when the
    line did not match.
    """
    parts = _as_col(parts)
    rest = parts.getItem(3)
    time_text = F.substring_index(rest, "]", 1)
    request = F.substring(rest, F.length(time_text) + 2, F.lit(2147483647))
    return {
        "_host": parts.getItem(2),
        "_time_text": time_text,
        "_request": request,
        "_status_token": parts.getItem(0),
        "_size_token": parts.getItem(1),
    }


def valid_time_text(time_text: Column) -> Column:
    """The time text when it has the CLF form, else NULL."""
    return F.when(time_text.rlike(TIME_TEXT_PATTERN), time_text)


def request_path(request: Column) -> Column:
    """Target of a ``METHOD target HTTP...`` request, else ``''``."""
    return F.regexp_extract(request, PATH_PATTERN, 1)


def request_method(request: Column) -> Column:
    """First white-space separated token of the request, as written."""
    return F.regexp_extract(request, METHOD_PATTERN, 1)


def request_protocol(request: Column) -> Column:
    """Third token when the request has exactly three tokens, else ``''``."""
    return F.regexp_extract(request, PROTOCOL_PATTERN, 1)


def clf_wall_time(time_text: Column | str, validated: bool = False) -> Column:
    """Wall-clock ``timestamp_ntz`` of CLF time text, ignoring the UTC offset.

    NULL when the text is NULL, malformed, names an unknown month or an
    impossible date. Built from substrings, so the session time zone plays no
    part and no daylight-saving gap can shift an hour. ``validated`` says the
    text already passed :func:`valid_time_text` (or is NULL).
    """
    t = _as_col(time_text) if validated else valid_time_text(_as_col(time_text))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(t, 4, 3))
    sec = F.substring(t, 19, 2).cast("int")
    ts = F.try_make_timestamp_ntz(
        F.substring(t, 8, 4).cast("int"),
        month.cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 13, 2).cast("int"),
        F.substring(t, 16, 2).cast("int"),
        sec,
    )
    return F.when((month > 0) & (sec < 60), ts)


def clf_offset_seconds(time_text: Column | str, validated: bool = False) -> Column:
    """UTC offset of CLF time text in seconds (``+0200`` gives 7200)."""
    t = _as_col(time_text) if validated else valid_time_text(_as_col(time_text))
    sign = F.when(F.substring(t, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return sign * (
        F.substring(t, 23, 2).cast("int") * 3600 + F.substring(t, 25, 2).cast("int") * 60
    )


def wall_epoch_seconds(time: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Computed from the date and clock fields, so it does not depend on the
    session time zone.
    """
    time = _as_col(time)
    return (
        F.unix_date(time.cast("date")).cast("long") * 86400
        + F.hour(time) * 3600
        + F.minute(time) * 60
        + F.second(time)
    )


def instant_epoch_seconds(time: Column | str, offset_seconds: Column | str) -> Column:
    """UTC instant of a wall-clock time: the wall time minus its offset."""
    return wall_epoch_seconds(time) - _as_col(offset_seconds)


def status_class(status: Column | str) -> Column:
    """``'1xx'`` to ``'5xx'`` for a status 100-599, else ``'other'`` (NULL too)."""
    status = _as_col(status)
    return F.when(
        status.between(100, 599),
        F.concat((status / 100).cast("int").cast("string"), F.lit("xx")),
    ).otherwise(F.lit("other"))


def server_of(log_file: Column | str) -> Column:
    """Server name: the log file name before its first ``/``."""
    return F.substring_index(_as_col(log_file), "/", 1)


def file_extension(path: Column | str) -> Column:
    """Lower-cased extension of the last path segment, query string removed.

    ``''`` when the segment has no dot or the path is ``''``.
    """
    path = _as_col(path)
    no_query = F.substring_index(path, "?", 1)
    segment = F.substring_index(no_query, "/", -1)
    return F.when(
        F.instr(segment, ".") > 0, F.lower(F.substring_index(segment, ".", -1))
    ).otherwise(F.lit(""))


def pack_combined_tail(value: Column | str) -> Column:
    """Rewrite a combined-format line as ``referer"agent``; others stay as they are."""
    return F.regexp_replace(F.make_valid_utf8(_as_col(value)), COMBINED_TAIL_PATTERN, '$1"$2')


def combined_tail_parts(packed: Column | str, value: Column | str) -> Column:
    """``[referer, agent]`` of a packed tail; NULL when the line has none.

    Neither field can hold a quote, and a rewrite is shorter than its line.
    """
    packed, value = _as_col(packed), F.make_valid_utf8(_as_col(value))
    return F.when(F.octet_length(packed) < F.octet_length(value), F.split(packed, '"', 2))


def referer_domain(referer: Column | str) -> Column:
    """Lower-cased host name of an ``http(s)://`` referer, else ``''``.

    A user name before the last ``@`` and a port are left out.
    """
    authority = F.regexp_extract(_as_col(referer), r"(?i)^https?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(authority, r"(?s)^.*@|:[0-9]+\z", ""))

"""Hand-written lines with the fields the parser must give them.

The lines are made up for the test. Each case is checked with ANSI mode on
and off and in a session time zone with daylight saving, because the parse
must depend on neither.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.operators import ingest

D = dt.datetime

# (line, host, timestamp text, path, status, size, wall-clock time)
CASES = [
    ('a.test - - [01/Jan/2024:00:00:01 -0400] "GET /index.html HTTP/1.0" 200 1200',
     "a.test", "01/Jan/2024:00:00:01 -0400", "/index.html", 200, 1200, D(2024, 1, 1, 0, 0, 1)),
    ('10.0.0.7 - - [01/Jan/2024:02:10:00 -0400] "GET /gone.txt HTTP/1.0" 404 -',
     "10.0.0.7", "01/Jan/2024:02:10:00 -0400", "/gone.txt", 404, None, D(2024, 1, 1, 2, 10)),
    ('b.test - - [02/Jan/2024:10:00:00 -0400] "GET /old" 404 -',
     "b.test", "02/Jan/2024:10:00:00 -0400", "", 404, None, D(2024, 1, 2, 10)),
    ('b.test - - [02/Jan/2024:10:00:05 -0400] "GET /two words HTTP/1.0" 404 -',
     "b.test", "02/Jan/2024:10:00:05 -0400", "", 404, None, D(2024, 1, 2, 10, 0, 5)),
    ('c.test - kim [02/Jan/2024:11:00:00 +0100] "POST /f?q=1 HTTP/1.1" 302 85',
     "c.test", "02/Jan/2024:11:00:00 +0100", "/f?q=1", 302, 85, D(2024, 1, 2, 11)),
    ('c.test - - [31/Jan/2024:23:30:00 -0400] "GET /big.iso HTTP/1.0" 200 3000000000',
     "c.test", "31/Jan/2024:23:30:00 -0400", "/big.iso", 200, 3000000000, D(2024, 1, 31, 23, 30)),
    ('d.test - - [10/Mar/2024:02:30:00 -0500] "GET /a" HTTP/1.0" 200 5',
     "d.test", "10/Mar/2024:02:30:00 -0500", '/a"', 200, 5, D(2024, 3, 10, 2, 30)),
    ('d.test - - [01/Jan/2024:04:00:00 -0400] "GET / HTTP/1.0" abc 5',
     "d.test", "01/Jan/2024:04:00:00 -0400", "/", None, 5, D(2024, 1, 1, 4)),
    ('d.test - - [31/Jun/2024:04:00:00 -0400] "GET / HTTP/1.0" 200 5',
     "d.test", "31/Jun/2024:04:00:00 -0400", "/", 200, 5, None),
    ('d.test - - [01/Jnu/2024:04:00:00 -0400] "GET / HTTP/1.0" 200 5',
     "d.test", "01/Jnu/2024:04:00:00 -0400", "/", 200, 5, None),
    ('d.test - - [01/jan/2024:04:00:00 -0400] "GET / HTTP/1.0" 200 5',
     "d.test", "01/jan/2024:04:00:00 -0400", "/", 200, 5, None),
    ('d.test - - [1/Jan/2024:04:00:00 -0400] "GET / HTTP/1.0" 200 5',
     "d.test", None, "/", 200, 5, None),
    ('d.test - - [01/Jan/2024:04:00:00 -0400] "GET / HTTP/1.0" 200',
     "d.test", "01/Jan/2024:04:00:00 -0400", "/", 200, None, D(2024, 1, 1, 4)),
    ('e.test - - [01/Jan/2024:05:00:00 -0400] "GET / HTTP/1.1" 200 7 "-" "agent 1.0"',
     "e.test", "01/Jan/2024:05:00:00 -0400", "/", 200, 7, D(2024, 1, 1, 5)),
    ('e.test - - [01/Jan/2024:05:00:00 -0400] "GET / HTTP/1.1" 200 7\r',
     "e.test", "01/Jan/2024:05:00:00 -0400", "/", 200, 7, D(2024, 1, 1, 5)),
    ('E.TEST  -  - [01/Jan/2024:05:00:00 +0200]  "HEAD  /x  HTTP/1.1"  304  -',
     "E.TEST", "01/Jan/2024:05:00:00 +0200", "/x", 304, None, D(2024, 1, 1, 5)),
    ('f.test - - [01/Jan/2024:06:00:00 -0400] "GET /x HTTP/1.0" 200 12abc',
     "f.test", "01/Jan/2024:06:00:00 -0400", "/x", 200, None, D(2024, 1, 1, 6)),
    ('f.test - - [01/Jan/2024:24:00:00 -0400] "GET /x HTTP/1.0" 200 1',
     "f.test", "01/Jan/2024:24:00:00 -0400", "/x", 200, 1, None),
    ('f.test - - [01/Jan/2024:23:59:60 -0400] "GET /x HTTP/1.0" 200 1',
     "f.test", "01/Jan/2024:23:59:60 -0400", "/x", 200, 1, None),
    ('f.test - - [01/Jan/2024:07:00:00 -0400] "GET /x HTTP/1.0" - 1',
     "f.test", "01/Jan/2024:07:00:00 -0400", "/x", None, 1, D(2024, 1, 1, 7)),
    ('f.test - - [01/Jan/2024:07:00:00 -0400] "" 400 0',
     "f.test", "01/Jan/2024:07:00:00 -0400", "", 400, 0, D(2024, 1, 1, 7)),
    ('g.test - - [01/Jan/2024:08:00:00 -0400] "GET /t', None, None, None, None, None, None),
    ("corrupt record", None, None, None, None, None, None),
    ("", None, None, None, None, None, None),
    ("   ", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]


@pytest.fixture(params=[("true", "UTC"), ("false", "America/New_York")], ids=["ansi-utc", "legacy-newyork"])
def session(spark, request):
    ansi, zone = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def _lines(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_no bigint, value string")


def test_parse_gives_expected_fields(session):
    parsed = ingest.parse_log_time(
        ingest.parse_access_lines(_lines(session)).withColumn("text", F.col("timestamp"))
    )
    got = {r["line_no"]: r for r in parsed.collect()}
    for i, (line, host, text, path, status, size, time) in enumerate(CASES):
        r = got[i]
        assert (r["host"], r["text"], r["path"], r["status"], r["content_size"], r["time"]) == (
            host, text, path, status, size, time
        ), line


def test_log_keeps_rows_with_valid_time_and_fills_size(session):
    log = ingest.build_access_log(_lines(session)).collect()
    expected = [c for c in CASES if c[6] is not None]
    assert len(log) == len(expected)
    assert sorted((r["host"], r["content_size"]) for r in log) == sorted(
        (c[1], c[5] if c[5] is not None else 0) for c in expected
    )


def test_quarantine_reasons(session):
    reasons = {
        r["line_no"]: r["reason"]
        for r in ingest.quarantine_unparsable_lines(_lines(session)).collect()
    }
    for i, case in enumerate(CASES):
        line, host, time = case[0], case[1], case[6]
        if time is not None:
            assert i not in reasons
        elif line is None:
            assert reasons[i] == "null_line"
        elif line.strip() == "":
            assert reasons[i] == "blank"
        elif host is None:
            assert reasons[i] == "no_match"
        else:
            assert reasons[i] == "bad_time"

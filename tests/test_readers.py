"""Text logs: plain and gzip files, both line endings, odd bytes, reports from them."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from logscope import cli
from logscope.sources import readers

# Made-up log lines: one ends in a carriage return, one holds a byte that is
# not valid UTF-8, and one is blank.
LINES = [b'a.test - - [01/Jan/2024:00:00:01 -0400] "GET /\xff HTTP/1.0" 200 1', b"junk\r", b"", b"x\ry"]


def write_logs(ending: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="logscope-text-")
    text = b"".join(line + ending for line in LINES)
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(text)
    with gzip.open(os.path.join(folder, "b.log.gz"), "wb") as f:
        f.write(text)
    return folder


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lines_keep_all_but_their_ending(spark, ending):
    rows = readers.read_log_lines(spark, write_logs(ending.encode()), ending)
    found = sorted(r[0] for r in rows.select(F.hex("value")).collect())
    assert found == sorted(2 * [line.hex().upper() for line in LINES])


def test_unknown_line_ending_is_refused(spark):
    with pytest.raises(ValueError):
        readers.read_log_lines(spark, "anywhere", "\r")


@pytest.mark.parametrize("job", ["top_not_found_paths", "status_counts", "daily_unique_hosts"])
def test_same_report_from_tables_text_and_stored_log(spark, job):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="logscope-text-")
    lines = readers.read_access_lines(spark, folder).where("value IS NOT NULL").select("value")
    for compression in ("none", "gzip"):
        part = lines.where((F.xxhash64("value") % 2 == 0) == F.lit(compression == "none"))
        part.write.mode("append").option("compression", compression).text(f"{root}/text")
    cli.run_job(spark, "build_access_log", f"{root}/text", "text").write.parquet(f"{root}/log")
    expected = rows_of(cli.run_job(spark, job, folder, "tables"))
    assert_same_rows(rows_of(cli.run_job(spark, job, f"{root}/text", "text")), expected, ordered=True)
    stored = cli.run_job(spark, job, f"{root}/log", "log")
    assert_same_rows(rows_of(stored), expected, ordered=True)
    assert "regexp" not in stored._jdf.queryExecution().executedPlan().toString()

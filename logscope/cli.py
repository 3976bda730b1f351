"""Run one job by name from the command line.

    python -m logscope.cli JOB FOLDER [--input tables|text|log] [--output PATH] [--show N]

``FOLDER`` holds the Parquet tables ``access_lines`` (and, for some jobs,
``edge_lines``, ``log_files`` and ``host_labels``). Reports over the request
log also start from text log files (``--input text``) or from a log stored by
``build_access_log --output`` (``--input log``), which parses no lines again.
With ``--output`` the result is written as Parquet; otherwise its first rows
are printed. Spark settings come from ``spark-submit`` or the environment as
usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import ingest
from logscope.plans import jobs, reports
from logscope.sources import readers

LOG_REPORTS = {
    **reports.TRAFFIC_REPORTS,
    **{name: report for name, report in reports.NOT_FOUND_REPORTS.items() if name != "not_found_count"},
    "traffic_overview": reports.traffic_overview,
    "build_access_log": lambda log: log,
}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def keeps_state(job: str) -> bool:
    return job in job_names() and "state" in inspect.signature(getattr(jobs, job)).parameters


def run_job(
    spark: SparkSession, job: str, folder: str, source: str, crlf: bool = False, state: str | None = None
) -> DataFrame:
    """The result of ``job`` over a folder of tables, text files or a stored log."""
    if source == "tables":
        return getattr(jobs, job)(spark, folder, **({"state": state} if state else {}))
    if source == "text":
        log = ingest.build_access_log(readers.read_log_lines(spark, folder, "\r\n" if crlf else "\n"))
    else:
        log = spark.read.parquet(folder)
    return LOG_REPORTS[job](log)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a logscope job over a data folder.")
    parser.add_argument("job", choices=sorted({*job_names(), *LOG_REPORTS}))
    parser.add_argument("folder", help="folder with access_lines.parquet and friends, text logs or a stored log")
    parser.add_argument("--input", choices=["tables", "text", "log"], default="tables", help="what the folder holds")
    parser.add_argument("--crlf", action="store_true", help="text lines end in a carriage return and a newline")
    parser.add_argument("--state", help="folder where a stream, merge or backfill keeps its tables between runs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.job not in (job_names() if args.input == "tables" else LOG_REPORTS):
        parser.error(f"{args.job} can't start from --input {args.input}")
    if args.state and not (args.input == "tables" and keeps_state(args.job)):
        parser.error(f"{args.job} keeps no tables between runs")

    spark = SparkSession.builder.appName(f"logscope-{args.job}").getOrCreate()
    result = run_job(spark, args.job, args.folder, args.input, args.crlf, args.state)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

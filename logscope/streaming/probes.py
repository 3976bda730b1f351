"""Streaming search for hosts that fail on an edge server and on a web server.

Both logs are read as streams. Failed requests (403, 404) of a host meet by
slices of time, so even a busy host's history is never held by one group. Hosts
share ``HOST_GROUPS`` groups a slice, as each group costs a call. A slice is remembered until no line received later can belong to it: a row is only kept if
it arrives at most ``MAX_DELAY`` after its request, and the time of receipt of the
stream that lags behind decides. Logged times have no say in it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logscope.functions import clf
from logscope.sources.storage import read_if_written
from logscope.streaming import common
from logscope.streaming.windows import KEPT_ROWS_SQL

#: Failures on both kinds of server this many seconds apart belong together.
APART_SECONDS = 600
#: Groups of hosts in each slice of time.
HOST_GROUPS = 16

MATCHES = "host string, path string, at long"
_REMEMBERED = "host array<string>, edge array<boolean>, at array<long>, path array<string>"


def failed_rows(lines: DataFrame, edge: bool, receipt_disorder: str = "1 hour") -> DataFrame:
    """Failed requests of one kind of server, in every slice in which they can match.

    Lines may come out of order of receipt by ``receipt_disorder``. Requests to edge
    servers are shown to the slices before and after their own as well.
    """
    rows = common.kept_rows(lines.withWatermark("received_at", receipt_disorder)).where("status in (403, 404)")
    at = clf.instant_epoch_seconds("time", "offset_seconds")
    near = F.array(*[F.floor(at / APART_SECONDS) + move for move in ((-1, 0, 1) if edge else (0,))])
    return rows.select("received_at", "host", "path", at.alias("at"), F.lit(edge).alias("edge"), F.explode(near).alias("slice"))


def _partners(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """When a failure at each time of ``own`` first had a partner in ``others`` (sorted); -1 if never."""
    if not len(others):
        return np.full(len(own), -1)
    first = np.searchsorted(others, own - APART_SECONDS)
    partner = others[np.minimum(first, len(others) - 1)]
    found = (first < len(others)) & (partner <= own + APART_SECONDS)
    return np.where(found, np.maximum(own, partner), -1)


def _matches(rows: Iterable[tuple[str, bool, int, str]]) -> list[tuple[str, str, int]]:
    """``host, path, at`` of the failures (``host, edge, at, path``, sorted) that have a partner."""
    found = []
    for host, failures in itertools.groupby(rows, key=lambda row: row[0]):
        _, edge, at, path = zip(*failures)
        web = edge.count(False)
        if 0 < web < len(edge):
            times = np.array(at)
            partners = np.concatenate([_partners(times[:web], times[web:]), _partners(times[web:], times[:web])])
            found += [(host, p, t) for p, t in zip(path, partners.tolist()) if t >= 0]
    return found


def _match(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add rows to a slice of some hosts and return the paths that have a partner by now."""
    if state.hasTimedOut:
        state.remove()
        return
    known = set(zip(*state.get)) if state.exists else set()
    rows = known.union(*[zip(*(f[c].tolist() for c in ("host", "edge", "at", "path"))) for f in frames])
    if len(rows) == len(known):
        return
    ordered = sorted(rows)
    state.update(tuple(map(list, zip(*ordered))))
    forget = (key[1] + 2) * APART_SECONDS + common.MAX_DELAY.total_seconds()
    state.setTimeoutTimestamp(max(int(forget * 1000), state.getCurrentWatermarkMs()) + 1)
    # Hosts without a new row have no new matches.
    changed = {row[0] for row in rows - known}
    found = _matches(row for row in ordered if row[0] in changed)
    if found:
        yield pd.DataFrame(found, columns=["host", "path", "at"]).groupby(["host", "path"], as_index=False).min()


def start_matching(web: DataFrame, edge: DataFrame, run_path: str, available_now: bool = True) -> StreamingQuery:
    """Append the failed paths that have a partner to a table under ``run_path``.

    ``web`` and ``edge`` are streams of lines. A path can be appended again when
    its slice gets more rows; :func:`cross_server_probes_result` counts it once.
    """
    failed = failed_rows(web, False).union(failed_rows(edge, True))
    groups = failed.withColumn("hosts", F.pmod(F.xxhash64("host"), F.lit(HOST_GROUPS))).groupBy("hosts", "slice")
    matches = groups.applyInPandasWithState(
        _match, MATCHES, _REMEMBERED, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = matches.writeStream.format("parquet").option("checkpointLocation", f"{run_path}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start(f"{run_path}/matches")


def cross_server_probes_result(spark: SparkSession, run_path: str) -> DataFrame:
    """Per host with a match: when the first one was complete, and its failed paths."""
    matches = read_if_written(spark, f"{run_path}/matches")
    matches = spark.createDataFrame([], MATCHES) if matches is None else matches
    return matches.groupBy("host").agg(
        F.timestamp_seconds(F.min("at")).alias("first_at"), F.count_distinct("path").alias("failed_paths")
    )


# Reference SQL (DuckDB) for the final result, over ``access_lines`` and ``edge_lines``.
_FAILED_SQL = KEPT_ROWS_SQL + """
SELECT DISTINCT host, path, time - to_seconds(offset_seconds) AS instant FROM kept WHERE status IN (403, 404)
"""
STREAM_CROSS_SERVER_PROBES_SQL = f"""
WITH web AS ({_FAILED_SQL}), edge AS ({_FAILED_SQL.replace("access_lines", "edge_lines")}),
matches AS (
  SELECT w.host, greatest(w.instant, e.instant) AS complete, unnest([w.path, e.path]) AS path
  FROM web w JOIN edge e ON w.host = e.host AND e.instant BETWEEN w.instant - INTERVAL 10 MINUTE AND w.instant + INTERVAL 10 MINUTE
)
SELECT host, min(complete) AT TIME ZONE 'UTC' AS first_at, count(DISTINCT path) AS failed_paths FROM matches GROUP BY host
"""

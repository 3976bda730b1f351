"""Hosts that fetch at fixed intervals, such as monitors and infected machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions import clf
from logscope.operators import ingest
from logscope.operators.ingest import ALL_PARSED_LINES_SQL

#: Minutes of a day, which is also the longest interval looked for.
DAY = 1440


def active_minutes(lines: DataFrame) -> DataFrame:
    """``host, minute``: each minute (since 1970, UTC) in which a host has log rows, once."""
    minute = F.floor(clf.instant_epoch_seconds("time", "offset_seconds") / 60)
    # Rows meet before they are made distinct, so no task collects the minutes of its whole input file.
    return ingest.log_rows(lines).select("host", minute.alias("minute")).repartition("host", "minute").distinct()


@F.arrow_udf(T.ArrayType(T.StructType().add("gap", "integer").add("excess", "long")))
def _excesses(minutes: pa.Array) -> pa.Array:
    """Per interval, pairs that far apart less pairs half as far apart.

    ``minutes`` are those of one day (0 to 1439) and of the day after. Pairs
    start in the first day. Interval 0 holds the number of its minutes.

    Results stay in arrays: a batch can have thousands of days with 1,440 intervals each.
    """
    gaps = np.arange(DAY + 1)
    ends, listed, found = [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for row in minutes:
        both = row.values.to_numpy()
        own = both[both < DAY]
        apart = np.subtract.outer(both, own).ravel()
        pairs = np.bincount(apart[(apart >= 0) & (apart <= DAY)], minlength=DAY + 1)
        excess = pairs - pairs[gaps // 2]
        excess[:2] = pairs[0], 0
        some = np.flatnonzero(excess)
        ends.append(ends[-1] + len(some))
        listed.append(some.astype(np.int32))
        found.append(excess[some].astype(np.int64))
    entries = pa.StructArray.from_arrays([np.concatenate(listed), np.concatenate(found)], ["gap", "excess"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


def periodic_clients(minutes: DataFrame, least_minutes: int = 20, least_score: float = 0.5) -> DataFrame:
    """The interval at which each host comes back most regularly.

    ``minutes`` comes from :func:`active_minutes`. The excess of an interval is
    the number of pairs of active minutes that far apart, less the pairs half as
    far apart: high for a fixed interval, but not for a burst. ``score`` is the
    highest excess per active minute, ``period_minutes`` the shortest interval
    with it. Hosts with fewer than ``least_minutes`` active minutes are left out.

    Pairs are counted day by day, each day with the one after it. So a group
    holds at most two days of minutes, however busy its host is.
    """
    day, minute = F.floor(F.col("minute") / DAY), F.pmod("minute", F.lit(DAY)).cast("int")
    shown = F.array(
        F.struct(day.alias("day"), minute.alias("at")),
        F.struct((day - 1).alias("day"), (minute + DAY).alias("at")),
    )
    days = minutes.select("host", F.inline(shown)).groupBy("host", "day").agg(F.collect_list("at").alias("at"))
    own = days.where(F.array_min("at") < DAY)
    excesses = own.select("host", F.inline(_excesses("at"))).groupBy("host", "gap").agg(F.sum("excess").alias("excess"))
    # One entry per interval: at most 1,440 for each host.
    hosts = excesses.groupBy("host").agg(
        F.max(F.when(F.col("gap") == 0, F.col("excess"))).alias("active_minutes"),
        F.min(F.when(F.col("gap") > 0, F.struct((-F.col("excess")).alias("less"), "gap"))).alias("best"),
        F.collect_list("gap").alias("gaps"),
    )
    # Intervals without an entry have an excess of 0.
    other = F.get(F.array_except(F.sequence(F.lit(2), F.lit(DAY)), "gaps"), F.lit(0))
    none = F.when(other.isNotNull(), F.struct(F.lit(0).cast("long").alias("less"), other.alias("gap")))
    score = -F.col("best.less") / F.col("active_minutes")
    return (
        hosts.where(F.col("active_minutes") >= least_minutes)
        .select("host", "active_minutes", F.least("best", none).alias("best"))
        .select(
            "host", "active_minutes", F.col("best.gap").alias("period_minutes"),
            score.alias("score"), (score >= least_score).alias("is_periodic"),
        )
    )


# Reference SQL (DuckDB) over ``access_lines`` and ``edge_lines``.
PERIODIC_CLIENTS_SQL = ALL_PARSED_LINES_SQL + """
, minutes AS (
  SELECT DISTINCT host, CAST(floor((epoch(time) - offset_seconds) / 60) AS BIGINT) AS m FROM parsed WHERE time IS NOT NULL
), hosts AS (SELECT host, count(*) AS active_minutes FROM minutes GROUP BY host HAVING count(*) >= 20),
pairs AS (
  SELECT a.host, b.m - a.m AS gap, count(*) AS n
  FROM minutes a JOIN hosts USING (host) JOIN minutes b ON a.host = b.host AND b.m > a.m AND b.m <= a.m + 1440
  GROUP BY 1, 2
), excesses AS (
  SELECT h.host, active_minutes, l.gap, coalesce(p.n, 0) - coalesce(half.n, 0) AS excess
  FROM hosts h CROSS JOIN range(2, 1441) l(gap)
  LEFT JOIN pairs p ON p.host = h.host AND p.gap = l.gap
  LEFT JOIN pairs half ON half.host = h.host AND half.gap = l.gap // 2
)
SELECT host, active_minutes, CAST(gap AS INTEGER) AS period_minutes, excess / active_minutes AS score,
       excess / active_minutes >= 0.5 AS is_periodic
FROM excesses QUALIFY row_number() OVER (PARTITION BY host ORDER BY excess DESC, gap) = 1
"""

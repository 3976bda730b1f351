"""Where jobs keep the tables and checkpoints they write.

Jobs that write (ingest, merges, backfills, streams) take explicit paths.
When a caller has none, :func:`run_folder` makes a fresh folder for one run
under the session's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor of a cluster can reach. Only a local session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir (or call setCheckpointDir) to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_folder(spark).rstrip('/')}/logscope/{name}-{uuid.uuid4().hex}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None when nothing was written there yet.

    Any other reason why it can't be read is an error.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new run folder and read it back.

    Later steps start from the table, also if executors are lost, and Spark
    knows its real size when it plans their joins.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.sources import storage

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the session's shared folder and read it back.

    This cuts the lineage, so lost executors cost no recomputation of earlier
    steps, and tells Spark the table's real size, so that it broadcasts the
    table in joins only when it is below the session's threshold.
    """
    spark = frame.sparkSession
    path = storage.run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Two non-NULL columns that identify a document: its id and a hash.

    Rows with the same id and text are the same document; rows that share an
    id, or have none, but differ in text stay apart.
    """
    return [
        F.coalesce(doc_id.cast("long"), F.lit(-1)).alias("key_id"),
        F.xxhash64(doc_id, text).alias("key_hash"),
    ]


def whole_row(frame: DataFrame) -> Column:
    """All columns of ``frame`` in one struct, out of the way of new names."""
    return F.struct(*[frame[f"`{c}`"] for c in frame.columns]).alias("row")

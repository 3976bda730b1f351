"""Mix sources to target weights by repeating or thinning their documents.

Words are counted per source, each source gets a target number of words by its
weight, and ``target / size`` is its repetition rate. A document is emitted
``floor(rate)`` times, plus once more with a probability equal to the rate's
fraction, decided by a seeded hash so that reruns agree.

Nothing but one row per source is ever gathered: the documents themselves are
only scanned, and joined with the rates of their sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.frames import stored, whole_row, word_count

WEIGHTS = (3, 1, 2)


def source_targets(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """One row per source: ``source, source_size, target, rate``.

    Sources in code point order (NULL last) take the ``weights`` in turn and
    share ``share`` times all words. A target stops at ``max_repeats`` times
    its source's size, and the excess goes to the other sources by weight. A
    source without words gets target and rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    # One row per source from here on, so a window over all of them is small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1).alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap"),
    )
    # Water filling: with sources in the order in which they reach their cap,
    # the words per unit of weight left to a source and those after it peak at
    # the final level.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def _draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) / float(1 << 53)


def _copies() -> Column:
    whole = F.floor("rate")
    return (whole + (F.col("draw") < F.col("rate") - whole).cast("int")).cast("int")


def _with_rates(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.withColumnRenamed("source", "target_source")
    return drawn.join(targets, F.col("source").eqNullSafe(F.col("target_source")), "left")


def mix_sources(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus: ``docs``, each row as often as its source's rate asks.

    All columns are kept. ``targets`` are the options of
    :func:`source_targets`. NULL texts count as empty, a NULL source is a
    source of its own, equal rows share one draw, and an empty table stays
    empty.
    """
    rates = stored(source_targets(docs, **targets), "source-targets")
    drawn = docs.select(
        whole_row(docs), "source", _draw(docs["doc_id"], docs["text"], seed).alias("draw")
    )
    repeated = _with_rates(drawn, rates).select("row", F.explode(F.array_repeat(F.lit(0), _copies())))
    return repeated.select("row.*")


def mix_report(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """What :func:`mix_sources` takes of each document, in words.

    Columns: ``doc_id, source, size, source_size, target, copies, taken``.
    """
    rates = stored(source_targets(docs, **targets), "source-targets")
    drawn = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        _draw(F.col("doc_id"), F.col("text"), seed).alias("draw"),
    )
    return _with_rates(drawn, rates).select(
        "doc_id", "source", "size", "source_size", "target",
        _copies().alias("copies"), (F.col("size") * _copies()).alias("taken"),
    )

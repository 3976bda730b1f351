"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node: ``node, component``.

    ``links`` has two long columns, ``a`` and ``b``. Each step points all
    neighbours of a node at the smallest of them (alternating between larger
    and smaller neighbours), which turns every component into a star in a
    logarithmic number of steps. A step is two joins with one row per node on
    one side, so a node with very many links can be split among tasks.
    """
    links = stored(_pairs(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))), "links")
    state = _state(links)
    while True:
        links = stored(_point_at_smallest(_point_at_root(links)), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct()
            )


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("hi > lo").distinct()


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("smallest"))


def _point_at_root(links: DataFrame) -> DataFrame:
    """Replace each smaller end by its own smallest neighbour."""
    linked = links.join(_smallest(links), F.col("lo") == F.col("node"), "left")
    return linked.select("hi", F.coalesce("smallest", "lo").alias("lo")).distinct()


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    linked = links.join(_smallest(links), F.col("hi") == F.col("node"))
    ends = F.explode(F.array("hi", "lo")).alias("hi")
    return _pairs(linked.select(ends, F.col("smallest").alias("lo")))


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())

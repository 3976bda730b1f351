"""Exact search for the vectors with the largest inner products.

Vectors are held dimension by dimension. For each query, scores accumulate
over one block of dimensions at a time. What the remaining dimensions can add
is at most the product of the two remaining lengths, so candidates that can't
reach the best scores any more are dropped and the rest moved together.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group of work that returns only its best few rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions whose scores are added at a time.
STEP = 16
#: Numbers that a block of candidates, or of queries, should hold.
CANDIDATES, QUERIES = 1 << 22, 1 << 18


def finite_vector(vector: Column) -> Column:
    """True if ``vector`` and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """Positions and scores of the ``k`` best candidates; ``vectors`` by dimension.

    ``vectors`` is a pair: the components, and for each block of dimensions
    the lengths of what follows it.
    """
    components, rest = vectors
    alive = np.flatnonzero(ids != query_id)
    scores = np.zeros(len(alive))
    for block, at in enumerate(range(0, len(query), STEP)):
        part = components[at : at + STEP]
        scores += query[at : at + STEP] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if len(alive) > k:
            most = rest[block][alive] * np.linalg.norm(query[at + STEP :]) * (1 + 1e-9) + 1e-6
            kth = np.partition(scores - most, -k)[-k]
            possible = scores + most >= kth
            alive, scores = alive[possible], scores[possible]
    order = np.lexsort((ids[alive], -scores))[:k]
    return alive[order], scores[order]


def _search(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids = candidates["vec_id"].to_numpy()
            components = np.ascontiguousarray(np.stack(candidates["vector"].to_numpy()).T, dtype=float)
            squares = np.vstack([components**2, np.zeros(len(ids))])[::-1].cumsum(axis=0)[::-1]
            ends = np.minimum(np.arange(STEP, len(components) + STEP, STEP), len(components))
            vectors = components, np.sqrt(squares[ends])
            for query_id, query in zip(queries["vec_id"], queries["vector"]):
                at, scores = best_of_block(ids, vectors, query_id, np.asarray(query, float), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def _blocks(vectors: DataFrame, numbers: int) -> int:
    total = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    return max(1, math.ceil(total / numbers))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (array of double). A query is
    not compared with rows of its own id; ties go to the smaller id. Vectors
    that are NULL or have a component that is NULL or not finite take no part,
    nor do rows without an id. Equal rows count once, and only vectors of one
    length are compared. Empty tables give an empty result.
    """
    usable = finite_vector(F.col("vector")) & F.col("vec_id").isNotNull()
    vectors, queries = (
        table.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(usable).distinct()
        for table in (vectors, queries)
    )
    across, down = _blocks(vectors, CANDIDATES), _blocks(queries, QUERIES)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select(
            "*",
            F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    keys = ["dimensions", "candidate_block", "query_block"]
    found = (
        dealt(vectors, "candidate_block", across, "query_block", down)
        .groupBy(*keys)
        .cogroup(dealt(queries, "query_block", down, "candidate_block", across).groupBy(*keys))
        .applyInPandas(_search(k), "query_id long, vec_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

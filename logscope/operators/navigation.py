"""Random-surfer (PageRank) scores of paths over observed navigation.

The graph is :func:`logscope.operators.sessions.path_transitions`: nodes are
paths at either end of a move, edge weights the move counts, self moves
included. Each step, a node passes ``damping`` of its score along its
out-edges in proportion to weight; nodes without out-edges spread theirs
evenly over all nodes; every node also gets ``(1 - damping) / n``.

Steps know the nodes by number, as paths can be thousands of characters long.
Edges are hash-partitioned by source once and cached, and scores are kept
partitioned the same way, so a step shuffles only the summed contributions.
Each step is written as a table in a run folder under the session's
checkpoint folder and read back, which cuts the lineage. The dangling mass for
the next step and the L1 change that decides convergence are observed as
metrics of that write, so a step is a single Spark job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logscope.sources import storage

DAMPING = 0.85


def path_navigation_rank(
    transitions: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_steps: int = 300,
    work_path: str | None = None,
) -> DataFrame:
    """``path, score`` for every path of the navigation graph; scores sum to 1.

    Steps are written under ``work_path`` (default: a new run folder under
    the session's checkpoint folder).
    """
    spark = transitions.sparkSession
    parts = spark.sparkContext.defaultParallelism
    transitions = transitions.persist(StorageLevel.MEMORY_AND_DISK)
    paths = transitions.select(F.col("from_path").alias("path")).union(transitions.select(F.col("to_path").alias("path")))
    # Numbers are only fixed once they are stored.
    paths = storage.stored(paths.distinct().withColumn("node", F.monotonically_increasing_id()), "navigation_paths")
    sources = paths.select(F.col("path").alias("from_path"), F.col("node").alias("src"))
    targets = paths.select(F.col("path").alias("to_path"), F.col("node").alias("dst"))
    edges = transitions.join(sources, "from_path").join(targets, "to_path").select(
        "src", "dst", F.col("transitions").cast("double").alias("w")
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = (
        paths.select("node")
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .repartition(parts, "node")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    edges.count()
    transitions.unpersist()
    if n == 0:
        edges.unpersist()
        nodes.unpersist()
        return spark.createDataFrame([], "path string, score double")

    work = work_path or storage.run_folder(spark, "navigation_rank")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for step in range(1, max_steps + 1):
        # The step is written to the run folder and read back, so the next
        # step starts from a leaf; the dangling mass and the L1 change are
        # observed while it is written, so a step costs one Spark job.
        stats = Observation(f"navigation_step_{step}")
        new = _step(ranks, edges, n, damping, dangling_mass).observe(
            stats,
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling"),
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
        )
        path = f"{work}/step={step}"
        new.drop("old").write.parquet(path)
        ranks = spark.read.parquet(path)
        dangling_mass = stats.get["dangling"] or 0.0
        if stats.get["delta"] < tolerance:
            break
    edges.unpersist()
    nodes.unpersist()
    if stats.get["delta"] >= tolerance:
        raise RuntimeError(f"scores still change by {stats.get['delta']:.2g} after {max_steps} steps")
    return ranks.join(paths, "node").select("path", "score")


def _step(ranks: DataFrame, edges: DataFrame, n: int, damping: float, dangling_mass: float) -> DataFrame:
    """One power-iteration step: ``node, dangling, score, old``."""
    base = (1.0 - damping) / n + damping * dangling_mass / n
    # Each node row with its out-edges yields its contributions and a row
    # carrying itself (kept by max, so a node with many edges counts once).
    joined = ranks.join(edges, ranks["node"] == edges["src"], "left")
    carried = F.array(
        F.struct(
            F.col("dst").alias("node"), (F.col("p") * F.col("score")).alias("c"),
            F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("dangling"),
        ),
        F.struct(
            F.col("node"), F.lit(0.0).alias("c"),
            F.col("score").alias("old"), F.col("dangling").alias("dangling"),
        ),
    )
    return (
        joined.select(F.inline(carried))
        .where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("c").alias("c"), F.max("old").alias("old"), F.max("dangling").alias("dangling"))
        .select("node", "dangling", (F.lit(base) + F.lit(damping) * F.col("c")).alias("score"), "old")
    )

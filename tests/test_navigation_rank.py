"""Path navigation scores equal a direct power iteration on the same graph."""

from __future__ import annotations

import numpy as np

from conftest import rows_of
from logscope.operators import navigation


def brute_force_pagerank(edges, damping=0.85, steps=2000):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for src, dst, w in edges:
        m[index[dst], index[src]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_graph_with_dangling_node_and_self_loop(spark):
    # A tiny made-up graph: c has no out-edge, a links to itself.
    rows = [("a", "a", 2), ("a", "b", 1), ("b", "c", 3)]
    df = spark.createDataFrame(rows, "from_path string, to_path string, transitions bigint")
    actual = dict(rows_of(navigation.path_navigation_rank(df)))
    expected = brute_force_pagerank(rows)
    for path, score in expected.items():
        assert abs(actual[path] - score) < 1e-8

"""Distributed connected components for large or skewed graphs."""

from itertools import count

from pyspark.sql import DataFrame

from rollbook.functions.sql import aliased_columns
from rollbook.functions.totals import min_of
from rollbook.kernels import local_components
from rollbook.operators.skew import salted_join, with_key_totals
from rollbook.sources.scratch import materialize

MAX_EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, a member node's ID.

    In each iteration, every task contracts its local edges to root nodes. A node assigned to
    several roots links those roots, and these links form the next, smaller graph. Roots are chosen
    by a hash that is reseeded each iteration, which shrinks the graph by a constant factor on
    average, so even a long chain converges in O(log n) iterations. The edges of a high-degree node
    may span any number of tasks. Once the remaining edges fit in one chunk, a single task finishes.
    Each iteration is materialized, so losing an executor only reruns that executor's tasks.
    """
    levels, is_small = [], False
    for seed in count():
        roots_df = _contract(edges, seed, max_edges, is_small)
        root_aggs = aliased_columns(
            component="min(root)", rival="max(root)", n="count(*)"
        )
        level_df = roots_df.groupBy("node").agg(*root_aggs)
        levels.append(level_df.select("node", "component"))
        (remaining_edges,) = (
            level_df.filter("component != rival").selectExpr("sum(n - 1)").first()
        )
        if not remaining_edges:
            break
        is_small = remaining_edges < max_edges
        edges = (
            with_key_totals(roots_df, ["node"], {"b": min_of("root")}, salt="root")
            .selectExpr("root AS a", "b")
            .filter("a != b")
            .distinct()
        )

    labels_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = salted_join(
            level_df, labels_df.toDF("component", "into"), ["component"], "node", "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "ifnull(`into`, component) AS component")
        )
    return labels_df


def _contract(edges: DataFrame, seed: int, max_edges: int, is_small: bool) -> DataFrame:
    """Contract the edges within each partition and return ``(node, root)`` rows.

    Range partitioning colocates a typical node's edges but splits those of a high-degree node.
    """
    partitioned_df = edges.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    ).repartitionByRange("a", "b")
    return materialize(
        (edges.repartition(1) if is_small else partitioned_df.sortWithinPartitions("a"))
        .select(
            "*",
            *aliased_columns(
                a_priority=f"xxhash64({seed}, a)", b_priority=f"xxhash64({seed}, b)"
            ),
        )
        .mapInArrow(
            local_components.make_edge_contractor(max_edges), "node string, root string"
        )
    )

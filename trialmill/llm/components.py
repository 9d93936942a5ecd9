"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, aliased_columns
from trialmill.scale.staging import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    ``edge_list`` has two node columns. The smallest node of each component is omitted from the result.

    In each iteration, every node picks its smallest neighbour as parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints, until only
    stars remain (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components",
    2019). Each iteration halves path lengths and is staged in the shared folder.
    """
    edges = _stage_edges_with_parents(assign(edge_list.toDF("a", "b"), moved="true"))
    while edges.where("moved").count():
        parents = edges.where("low = parent").selectExpr(
            "high AS low", "parent AS above"
        )
        # Both sides read staged data directly, so Spark can split a high-degree root's skewed partition.
        updated_edges = edges.join(parents, "low", "left").selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(above, low) AS b",
            "low != parent OR above IS NOT NULL AS moved",
        )
        edges = _stage_edges_with_parents(updated_edges)
    return edges.selectExpr("high AS node", "low AS component")


def _stage_edges_with_parents(edge_list: DataFrame) -> DataFrame:
    """Stage the distinct edges from ``high`` to ``low``, with the ``parent`` of each ``high`` node."""
    endpoints = aliased_columns(high="greatest(a, b)", low="least(a, b)")
    edges = (
        edge_list.where("a != b")
        .groupBy(*endpoints)
        .agg(*aliased_columns(moved="any(moved)"))
    )
    # This window frame is evaluated incrementally, so a node's edges are never all in memory at once.
    min_neighbour = (
        "min(low) OVER (PARTITION BY high ORDER BY low ROWS UNBOUNDED PRECEDING)"
    )
    return stage(assign(edges, parent=min_neighbour))

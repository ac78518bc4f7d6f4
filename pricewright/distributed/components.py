"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in few
iterations even on long chains, never increases the edge count, and never collects a component into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import named_columns
from pricewright.sources.scratch import stage


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's minimum node id."""
    edges = pairs.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS lower",
    )
    edges = edges.where("lower < node")
    while not _is_forest_of_stars(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    roots = edges.selectExpr("lower AS node", "lower").distinct()
    return edges.union(roots).withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"], "left").selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(lowest="min(lower)"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, lower, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(*named_columns(unsettled="bool_or(points) AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )

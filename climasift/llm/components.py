"""Connected components on DataFrames, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climasift.frames import aggregate
from climasift.llm.tables import materialize, materialize_lookup
from climasift.operators.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored. The edge count never grows, the number of iterations is roughly logarithmic
    in the length of the longest path, and the edges of a high-degree node are never collected in a single task.
    """
    edges = _materialize_edges(edges.toDF("one", "other"))
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        min_neighbours = _min_neighbour_lookup(endpoints)
        if min_neighbours.table.where("least < node AND degree > 1").isEmpty():
            return min_neighbours.table.selectExpr("node", "least AS component")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        edges_with_min = min_neighbours.join(
            edges.selectExpr("high", "low AS node"), {"least": "least"}
        )
        large_star = edges_with_min.selectExpr("high AS node", "least AS low")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = _min_neighbour_lookup(large_star).join(
            large_star, {"least": "least"}
        )
        edges = _materialize_edges(
            small_star.selectExpr("if(low = least, node, low) AS one", "least AS other")
        )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return materialize(canonical_edges.distinct(), "links")


def _min_neighbour_lookup(endpoints: DataFrame) -> Lookup:
    nodes = aggregate(endpoints, ["node"], {"least": "min(low)", "degree": "count(*)"})
    return materialize_lookup(nodes, "node", "degree")

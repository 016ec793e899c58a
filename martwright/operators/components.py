"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and each step roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from martwright.operators.joins import skew_safe_join
from martwright.sources.scratch import materialize, materialize_with_metrics


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its connected component.

    `edges` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(oriented_edges.filter("node != root"))
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return skew_safe_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        skew_safe_join(edges, min_neighbours, ["node"], "inner")
        .selectExpr(
            "IF(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )

"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from ticklake.folders import materialize
from ticklake.llm.salting import join_salted


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges `a, b`, map each non-root `node` to its `root`, the smallest node in its component.

    Edges point from the larger node to the smaller. Each iteration links a node's other parents to its minimum
    parent, then redirects every edge to its target's minimum parent (pointer jumping), halving the depth of each
    tree until all are stars. Iterations are materialized to shared storage, so losing an executor only reruns its
    own tasks. Both joins are salted to avoid skew from high-degree nodes.
    """
    edges = materialize(
        pairs.filter("a != b").select(
            greatest("a", "b").alias("node"), least("a", "b").alias("to")
        )
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("to").alias("lowest"))
        )
        new_edges = (
            join_salted(edges, min_parents, "node", spread_by="to")
            .filter("to != lowest")
            .select(col("to").alias("node"), "lowest", lit(True).alias("is_new"))
            .distinct()
        )
        parents = materialize(
            new_edges.unionByName(min_parents.withColumn("is_new", lit(False)))
        )
        edges = materialize(
            join_salted(
                parents,
                min_parents.toDF("lowest", "further"),
                "lowest",
                spread_by="node",
                how="left",
            ).select(
                "node",
                coalesce("further", "lowest").alias("to"),
                (col("is_new") | col("further").isNotNull()).alias("has_moved"),
            )
        )
        if not edges.filter("has_moved").count():
            return edges.select("node", col("to").alias("root"))

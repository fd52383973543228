"""Connected components of an undirected graph given as an edge table.

Every node starts as its own parent. Each round looks two steps up the parent
links, hooks every node and its parent to the smallest such ancestor among its
neighbours, and shortcuts its own link. Trees flatten while they merge, so the
number of rounds grows with the logarithm of the graph's diameter. Labels are
written once per round, which leaves plain tables on both sides of every join:
adaptive execution can split the rows of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.session import written


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    Edges with a NULL end are ignored, self-links only declare their node, and repeated edges
    count once. An empty edge table gives an empty result.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = written(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("parent")),
                     "labels")
    while True:
        up = labels.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        climbed = labels.join(up, "parent")
        near = (both.join(climbed.select(F.col("node").alias("b"), "parent", "grand"), "b")
                .groupBy("a").agg(F.min("grand").alias("best")))
        hooked = labels.join(near, F.col("node") == F.col("a"))
        no_parent = F.lit(None).cast(labels.schema["node"].dataType)
        proposals = (climbed.select("node", F.col("grand").alias("to"), F.col("parent").alias("was"))
                     .union(hooked.select("node", "best", no_parent))
                     .union(hooked.select("parent", "best", no_parent)))
        after = written(proposals.groupBy("node").agg(F.min("to").alias("parent"), F.max("was").alias("was")),
                        "labels")
        labels = after.select("node", "parent")
        if after.where("parent <> was").isEmpty():
            return labels.withColumnRenamed("parent", "component")

"""Connected components of a bipartite graph, computed with DataFrame joins.

Used to group counties into catchment areas that are linked by wastewater sites
serving several counties, and texts into groups linked by similarity.  Each via value
first links its nodes to the smallest of them.  Then two steps alternate: a node linked to
another one moves on to the smallest node that this one is linked to, and the smaller nodes
that one node is linked to are linked to the smallest among them.  Chains get half as long
each round, and there are never more links than at first.

A round shuffles the links twice and one row per node once, so the work is spread over the
cluster and many short rounds leave few files.  Each round's links are checkpointed to the
cluster's checkpoint folder, which keeps the lineage short and lets a lost executor recompute
one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.sinks import cut_lineage


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label every ``node`` with the smallest ``node`` value of its component.

    ``edges`` holds (node, via) links; two nodes are connected when they share a
    ``via`` value, directly or through a chain.  Returns (node, component).  Rounds go on
    until no link moves.  Links without a node or a ``via`` value connect nothing.
    """
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where("n IS NOT NULL AND v IS NOT NULL")
    links = cut_lineage(links.distinct())
    smallest = links.groupBy("v").agg(F.min("n").alias("to"))
    # The smallest node of a component is linked to itself, so every node has a link throughout.
    pairs = links.join(smallest, "v").select("n", "to", F.lit(True).alias("moved"))
    same = Window.partitionBy("n")
    while True:
        pairs = cut_lineage(pairs)
        if pairs.where("moved").isEmpty():
            return pairs.select(F.col("n").alias(node), F.col("to").alias("component"))
        further = pairs.groupBy("n").agg(F.min("to").alias("next")).withColumnRenamed("n", "to")
        hung = pairs.join(further, "to").select("n", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved"))
        # Dealt by node once, for both the distinct links and the smallest one.
        once = hung.repartition("n").groupBy("n", "to").agg(F.max("moved").alias("moved"))
        least = once.withColumn("least", F.min("to").over(same))
        other = F.col("to") != F.col("least")
        pairs = least.select(F.when(other, F.col("to")).otherwise(F.col("n")).alias("n"), F.col("least").alias("to"), (F.col("moved") | other).alias("moved"))

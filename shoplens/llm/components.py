"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its smallest node.

    In each round every node moves to its lowest neighbour and the links between moved nodes remain. "Lowest"
    goes by a hash, so long chains shrink by a constant share in each round too. Nodes that links don't name
    are left out, links of a node to itself and repeated links do no harm.
    """
    links = links.where("a is not null and b is not null")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")).checkpoint()
    links = links.where("a != b").distinct().checkpoint()
    while links.head(1):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        moves = both.groupBy("a").agg(F.min(rank("b")).alias("low")).where(F.col("low") < rank("a")).select(F.col("a").alias("from"), F.col("low.v").alias("to")).checkpoint()
        moved = lambda df, c: df.join(moves, df[c] == moves["from"], "left").withColumn(c, F.coalesce("to", c)).drop("from", "to")
        nodes = moved(nodes, "at").checkpoint()
        links = moved(moved(links, "a"), "b").where("a != b").distinct().checkpoint()
    smallest = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "at").select("node", "component")

"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyre.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: (node, component), from links (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then the node and its smaller
    neighbours are. Trees flatten to stars in a number of rounds that grows
    with the logarithm of the links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("to"))
        moved = links.join(smallest, "a")
        links = moved.select("a", F.col("to").alias("b")).unionByName(moved.select(F.col("b").alias("a"), F.col("to").alias("b")))
        links = stored(links.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a and b, long).

    Rounds of large-star and small-star steps: every node hands its larger, then its
    smaller neighbours to the smallest it knows, until all hang on their root. The
    rounds grow with the logarithm of the number of nodes. Returns node, component;
    loops and repeated edges do no harm, and NULL nodes have no links.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    seen = None
    while True:
        ways = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = ways.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (ways.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        links = stored(small.select("node", F.col("least").alias("root"))
                       .unionByName(small.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root")))
                       .distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select("node", F.col("root").alias("component")).unionByName(
        links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())

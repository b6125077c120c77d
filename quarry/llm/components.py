"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two id columns); component = its smallest node.

    Alternates two rewirings until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller neighbours. The links shrink to stars around the
    smallest nodes in a number of rounds that grows with the logarithm of the size. Minima are
    pre-aggregated, and joins on a node with very many links can be split by adaptive execution.
    Rows with a null end and self-links are ignored; an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = (links.where(links[a] != links[b])
             .select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.unionByName(smallest.select("u", F.col("m").alias("v")))
                      .where("u <> v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

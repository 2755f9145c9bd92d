"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import stage


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node in ``links`` (a, b).

    Alternates two steps that keep the components: every larger neighbour of a
    node is linked to the smallest node around it, then every smaller one is.
    Chains halve in each round, and the links of a node with very many
    neighbours are only grouped and joined, never held together.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stage(links.filter("a <> b").select(high, low).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = now
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = around.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(larger.distinct(), "links")
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(smaller.unionByName(smallest.withColumnRenamed("m", "b")).distinct(), "links")

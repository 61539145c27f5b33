"""Connected components of a link table, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id it can reach.

    ``links`` has the long columns ``a`` and ``b``; the result has ``id`` and
    ``component``, one row per id that has a link to another id.  Every turn
    hangs each node's larger neighbours on its smallest neighbour (large star)
    and then its smaller neighbours on the smallest of them (small star), until
    the links form stars.  A node with very many links is only ever aggregated
    with map-side minima and joined, never gathered.  Null ids are ignored.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    while True:
        # In a star, each id but the centre has one link, which leads to the centre.
        roles = (edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("centre"))
                 .union(edges.select("v", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")))
        if roles.where("up + centre > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(least).distinct(), "links")

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir


def star_links(edges: DataFrame) -> DataFrame:
    """``a``, a node, and ``b``, its component's least node, for every node of the edges ``a``, ``b`` but the least ones.

    Each pass links the neighbours of every node to the least of them, first the
    larger ones and then the smaller ones, until nothing changes. The passes grow
    with the logarithm of the number of nodes, not with the length of a chain, and
    take three shuffles each. Stars found before can be given again with new edges.
    Nodes may be of any type that sorts. Every pass is written to the shared
    folder, so a lost executor repeats one pass at most.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    of_node = Window.partitionBy("a")
    links = edges.filter(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before, number = None, 0
    while True:
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before, number = state, number + 1
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(b.alias("a"), a.alias("b")))).alias("link")).select("link.*")
        larger = both.withColumn("least", F.least(F.min("b").over(of_node), a)).filter(b > a).select(b.alias("a"), least.alias("b"))
        smaller = larger.withColumn("least", F.min("b").over(of_node))
        ends = F.array(F.struct(a, least.alias("b")), F.when(b != least, F.struct(b.alias("a"), least.alias("b"))))
        links = smaller.select(F.explode(ends).alias("link")).filter("link IS NOT NULL").select("link.*").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node of the edges ``a``, ``b``."""
    links = star_links(edges)
    least = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)

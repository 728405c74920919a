"""Product identity: stock codes linked through shared descriptions, transitively.

The graph is bipartite (codes and real descriptions, one edge per distinct
pair seen on an audited line). Its components are found from the edge table,
so the lines are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def product_edges(audited: DataFrame) -> DataFrame:
    """Distinct (code, description) links: non-NULL code, non-placeholder description."""
    d = F.col("description_norm")
    usable = F.col("stock_code_norm").isNotNull() & d.isNotNull() & (d != F.lit("")) & ~F.col(
        "is_description_placeholder"
    )
    return audited.filter(usable).select(
        F.col("stock_code_norm").alias("code"), F.col("description_norm").alias("descr")
    ).distinct()


def connected_codes(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """(code, component_id) with component_id = smallest code reachable through shared descriptions."""
    # Codes sort before descriptions, so the least node of a component is a code.
    nodes = edges.select(
        F.struct(F.lit(0).alias("kind"), F.col("code").alias("name")).alias("a"),
        F.struct(F.lit(1).alias("kind"), F.col("descr").alias("name")).alias("b"),
    )
    found = connected_components(nodes).filter("node.kind = 0")
    linked = found.select(F.col("node.name").alias("code"), F.col("component.name").alias("component_id"))
    return codes.join(linked, "code", "left").select("code", F.coalesce("component_id", "code").alias("component_id"))


def product_identity_components(audited: DataFrame) -> DataFrame:
    """One row per non-NULL stock_code_norm with its component and the component's sizes."""
    edges = product_edges(audited)
    codes = audited.filter(F.col("stock_code_norm").isNotNull()).select(
        F.col("stock_code_norm").alias("code")
    ).distinct()
    comp = connected_codes(edges, codes)
    code_counts = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_codes"))
    desc_counts = (
        edges.join(comp, "code")
        .select("component_id", "descr")
        .distinct()
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("component_descriptions"))
    )
    return (
        comp.join(code_counts, "component_id")
        .join(desc_counts, "component_id", "left")
        .select(
            F.col("code").alias("stock_code_norm"),
            "component_id",
            F.col("component_codes").cast("long"),
            F.coalesce(F.col("component_descriptions"), F.lit(0)).cast("long").alias("component_descriptions"),
        )
    )

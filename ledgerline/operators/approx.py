"""Approximate versions of distinct-count rollups, for very large exports.

Exact distinct counts make Spark expand rows once per distinct expression and
shuffle every distinct value; HyperLogLog++ sketches (``approx_count_distinct``)
merge in fixed memory per group instead. ``rsd`` is the relative standard
deviation of each estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import round_half_even, sum_rounded
from ledgerline.operators.facts import with_category


def approx_daily_counts(facts: Sequence[DataFrame], dim_product: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily summary groups with exact sales amount and estimated order and customer counts."""
    cols = ["invoice_date", "country_name", "channel", "stock_code_norm", "invoice_id", "customer_id",
            "line_amount", "line_type"]
    lines = facts[0].select(*cols)
    for f in facts[1:]:
        lines = lines.unionByName(f.select(*cols))
    t = F.col("line_type")
    is_sale = t == "sale"
    feeding = lines.filter(
        t.isin("sale", "return", "shipping", "discount") | ((t == "cancelled_sale") & (F.col("line_amount") > 0))
    )
    feeding = with_category(feeding, dim_product)
    return feeding.groupBy("invoice_date", "country_name", "channel", "product_category").agg(
        round_half_even(sum_rounded(F.when(is_sale, F.col("line_amount")))).alias("sales_amount"),
        F.approx_count_distinct(F.when(is_sale, F.col("invoice_id")), rsd).alias("sales_orders_est"),
        F.approx_count_distinct(F.when(is_sale, F.col("customer_id")), rsd).alias("sales_customers_est"),
    )

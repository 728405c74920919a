"""Same-day cancellation pairing.

A sale and a credit note for the same identified customer, day, product,
absolute quantity and absolute amount are a cancelled order, not trade. A key
group is relabelled only when it is balanced: at least one sale, and exactly
as many sales as returns. The pair counts are aggregated per key (map-side
combined) and joined back, so a hot customer or product never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import round_half_even
from ledgerline.operators.keys import join_on_keys
from ledgerline.operators.lines import service_line, value

MATCH_KEY = ("__m_part", "__m_cust", "__m_day", "__m_code", "__m_qty", "__m_amt")


def takes_part(line_type: Column) -> Column:
    """Only sales and returns of known customers can cancel each other."""
    return line_type.isin("sale", "return") & value("customer_id").isNotNull()


def match_key(part: Column) -> dict[str, Column]:
    """The columns of ``MATCH_KEY``, given whether a line takes part."""
    return {
        "__m_part": part,
        "__m_cust": F.col("customer_id_norm"),
        "__m_day": F.to_date(F.col("invoice_date")),
        "__m_code": F.col("stock_code_norm"),
        "__m_qty": F.abs(F.col("quantity")),
        "__m_amt": round_half_even(F.abs(F.col("line_amount"))),
    }


def balanced_groups(keyed: DataFrame) -> DataFrame:
    """Match keys whose sale and return counts are equal and positive."""
    return (
        keyed.filter(F.col("__m_part"))
        .groupBy(*MATCH_KEY)
        .agg(
            F.count_if(F.col("line_type") == "sale").alias("__n_sales"),
            F.count_if(F.col("line_type") == "return").alias("__n_returns"),
        )
        .filter((F.col("__n_sales") > 0) & (F.col("__n_sales") == F.col("__n_returns")))
        .select(*MATCH_KEY, F.lit(True).alias("__cancelled"))
    )


def pair_same_day_cancellations(df: DataFrame) -> DataFrame:
    """Relabel both legs of balanced groups ``cancelled_sale``; other lines keep their type."""
    keyed = df.withColumns(match_key(takes_part(F.col("line_type"))))
    marked = join_on_keys(keyed, balanced_groups(keyed), MATCH_KEY, how="left")
    line_type = F.when(F.col("__cancelled"), F.lit("cancelled_sale")).otherwise(F.col("line_type"))
    return (
        marked.withColumn("line_type", line_type)
        .withColumn("is_service_line", service_line(F.col("line_type")))
        .drop("__cancelled", *MATCH_KEY)
    )

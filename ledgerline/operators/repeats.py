"""Which lines stay in the audited layer, and which of them cancel each other.

Both questions compare lines with equal values, so lines are known here by hashes of
their columns. Copies of a line also agree in what pairs a sale with its return. One
shuffle of a few numbers for each line therefore answers both, and the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.operators.cancellations import match_key, takes_part
from ledgerline.operators.keys import told_apart
from ledgerline.rules import LineRules

#: The raw columns that decide which sales and returns can cancel each other.
MATCH_COLUMNS = ("stock_code", "quantity", "invoice_date", "price", "customer_id")


def kept_lines(classified: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per distinct line: the ``source_order`` of its first copy, ``is_business_duplicate`` and ``is_cancelled``.

    ``classified`` holds clean lines with their normalized columns and line types. A line
    is cancelled if it belongs to a balanced group of same-day sales and returns.
    """
    match = told_apart([c for name, c in match_key(F.lit(True)).items() if name != "__m_part"])
    leg = F.when(takes_part(F.col("line_type")), F.when(F.col("line_type") == "sale", 1).otherwise(-1)).otherwise(0)
    business = told_apart(rules.business_key)
    # Copies by a key that decides the match share its hash; those by another key need a second hash of their own.
    within_match = set(MATCH_COLUMNS) <= set(rules.business_key)
    rows = classified.select(
        R.ORDER_COLUMN,
        F.xxhash64(*match).alias("match"),
        F.hash(*match).alias("match_check"),
        F.xxhash64(*business).alias("line"),
        (F.lit(0) if within_match else F.hash(*business)).alias("line_check"),
        F.xxhash64(F.lit(0), *told_apart([c for c in R.RAW_COLUMNS if c not in rules.business_key])).alias("rest"),
        leg.cast("byte").alias("leg"),
    )
    same_line = ["match", "line"] if within_match else ["line", "line_check"]
    if within_match:
        rows = rows.repartition("match")
    firsts = rows.groupBy(*[c for c in rows.columns if c != R.ORDER_COLUMN]).agg(F.min(R.ORDER_COLUMN).alias(R.ORDER_COLUMN))
    group = Window.partitionBy("match", "match_check")
    sales, returns = (F.count_if(F.col("leg") == side).over(group) for side in (1, -1))
    return firsts.select(
        R.ORDER_COLUMN,
        (F.col(R.ORDER_COLUMN) > F.min(R.ORDER_COLUMN).over(Window.partitionBy(*same_line))).alias("is_business_duplicate"),
        ((F.col("leg") != 0) & (sales > 0) & (sales == returns)).alias("is_cancelled"),
    )

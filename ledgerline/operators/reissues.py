"""Comparing a month that was exported again with its first export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import round_half_even


def invoice_changes(first: DataFrame, reissue: DataFrame) -> DataFrame:
    """Invoices whose rows differ between two exports, in the months that ``reissue`` covers.

    Rows are paired one to one when all raw columns are equal, NULL with NULL;
    what is left over was withdrawn or is new. Rows without a date are left out.
    """
    month = F.date_trunc("month", "invoice_date")
    months = reissue.select(month.alias("month")).distinct()
    before = first.select(*R.RAW_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new"))
    after = reissue.select(*R.RAW_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    rows = before.unionByName(after).withColumn("month", month).join(months, "month", "left_semi")
    # Repeats are counted, not listed, so a row repeated very often stays one row.
    counted = rows.groupBy(*R.RAW_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    amount = F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(18,6)")

    def total(side: str):
        value = F.sum((amount * F.col(side).cast("decimal(10,0)")).cast("decimal(38,6)")).cast("double")
        return F.coalesce(round_half_even(value), F.lit(0.0)) + F.lit(0.0)

    out = counted.groupBy("invoice").agg(
        F.sum("old").alias("first_lines"),
        F.sum("new").alias("reissue_lines"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("lines_gone"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("lines_new"),
        total("old").alias("first_amount"),
        total("new").alias("reissue_amount"),
    )
    change = F.when(F.col("first_lines") == 0, "added").when(F.col("reissue_lines") == 0, "withdrawn").otherwise("changed")
    return out.filter("lines_gone + lines_new > 0").select(
        "invoice", change.alias("change"), "first_lines", "reissue_lines", "lines_gone", "lines_new", "first_amount", "reissue_amount"
    )

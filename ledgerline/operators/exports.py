"""Combining several exports into one audit source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import sum_exact

MAIN_SOURCE = "invoice_lines"
TEXT_SOURCE = "invoice_export_text"


def combine_exports(main: DataFrame, typed_text: DataFrame) -> DataFrame:
    """Append typed text-export rows after the main export, keeping one export order.

    Text rows take positions after the last main position, in ``line_no``
    order, so ``source_order`` stays unique and ascending across both.
    """
    last = main.select(F.coalesce(F.max(R.ORDER_COLUMN), F.lit(-1))).scalar()
    appended = typed_text.select(
        (last + F.lit(1) + F.col("line_no")).alias(R.ORDER_COLUMN), *R.RAW_COLUMNS
    )
    return main.select(R.ORDER_COLUMN, *R.RAW_COLUMNS).unionByName(appended)


def line_types_by_source(audited: DataFrame, main: DataFrame) -> DataFrame:
    """Audited lines and unrounded amount per (source, line_type)."""
    last = main.select(F.coalesce(F.max(R.ORDER_COLUMN), F.lit(-1))).scalar()
    source = F.when(F.col(R.ORDER_COLUMN) > last, F.lit(TEXT_SOURCE)).otherwise(F.lit(MAIN_SOURCE))
    return audited.groupBy(source.alias("source"), "line_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_exact(F.col("line_amount")).alias("line_amount_sum"),
    )

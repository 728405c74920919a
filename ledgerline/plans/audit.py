"""The audit chain: raw export lines to the audited layer.

Order is part of the meaning: record ids number the clean lines before exact
repeats are removed, so the audited layer keeps gaps; same-day cancellations are
paired among the lines that remain, and canonical product names come from the
final line types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.operators.keys import first_occurrence_flags, join_on_keys
from ledgerline.operators.lines import (
    FLAG_COLUMNS,
    NORMALIZED_COLUMNS,
    classify_line_type,
    clean_rows,
    normalize_lines,
    service_line,
)
from ledgerline.operators.ordering import number_marked_rows
from ledgerline.operators.products import canonical_product_names
from ledgerline.operators.repeats import kept_lines
from ledgerline.rules import LineRules, RuleSet
from ledgerline.session import new_run_dir

RAW_WITH_ORDER = (R.ORDER_COLUMN,) + R.RAW_COLUMNS

AUDITED_COLUMNS = (
    RAW_WITH_ORDER
    + ("raw_record_id",)
    + NORMALIZED_COLUMNS
    + ("is_duplicate", "is_business_duplicate")
    + FLAG_COLUMNS
    + ("line_type", "is_service_line", "product_name_canonical")
)

INTERACTIVE_COLUMNS = (
    (R.ORDER_COLUMN,)
    + NORMALIZED_COLUMNS
    + ("is_duplicate", "is_business_duplicate")
    + FLAG_COLUMNS
    + ("line_type", "is_service_line")
)


Stage = Callable[[DataFrame, str], DataFrame]


def shared_stage(spark: SparkSession) -> Stage:
    """Materialize intermediate tables as Parquet in a fresh folder of the shared checkpoint dir.

    Every step after the stage reads the written copy, so joins that read a
    table twice (aggregate, then join back) do not recompute the chain below
    it, and lineage restarts from storage if an executor is lost.
    """
    root = new_run_dir(spark, "stage")

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return stage


def with_duplicate_flags(lines: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """is_duplicate on the ten raw columns and is_business_duplicate on the business key."""
    return first_occurrence_flags(lines, R.RAW_COLUMNS, rules.business_key, R.ORDER_COLUMN)


def classified_lines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Lines with their normalized columns, business flags and line type: no shuffle, no row left out."""
    return classify_line_type(normalize_lines(lines, rules), rules.lines)


def with_cancelled_orders(lines: DataFrame) -> DataFrame:
    """Relabel lines that ``is_cancelled`` marks as cancelled sales, and drop the mark."""
    line_type = F.when(F.col("is_cancelled"), F.lit("cancelled_sale")).otherwise(F.col("line_type"))
    return lines.withColumn("line_type", line_type).withColumn("is_service_line", service_line(F.col("line_type"))).drop("is_cancelled")


def lines_before_names(raw: DataFrame, rules: RuleSet, stage: Stage | None = None) -> DataFrame:
    """Clean, numbered, classified lines without exact repeats, after cancellation pairing.

    What ties lines together is found first, on a few numbers for each line. The lines
    themselves are shuffled once, as they came, and normalized after that. With ``stage`` they are materialized.
    """
    clean = clean_rows(raw).select(*RAW_WITH_ORDER)
    kept = kept_lines(classified_lines(clean, rules), rules.lines)
    lines = classified_lines(number_marked_rows(clean, kept, R.ORDER_COLUMN, "raw_record_id"), rules)
    paired = with_cancelled_orders(lines.withColumn("is_duplicate", F.lit(False)))
    return paired if stage is None else stage(paired, "classified_lines")


def attach_product_names(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of the canonical name per stock_code_norm, the NULL code matching the NULL row."""
    return join_on_keys(lines, names.select("stock_code_norm", "product_name_canonical"), ["stock_code_norm"], "left")


def audited_lines(raw: DataFrame, rules: RuleSet, stage: Stage | None = None) -> DataFrame:
    """The audited layer: one row per clean, non-repeated line, in the documented column order.

    ``stage`` materializes the classified lines and the product names once (see :func:`shared_stage`).
    The size of written names is known, so that few of them are joined without a shuffle of the lines.
    Without it the plan stays lazy and recomputes shared inputs per join.
    """
    paired = lines_before_names(raw, rules, stage)
    names = canonical_product_names(paired)
    named = attach_product_names(paired, names if stage is None else stage(names, "product_names"))
    return named.select(*AUDITED_COLUMNS)


def interactive_audit_lines(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Every raw line normalized, flagged and classified, with no quarantine,
    deduplication or pairing: the analyst's profiling view."""
    return classified_lines(with_duplicate_flags(raw, rules.lines), rules).select(*INTERACTIVE_COLUMNS)

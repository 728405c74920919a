"""Product dimension: canonical names, service flags and keyword categories.

Everything is derived from one aggregation of the audited lines at the
(stock code, description) grain, followed by a small per-code aggregation,
so the line data is scanned and shuffled once however many product
attributes are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.operators.keys import mode_of
from ledgerline.rules import RuleSet, is_service_code


def _candidate():
    d = F.col("description_norm")
    return d.isNotNull() & (d != F.lit("")) & ~F.col("is_description_placeholder")


def code_description_stats(audited: DataFrame, *within: str) -> DataFrame:
    """Per (stock_code_norm, description_norm) and the columns ``within``: line counts, candidate counts and date span."""
    cand = _candidate()
    pref = cand & F.col("line_type").isin(*R.PRODUCT_LINE_TYPES)
    return audited.groupBy(*within, "stock_code_norm", "description_norm").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(pref).alias("n_preferred"),
        F.count_if(cand).alias("n_candidate"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )


def _canonical_name_expr():
    preferred = mode_of(
        F.when(F.col("n_preferred") > 0, F.col("description_norm")), F.col("n_preferred")
    )
    fallback = mode_of(F.when(F.col("n_candidate") > 0, F.col("description_norm")), F.col("n_candidate"))
    return F.coalesce(preferred, fallback, F.lit(R.UNKNOWN_PRODUCT))


def _finish_name(name_col: str = "product_name_canonical"):
    return F.when(F.col("stock_code_norm").isNull(), F.lit(R.UNKNOWN_PRODUCT)).otherwise(F.col(name_col))


def canonical_product_names(audited: DataFrame) -> DataFrame:
    """One row per stock_code_norm (NULL included) with its most frequent real description.

    Sale and return lines are preferred, then any line; ties go to the
    smallest description; with no real description at all, or for the NULL
    code, the name is ``UNKNOWN PRODUCT``.
    """
    return _names(code_description_stats(audited))


def names_from_stats(stats: DataFrame) -> DataFrame:
    """The canonical names from counts that were taken in several parts, such as one for each month."""
    counts = [F.sum(c).alias(c) for c in ("n_preferred", "n_candidate")]
    return _names(stats.groupBy("stock_code_norm", "description_norm").agg(*counts))


def _names(stats: DataFrame) -> DataFrame:
    return (
        stats.groupBy("stock_code_norm")
        .agg(_canonical_name_expr().alias("product_name_canonical"))
        .withColumn("product_name_canonical", _finish_name())
    )


def product_categories(names: DataFrame, rules: RuleSet) -> DataFrame:
    """Service flag and category per code from its canonical name."""
    service = is_service_code(F.col("stock_code_norm"), rules.lines)
    return names.select(
        "stock_code_norm",
        service.alias("is_service_code"),
        F.when(service, F.lit(R.SERVICE_CATEGORY))
        .otherwise(rules.category_of(F.col("product_name_canonical")))
        .alias("product_category"),
    )


DIM_PRODUCT_COLUMNS = (
    "stock_code_norm",
    "description_variant_count",
    "source_row_count",
    "first_seen_date",
    "last_seen_date",
    "product_name_canonical",
    "is_service_code",
    "product_category",
)


def product_dimension(audited: DataFrame, rules: RuleSet) -> DataFrame:
    """dim_product: one row per stock_code_norm with variety, span, name, service flag and category."""
    stats = code_description_stats(audited)
    per_code = stats.groupBy("stock_code_norm").agg(
        F.count("description_norm").alias("description_variant_count"),
        F.sum("n_lines").cast("long").alias("source_row_count"),
        F.to_date(F.min("first_ts")).alias("first_seen_date"),
        F.to_date(F.max("last_ts")).alias("last_seen_date"),
        _canonical_name_expr().alias("product_name_canonical"),
    ).withColumn("product_name_canonical", _finish_name())
    service = is_service_code(F.col("stock_code_norm"), rules.lines)
    return per_code.withColumns(
        {
            "is_service_code": service,
            "product_category": F.when(service, F.lit(R.SERVICE_CATEGORY)).otherwise(
                rules.category_of(F.col("product_name_canonical"))
            ),
        }
    ).select(*DIM_PRODUCT_COLUMNS)

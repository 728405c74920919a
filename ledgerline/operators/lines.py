"""Line-level audit steps: quarantine, normalization, flags, line types.

Every function here is narrow (no shuffle) and maps a DataFrame of export
lines to a DataFrame with more columns or fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.text import normalize_text, strip_ws, upper_norm
from ledgerline.rules import LineRules, RuleSet


def value(c: str | Column) -> Column:
    """A numeric column with NaN read as NULL, so comparisons treat it as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


# Quarantine -------------------------------------------------------------


def quarantine_flag(rnd: str = "rnd") -> Column:
    """True when the source marks the line as not a real operation; NULL counts as false."""
    return F.coalesce(F.col(rnd), F.lit(False))


def quarantined_rows(raw: DataFrame, flag: str = "rnd") -> DataFrame:
    """Rows the source flags as not real operations, all columns unchanged."""
    if flag not in raw.columns:
        return raw.limit(0)
    return raw.filter(quarantine_flag(flag))


def clean_rows(raw: DataFrame, flag: str = "rnd") -> DataFrame:
    """Every row the quarantine lets through: the input to normalization."""
    if flag not in raw.columns:
        return raw
    return raw.filter(~quarantine_flag(flag))


def split_quarantine(raw: DataFrame, flag: str = "rnd") -> tuple[DataFrame, DataFrame]:
    """``(quarantined, clean)``; together they hold each input row exactly once."""
    return quarantined_rows(raw, flag), clean_rows(raw, flag)


# Normalization ------------------------------------------------------------


def normalize_stock_code(c: Column) -> Column:
    return upper_norm(c)


def normalize_description(c: Column) -> Column:
    return upper_norm(c)


def normalize_country(c: Column, rules: RuleSet) -> Column:
    """Alias lookup on the upper-cased normalized text; a miss keeps its own case."""
    text = normalize_text(c)
    return F.coalesce(rules.alias_lookup(F.upper(text)), text)


def normalize_channel(c: Column, unknown: str = R.UNKNOWN_CHANNEL) -> Column:
    return F.coalesce(F.lower(normalize_text(c)), F.lit(unknown))


def normalize_customer_id(c: Column, anonymous: str = R.ANONYMOUS) -> Column:
    """Integral number as integer text; missing or NaN gives the label ``anonymous``."""
    return F.coalesce(value(c).cast("long").cast("string"), F.lit(anonymous))


def placeholder_flag(description_norm: Column, rules: RuleSet) -> Column:
    """NULL, empty, or exactly one operator note."""
    return F.coalesce(
        description_norm.isNull() | (description_norm == F.lit("")) | rules.is_operator_note(description_norm),
        F.lit(True),
    )


NORMALIZED_COLUMNS = (
    "stock_code_norm",
    "description_norm",
    "country_norm",
    "channel_norm",
    "customer_id_norm",
    "line_amount",
    "is_description_placeholder",
)


def normalize_lines(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Raw columns plus normalized codes, names, country, channel, customer and amount."""
    desc = normalize_description(F.col("description"))
    return df.withColumns(
        {
            "stock_code_norm": normalize_stock_code(F.col("stock_code")),
            "description_norm": desc,
            "country_norm": normalize_country(F.col("country"), rules),
            "channel_norm": normalize_channel(F.col("channel"), rules.lines.unknown_channel),
            "customer_id_norm": normalize_customer_id(F.col("customer_id"), rules.lines.anonymous_customer),
            "line_amount": F.col("quantity").cast("double") * value("price"),
        }
    ).withColumn("is_description_placeholder", placeholder_flag(F.col("description_norm"), rules))


# Business flags and line types -------------------------------------------------

FLAG_COLUMNS = (
    "is_return_candidate",
    "is_anonymous_customer",
    "is_bad_debt",
    "is_shipping",
    "is_discount",
    "is_manual_adjustment",
    "is_commission_fee",
    "is_gift_voucher",
    "is_test",
)

# (line_type, flag) in the order the rules are tried.
TYPE_RULES = (
    ("bad_debt", "is_bad_debt"),
    ("shipping", "is_shipping"),
    ("discount", "is_discount"),
    ("commission_fee", "is_commission_fee"),
    ("manual_adjustment", "is_manual_adjustment"),
    ("gift_voucher", "is_gift_voucher"),
    ("test", "is_test"),
    ("return", "is_return_candidate"),
)


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def business_flags(rules: LineRules = LineRules()) -> dict[str, Column]:
    """Nine independent booleans by name. They need ``stock_code_norm``; NULL tests are false."""
    inv = F.coalesce(F.upper(strip_ws(F.col("invoice"))), F.lit(""))
    stock = F.coalesce(F.col("stock_code_norm"), F.lit(""))
    qty = F.col("quantity")
    price = value("price")
    return {
        "is_return_candidate": _false_if_null(qty < 0) | inv.startswith("C"),
        "is_anonymous_customer": value("customer_id").isNull(),
        "is_bad_debt": inv.startswith("A") | _false_if_null(price < 0) | (stock == rules.bad_debt_code),
        "is_shipping": stock.isin(*rules.shipping_codes),
        "is_discount": stock.isin(*rules.discount_codes),
        "is_manual_adjustment": stock.isin(*rules.manual_adjustment_codes),
        "is_commission_fee": stock.isin(*rules.commission_codes),
        "is_gift_voucher": stock.startswith(rules.gift_voucher_prefix) | stock.isin(*rules.gift_voucher_codes),
        "is_test": stock.isin(*rules.test_codes),
    }


def service_line(line_type: Column) -> Column:
    return ~line_type.isin(*R.PRODUCT_LINE_TYPES)


def first_line_type(flags: dict[str, Column]) -> Column:
    """The line type of the first rule whose flag holds, before cancelled orders are paired."""
    is_sale = _false_if_null(
        (F.col("quantity") > 0) & (value("price") > 0) & F.col("stock_code").isNotNull()
    )
    expr = None
    for line_type, flag in TYPE_RULES:
        expr = F.when(flags[flag], F.lit(line_type)) if expr is None else expr.when(flags[flag], F.lit(line_type))
    return expr.when(is_sale, F.lit("sale")).otherwise(F.lit("unknown"))


def classify_line_type(df: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Business flags, then the first matching rule's line type and the service flag."""
    flagged = df.withColumns(business_flags(rules))
    line_type = first_line_type({name: F.col(name) for name in FLAG_COLUMNS})
    return flagged.withColumn("line_type", line_type).withColumn("is_service_line", service_line(F.col("line_type")))

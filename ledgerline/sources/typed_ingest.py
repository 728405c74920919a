"""Typing an all-text export into the raw line schema, with a reject table.

Each text field is parsed with Spark's own casts (``try_cast``), so nothing
is inferred and nothing leaves the JVM. A row whose quantity holds a
fraction, whose date is not a valid date and time, or whose flag is not a
boolean spelling is set aside with the first failing column as its reason;
unparseable amounts and ids become NULL as the raw schema allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS_THROUGH = ("invoice", "stock_code", "description", "country", "channel")
TYPED_COLUMNS = (
    "line_no",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "channel",
    "rnd",
)
TRUE_TEXT = ("True", "true")
FALSE_TEXT = ("False", "false")


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


#: A number with an optional sign, decimal point and exponent; a bare suffix such as the d of 12d is no part of one.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
#: A full date and time, with up to six fractional digits.
DATE_TIME = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\s*$"


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def typed_columns(text: DataFrame) -> DataFrame:
    """Parsed values plus ``reject_reason`` (NULL for rows that type cleanly)."""
    q_num = _number(F.col("quantity"))
    q_fraction = q_num.isNotNull() & (q_num != F.floor(q_num))
    ts = F.when(F.col("invoice_date").rlike(DATE_TIME), F.col("invoice_date").try_cast("timestamp_ntz"))
    bad_date = ~_empty(F.col("invoice_date")) & ts.isNull()
    rnd_text = F.col("rnd")
    rnd = F.when(rnd_text.isin(*TRUE_TEXT), F.lit(True)).when(rnd_text.isin(*FALSE_TEXT), F.lit(False))
    bad_rnd = ~_empty(rnd_text) & rnd.isNull()
    reason = (
        F.when(q_fraction, F.lit("quantity"))
        .when(bad_date, F.lit("invoice_date"))
        .when(bad_rnd, F.lit("rnd"))
    )
    return text.select(
        "*",
        F.when(~q_fraction, q_num.cast("long")).alias("__quantity"),
        F.when(~_empty(F.col("invoice_date")), ts).alias("__invoice_date"),
        _number(F.col("price")).alias("__price"),
        _number(F.col("customer_id")).alias("__customer_id"),
        rnd.alias("__rnd"),
        reason.alias("reject_reason"),
    )


def typed_lines(text: DataFrame) -> DataFrame:
    """Rows that type cleanly, in the raw schema with ``line_no`` kept."""
    parsed = typed_columns(text).filter(F.col("reject_reason").isNull())
    return parsed.select(
        "line_no",
        *PASS_THROUGH[:3],
        F.col("__quantity").alias("quantity"),
        F.col("__invoice_date").alias("invoice_date"),
        F.col("__price").alias("price"),
        F.col("__customer_id").alias("customer_id"),
        *PASS_THROUGH[3:],
        F.col("__rnd").alias("rnd"),
    ).select(*TYPED_COLUMNS)


def rejected_lines(text: DataFrame) -> DataFrame:
    """Rows that cannot be typed: the original text and the first failing column."""
    parsed = typed_columns(text).filter(F.col("reject_reason").isNotNull())
    return parsed.select(*text.columns, "reject_reason")

"""Line facts, invoice totals and the rollups built on them.

The three line facts split the audited lines by line type. Invoice totals
are aggregated per (fact, invoice) and joined back rather than computed in a
window, so one enormous invoice is split by adaptive skew handling instead of
landing in one task. Rollups are one conditional aggregation each, filtered
to the lines that feed a measure before grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import cents, negate, pct, round_half_even, sum_rounded
from ledgerline.operators.calendar import year_month
from ledgerline.operators.keys import join_on_keys, lookup_join

FACT_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "customer_id",
    "channel",
    "country_name",
    "stock_code_norm",
    "description_norm",
    "product_name_canonical",
    "quantity",
    "unit_price",
    "line_amount",
    "line_type",
    "is_service_line",
    "is_anonymous_customer",
    "year_month",
    "is_uk",
    "region",
    "invoice_total",
    "invoice_item_count",
)

FACT_TYPES = {
    "fact_sales_lines": ("sale",),
    "fact_return_lines": ("return",),
    "fact_service_lines": tuple(t for t in R.LINE_TYPES if t not in R.PRODUCT_LINE_TYPES),
}


def billed_lines(audited: DataFrame, line_types: Sequence[str] | None = None) -> DataFrame:
    """Audited lines with rounded money and dates under their BI names."""
    lines = audited if line_types is None else audited.filter(F.col("line_type").isin(*line_types))
    return lines.select(
        F.col("invoice").alias("invoice_id"),
        F.to_date("invoice_date").alias("invoice_date"),
        F.col("customer_id_norm").alias("customer_id"),
        F.col("channel_norm").alias("channel"),
        F.col("country_norm").alias("country_name"),
        "stock_code_norm",
        "description_norm",
        "product_name_canonical",
        "quantity",
        round_half_even(F.col("price")).alias("unit_price"),
        round_half_even(F.col("line_amount")).alias("line_amount"),
        "line_type",
        "is_service_line",
        "is_anonymous_customer",
    )


def with_month_and_region(lines: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Attach what follows from a line's date and country: year_month, is_uk and region."""
    regions = dim_country.select("country_name", "region")
    return lookup_join(lines, regions, ["country_name"], how="left").withColumns(
        {
            "year_month": year_month(F.col("invoice_date")),
            "is_uk": F.coalesce(F.col("country_name") == R.HOME_COUNTRY, F.lit(False)),
            "region": F.coalesce(F.col("region"), F.lit(R.OTHER)),
        }
    )


def fact_lines(audited: DataFrame, dim_country: DataFrame, line_types: Sequence[str] | None = None) -> DataFrame:
    """Audited lines in BI form (rounded money, date, month, region), before invoice totals."""
    return with_month_and_region(billed_lines(audited, line_types), dim_country)


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Per invoice_id (NULL is one group): rounded total of rounded lines and line count."""
    return fact.groupBy("invoice_id").agg(
        round_half_even(sum_rounded(F.col("line_amount"))).alias("invoice_total"),
        F.count(F.lit(1)).alias("invoice_item_count"),
    )


def with_invoice_totals(fact: DataFrame) -> DataFrame:
    return join_on_keys(fact, invoice_totals(fact), ["invoice_id"])


def fact_table(audited: DataFrame, dim_country: DataFrame, name: str) -> DataFrame:
    """One of the three line facts by table name, with its own invoice totals.

    Lines are shuffled to the totals of their invoice, so what follows from their other columns is attached after that.
    """
    lines = with_invoice_totals(billed_lines(audited, FACT_TYPES[name]))
    return with_month_and_region(lines, dim_country).select(*FACT_COLUMNS)


def fact_invoice_totals(facts: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact_table, invoice_id) over fact lines before invoice columns."""
    parts = [
        invoice_totals(f).select(F.lit(name).alias("fact_table"), "invoice_id", "invoice_total", "invoice_item_count")
        for name, f in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_category(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Attach product_category by stock_code_norm (NULL matches NULL); missing is 'Other'."""
    cats = dim_product.select("stock_code_norm", "product_category")
    joined = lookup_join(lines, cats, ["stock_code_norm"], how="left")
    return joined.withColumn("product_category", F.coalesce(F.col("product_category"), F.lit(R.OTHER)))


DAILY_SUMMARY_COLUMNS = (
    "invoice_date",
    "country_name",
    "channel",
    "product_category",
    "sales_amount",
    "sales_orders",
    "sales_customers",
    "sales_quantity",
    "returns_amount_abs",
    "returns_orders",
    "shipping_amount",
    "discounts_amount_abs",
    "cancelled_sales_amount",
    "cancelled_sales_orders",
    "year_month",
    "region",
    "is_uk",
)


def daily_summary(fact_lines_all: DataFrame, dim_product: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Ten measures per (date, country, channel, category) over the lines that feed one.

    ``fact_lines_all`` holds fact rows of any of the three facts (the
    invoice columns are not needed).
    """
    t = F.col("line_type")
    amount = F.col("line_amount")
    is_sale = t == "sale"
    is_return = t == "return"
    is_shipping = t == "shipping"
    is_discount = t == "discount"
    is_cancel = (t == "cancelled_sale") & (amount > 0)
    feeding = fact_lines_all.filter(is_sale | is_return | is_shipping | is_discount | is_cancel)
    feeding = with_category(
        feeding.select(
            "invoice_date", "country_name", "channel", "stock_code_norm", "invoice_id", "customer_id",
            "quantity", "line_amount", "line_type",
        ),
        dim_product,
    )
    keys = ["invoice_date", "country_name", "channel", "product_category"]
    # Each line counts for its invoice, and a sale for its customer too. With one row
    # for each of them in a group, distinct counts are plain counts.
    parties = F.array(
        F.struct(F.lit(True).alias("is_invoice"), F.col("invoice_id").alias("party")),
        F.struct(F.lit(False).alias("is_invoice"), F.col("customer_id").alias("party")),
    )
    entries = feeding.select("*", F.inline(parties)).filter(F.col("is_invoice") | is_sale)

    def cents_if(kind: Column) -> Column:
        return F.sum(cents(F.when(F.col("is_invoice") & kind, amount)))

    per_party = entries.groupBy(*keys, "is_invoice", "party").agg(
        cents_if(is_sale).alias("sale_cents"),
        F.sum(F.when(F.col("is_invoice") & is_sale, F.col("quantity"))).alias("sale_quantity"),
        cents_if(is_return).alias("return_cents"),
        cents_if(is_shipping).alias("shipping_cents"),
        cents_if(is_discount).alias("discount_cents"),
        cents_if(is_cancel).alias("cancel_cents"),
        F.max(is_sale).alias("has_sale"),
        F.max(is_return).alias("has_return"),
        F.max(is_cancel).alias("has_cancel"),
    )

    def money(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("double") / F.lit(100.0)

    def invoices(kind: str) -> Column:
        return F.count_if(F.col("is_invoice") & F.col(kind) & F.col("party").isNotNull())

    summary = per_party.groupBy(*keys).agg(
        round_half_even(money("sale_cents")).alias("sales_amount"),
        invoices("has_sale").alias("sales_orders"),
        F.count_if(~F.col("is_invoice") & F.col("party").isNotNull()).alias("sales_customers"),
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("long").alias("sales_quantity"),
        round_half_even(negate(money("return_cents"))).alias("returns_amount_abs"),
        invoices("has_return").alias("returns_orders"),
        round_half_even(money("shipping_cents")).alias("shipping_amount"),
        round_half_even(negate(money("discount_cents"))).alias("discounts_amount_abs"),
        round_half_even(money("cancel_cents")).alias("cancelled_sales_amount"),
        invoices("has_cancel").alias("cancelled_sales_orders"),
    )
    regions = dim_country.select("country_name", "region")
    out = lookup_join(summary, regions, ["country_name"], how="left").withColumns(
        {
            "year_month": year_month(F.col("invoice_date")),
            "region": F.coalesce(F.col("region"), F.lit(R.OTHER)),
            "is_uk": F.coalesce(F.col("country_name") == R.HOME_COUNTRY, F.lit(False)),
        }
    )
    return out.select(*DAILY_SUMMARY_COLUMNS)


CATEGORY_METRICS_COLUMNS = (
    "product_category",
    "category_revenue_total",
    "category_returns_total",
    "category_returns_count",
    "return_rate_pct",
)


def category_metrics(sales: DataFrame, returns: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, returned value, return lines and return rate per category with a sale or return."""
    cols = ["stock_code_norm", "line_type", "line_amount"]
    lines = with_category(sales.select(*cols).unionByName(returns.select(*cols)), dim_product)
    is_sale = F.col("line_type") == "sale"
    is_return = F.col("line_type") == "return"
    out = lines.groupBy("product_category").agg(
        round_half_even(sum_rounded(F.when(is_sale, F.col("line_amount")))).alias("category_revenue_total"),
        round_half_even(negate(sum_rounded(F.when(is_return, F.col("line_amount"))))).alias("category_returns_total"),
        F.count_if(is_return).alias("category_returns_count"),
    )
    return out.withColumn(
        "return_rate_pct", pct(F.col("category_returns_total"), F.col("category_revenue_total"))
    ).select(*CATEGORY_METRICS_COLUMNS)

"""Dashboard views over the line facts and dimensions.

Each view is one grouped aggregation over fact rows whose money is already
rounded to cents; sums are taken in whole cents so totals are exact, then
rounded half to even as the marts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import cents, negate, pct, round_half_even, safe_ratio, sum_rounded
from ledgerline.operators.facts import with_category
from ledgerline.operators.keys import lookup_join


def _money(c: Column) -> Column:
    return round_half_even(sum_rounded(c))


def _sale() -> Column:
    return F.col("line_type") == "sale"


def _return() -> Column:
    return F.col("line_type") == "return"


def _union(*frames: DataFrame, cols: list[str]) -> DataFrame:
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out


def monthly_revenue_by_region(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales, returns and net revenue with order and customer counts per (month, region)."""
    lines = _union(sales, returns, cols=["year_month", "region", "invoice_id", "customer_id", "line_amount", "line_type"])
    amount = F.col("line_amount")
    sale_cents = F.coalesce(F.sum(F.when(_sale(), cents(amount))), F.lit(0))
    return_cents = F.coalesce(F.sum(F.when(_return(), cents(amount))), F.lit(0))
    return lines.groupBy("year_month", "region").agg(
        round_half_even(sale_cents / F.lit(100.0)).alias("sales_amount"),
        round_half_even(negate(return_cents / F.lit(100.0))).alias("returns_amount"),
        round_half_even((sale_cents + return_cents) / F.lit(100.0)).alias("net_revenue"),
        F.count_distinct(F.when(_sale(), F.col("invoice_id"))).alias("orders"),
        F.count_distinct(F.when(_sale(), F.col("customer_id"))).alias("customers"),
        F.count_distinct(F.when(_return(), F.col("invoice_id"))).alias("return_orders"),
    )


def category_month_trend(sales: DataFrame, returns: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, returned value, return lines and return rate per (month, category)."""
    lines = with_category(
        _union(sales, returns, cols=["year_month", "stock_code_norm", "line_amount", "line_type"]), dim_product
    )
    out = lines.groupBy("year_month", "product_category").agg(
        _money(F.when(_sale(), F.col("line_amount"))).alias("revenue"),
        round_half_even(negate(sum_rounded(F.when(_return(), F.col("line_amount"))))).alias("returns_value"),
        F.count_if(_return()).alias("return_lines"),
    )
    return out.withColumn("return_rate_pct", pct(F.col("returns_value"), F.col("revenue")))


def customer_tier_summary(dim_customer: DataFrame) -> DataFrame:
    """Customers, revenue, revenue share, orders and order value per tier."""
    per_tier = dim_customer.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        _money(F.col("total_revenue")).alias("revenue"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("orders"),
        F.count_if(F.col("is_uk_customer") == 1).alias("uk_customers"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_tier.select(
        "customer_tier",
        "customers",
        "revenue",
        pct(F.col("revenue"), round_half_even(total)).alias("revenue_share_pct"),
        "orders",
        F.coalesce(
            round_half_even(F.try_divide(F.col("revenue"), F.col("orders").cast("double"))), F.lit(0.0)
        ).alias("avg_order_value"),
        "uk_customers",
    )


def top_products_by_month(sales: DataFrame, dim_product: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by sales revenue in each month, ranked without ties."""
    per_product = sales.groupBy("year_month", "stock_code_norm").agg(
        _money(F.col("line_amount")).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.count_distinct("invoice_id").alias("orders"),
    )
    # One row per (month, product): a month holds at most as many rows as there are products.
    w = Window.partitionBy("year_month").orderBy(F.desc("revenue"), F.asc_nulls_last("stock_code_norm"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    names = dim_product.select("stock_code_norm", "product_name_canonical", "product_category")
    out = lookup_join(ranked, names, ["stock_code_norm"], how="left")
    return out.select(
        "year_month", "rank", "stock_code_norm", "product_name_canonical", "product_category",
        "revenue", "quantity", "orders",
    )


def cancellation_share_by_country(sales: DataFrame, service: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Sales against same-day cancelled value per country."""
    cancelled = ~_sale() & (F.col("line_amount") > 0)
    lines = _union(sales, service.filter(F.col("line_type") == "cancelled_sale"), cols=["country_name", "line_amount", "line_type"])
    out = lines.groupBy("country_name").agg(
        _money(F.when(_sale(), F.col("line_amount"))).alias("sales_amount"),
        _money(F.when(cancelled, F.col("line_amount"))).alias("cancelled_amount"),
        F.count_if(cancelled).alias("cancelled_lines"),
    )
    out = lookup_join(out, dim_country.select("country_name", "region"), ["country_name"], how="left")
    return out.select(
        "country_name",
        F.coalesce(F.col("region"), F.lit(R.OTHER)).alias("region"),
        "sales_amount",
        "cancelled_amount",
        "cancelled_lines",
        pct(F.col("cancelled_amount"), F.col("sales_amount") + F.col("cancelled_amount")).alias(
            "cancelled_share_pct"
        ),
    )


def anonymous_sales_share_by_month(sales: DataFrame) -> DataFrame:
    """Monthly sales value and lines from anonymous versus identified customers."""
    anon = F.col("is_anonymous_customer")
    out = sales.groupBy("year_month").agg(
        _money(F.when(anon, F.col("line_amount"))).alias("anonymous_amount"),
        _money(F.when(~anon, F.col("line_amount"))).alias("identified_amount"),
        F.count_if(anon).alias("anonymous_lines"),
        F.count_if(~anon).alias("identified_lines"),
    )
    return out.withColumn(
        "anonymous_share_pct",
        pct(F.col("anonymous_amount"), F.col("anonymous_amount") + F.col("identified_amount")),
    )


def order_value_by_channel(sales: DataFrame) -> DataFrame:
    """Monthly orders, revenue and order value per sales channel."""
    out = sales.groupBy("year_month", "channel").agg(
        _money(F.col("line_amount")).alias("revenue"),
        F.count_distinct("invoice_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.select(
        "year_month",
        "channel",
        "revenue",
        "orders",
        "lines",
        F.coalesce(round_half_even(F.try_divide(F.col("revenue"), F.col("orders").cast("double"))), F.lit(0.0)).alias(
            "avg_order_value"
        ),
        safe_ratio(F.col("lines"), F.col("orders")).alias("avg_lines_per_order"),
    )


def customer_return_profile(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per identified customer: sales, returned value, return lines and invoices, return rate."""
    lines = _union(sales, returns, cols=["customer_id", "invoice_id", "line_amount", "line_type"]).filter(
        F.col("customer_id") != R.ANONYMOUS
    )
    out = lines.groupBy("customer_id").agg(
        _money(F.when(_sale(), F.col("line_amount"))).alias("sales_amount"),
        round_half_even(negate(sum_rounded(F.when(_return(), F.col("line_amount"))))).alias("returns_amount"),
        F.count_if(_return()).alias("return_lines"),
        F.count_distinct(F.when(_return(), F.col("invoice_id"))).alias("return_invoices"),
    )
    return out.withColumn("return_rate_pct", pct(F.col("returns_amount"), F.col("sales_amount")))


def quality_trend_by_month(raw: DataFrame, flagged_clean: DataFrame, audited: DataFrame) -> DataFrame:
    """Per month: raw, quarantined, removed-duplicate, audited, anonymous, unknown and cancelled lines.

    ``flagged_clean`` is the clean flow with ``is_duplicate``.
    """
    ym = F.date_format("invoice_date", "yyyy-MM").alias("year_month")
    counts = (
        raw.select(ym, F.coalesce(F.col("rnd"), F.lit(False)).alias("q"), F.lit("raw").alias("src"),
                   F.lit(False).alias("dup"), F.lit(None).cast("string").alias("line_type"),
                   F.lit(False).alias("anon"))
        .unionByName(
            flagged_clean.filter(F.col("is_duplicate")).select(
                ym, F.lit(False).alias("q"), F.lit("dup").alias("src"), F.lit(True).alias("dup"),
                F.lit(None).cast("string").alias("line_type"), F.lit(False).alias("anon"),
            )
        )
        .unionByName(
            audited.select(
                ym, F.lit(False).alias("q"), F.lit("audited").alias("src"), F.lit(False).alias("dup"),
                "line_type", F.col("customer_id").isNull().alias("anon"),
            )
        )
    )
    src = F.col("src")
    aud = src == "audited"
    return counts.groupBy("year_month").agg(
        F.count_if(src == "raw").alias("raw_rows"),
        F.count_if((src == "raw") & F.col("q")).alias("quarantined_rows"),
        F.count_if(src == "dup").alias("duplicate_rows_removed"),
        F.count_if(aud).alias("audited_rows"),
        F.count_if(aud & F.col("anon")).alias("anonymous_lines"),
        F.count_if(aud & (F.col("line_type") == "unknown")).alias("unknown_lines"),
        F.count_if(aud & (F.col("line_type") == "cancelled_sale")).alias("cancelled_lines"),
    )


# Checks -----------------------------------------------------------------------------------------

RECONCILED_MEASURES = (
    "sales_amount",
    "sales_quantity",
    "returns_amount_abs",
    "shipping_amount",
    "discounts_amount_abs",
    "cancelled_sales_amount",
)


def daily_summary_reconciliation(summary: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per day and measure, the daily summary's total against the same total from the line facts.

    Both sides sum the same two-place line amounts in whole cents, so a
    correct rollup matches exactly; a difference means lines were lost or
    counted twice between the facts and the summary. Each side is reduced to
    one row per day before the two are joined, so the join is over days only.
    """
    t = F.col("line_type")
    amount = F.col("line_amount")
    lines = None
    for df in facts.values():
        part = df.select("invoice_date", "line_type", "quantity", "line_amount")
        lines = part if lines is None else lines.unionByName(part)
    from_facts = lines.groupBy("invoice_date").agg(
        sum_rounded(F.when(t == "sale", amount)).alias("sales_amount"),
        F.coalesce(F.sum(F.when(t == "sale", F.col("quantity"))), F.lit(0)).cast("double").alias("sales_quantity"),
        negate(sum_rounded(F.when(t == "return", amount))).alias("returns_amount_abs"),
        sum_rounded(F.when(t == "shipping", amount)).alias("shipping_amount"),
        negate(sum_rounded(F.when(t == "discount", amount))).alias("discounts_amount_abs"),
        sum_rounded(F.when((t == "cancelled_sale") & (amount > 0), amount)).alias("cancelled_sales_amount"),
    )
    quantity = F.coalesce(F.sum(F.col("sales_quantity")), F.lit(0)).cast("double").alias("sales_quantity")
    from_summary = summary.groupBy("invoice_date").agg(
        *[quantity if m == "sales_quantity" else sum_rounded(F.col(m)).alias(m) for m in RECONCILED_MEASURES]
    )

    def long(df: DataFrame, value: str) -> DataFrame:
        return df.unpivot("invoice_date", list(RECONCILED_MEASURES), "measure", value)

    a = long(from_summary, "summary_total").alias("a")
    b = long(from_facts, "fact_total").alias("b")
    cond = F.col("a.invoice_date").eqNullSafe(F.col("b.invoice_date")) & (F.col("a.measure") == F.col("b.measure"))
    joined = a.join(b, cond, "full").select(
        F.coalesce(F.col("a.invoice_date"), F.col("b.invoice_date")).alias("invoice_date"),
        F.coalesce(F.col("a.measure"), F.col("b.measure")).alias("measure"),
        "summary_total",
        "fact_total",
    )
    s = F.coalesce(F.col("summary_total"), F.lit(0.0))
    f = F.coalesce(F.col("fact_total"), F.lit(0.0))
    return joined.select(
        "invoice_date",
        "measure",
        s.alias("summary_total"),
        f.alias("fact_total"),
        round_half_even(s - f).alias("difference"),
        (cents(s) == cents(f)).alias("matches"),
    )

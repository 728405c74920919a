"""What customers buy together, come back for and return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import round_half_even


def _month(date: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of the customers of each first-sale month who buy in each later month, up to the last month of sales.

    Anonymous trade and lines without a date are left out. Months in which nobody
    of a cohort bought have a share of 0.
    """
    known = sales.filter((F.col("customer_id") != R.ANONYMOUS) & F.col("invoice_date").isNotNull())
    active = known.select("customer_id", _month(F.col("invoice_date")).alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.max("month").alias("last"))
    # One row per month from here on.
    cohorts = first.groupBy("cohort").agg(F.count("*").alias("cohort_customers"), F.max("last").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    months = cohorts.select("cohort", "cohort_customers", F.explode(F.sequence("cohort", "last")).alias("month"))
    bought = active.join(first.select("customer_id", "cohort"), "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    customers = F.coalesce("active", F.lit(0)).cast("long")
    return months.join(bought, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_customers",
        customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("retention_share"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """For every two products on one invoice, how often that happens compared with chance (lift above 1: more often)."""
    held = sales.filter("invoice_id IS NOT NULL AND stock_code_norm IS NOT NULL").select("invoice_id", "stock_code_norm").distinct()
    invoices = sales.agg(F.count_distinct("invoice_id").alias("n")).first()["n"]
    a = held.select("invoice_id", F.col("stock_code_norm").alias("product_a"))
    b = held.select("invoice_id", F.col("stock_code_norm").alias("product_b"))
    pairs = a.join(b, "invoice_id").filter("product_a < product_b").groupBy("product_a", "product_b")
    single = held.groupBy("stock_code_norm").agg(F.count("*").alias("invoices"))
    of_a = single.select(F.col("stock_code_norm").alias("product_a"), F.col("invoices").alias("invoices_a"))
    of_b = single.select(F.col("stock_code_norm").alias("product_b"), F.col("invoices").alias("invoices_b"))
    together = pairs.agg(F.count("*").alias("invoices_together")).join(of_a, "product_a").join(of_b, "product_b")
    chance = F.col("invoices_a").cast("double") * F.col("invoices_b")
    return together.select(
        "product_a", "product_b", "invoices_together", "invoices_a", "invoices_b",
        (F.col("invoices_together").cast("double") * F.lit(invoices) / chance).alias("lift"),
    )


def returns_traced_to_sales(audited: DataFrame) -> DataFrame:
    """Each identified customer's return with that customer's latest sale of the product up to the same day.

    One pass over the lines of a customer and product in order of day finds the
    sale, so no return meets more than one. A line without code or date matches nothing.
    """
    lines = audited.filter(F.col("customer_id").isNotNull() & F.col("line_type").isin("sale", "return")).select(
        R.ORDER_COLUMN, "customer_id_norm", "stock_code_norm", "invoice", "quantity", "price", "line_type",
        F.to_date("invoice_date").alias("day"),
    )
    returned = F.col("line_type") == "return"
    sold = ~returned & F.col("stock_code_norm").isNotNull() & F.col("day").isNotNull()
    sale = F.when(sold, F.struct(R.ORDER_COLUMN, "invoice", "price", "day"))
    in_order = Window.partitionBy("customer_id_norm", "stock_code_norm").orderBy("day", returned, R.ORDER_COLUMN)
    traced = lines.withColumn("sale", F.last(sale, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return traced.filter(returned).select(
        R.ORDER_COLUMN, "customer_id_norm", "stock_code_norm", "invoice", "quantity",
        F.col(f"sale.{R.ORDER_COLUMN}").alias("sale_source_order"),
        F.col("sale.invoice").alias("sale_invoice"),
        F.datediff("day", "sale.day").alias("days_kept"),
        round_half_even(F.col("price") - F.col("sale.price")).alias("refund_gap"),
    )

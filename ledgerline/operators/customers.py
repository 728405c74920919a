"""Customer dimension: activity, sales value, tiers, primary country, returns.

All measures come from grouped aggregation keyed by the normalized customer
id. Anonymous trade is a hot key (a fifth of lines or more); it is one group
like any other, and map-side partial aggregation keeps it from concentrating
rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.money import EXACT_DECIMAL, round_half_even
from ledgerline.operators.keys import mode_of
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.rules import LineRules

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "channel",
    "first_invoice_date",
    "last_invoice_date",
    "invoice_count",
    "country_count",
    "total_revenue",
    "total_quantity",
    "order_count",
    "avg_order_value",
    "is_anonymous_customer",
    "customer_tier",
    "primary_country",
    "is_uk_customer",
    "has_returns",
)

def _sale():
    return F.col("line_type") == "sale"


def customer_activity(audited: DataFrame) -> DataFrame:
    """Per customer_id_norm (ANONYMOUS included): dates, counts, sales value and return flag.

    Lines are first reduced to one row per (customer, invoice, country), with
    sale value summed as an exact decimal, so the distinct counts expand
    those rows rather than every line.
    """
    per_invoice = audited.groupBy(F.col("customer_id_norm").alias("customer_id"), "invoice", "country_norm").agg(
        F.min("invoice_date").alias("first_at"),
        F.max("invoice_date").alias("last_at"),
        F.sum(F.when(_sale(), F.col("line_amount")).cast(EXACT_DECIMAL)).alias("sale_value"),
        F.sum(F.when(_sale(), F.col("quantity"))).alias("sale_quantity"),
        F.max(_sale()).alias("has_sale"),
        F.max((F.col("line_type") == "return").cast("int")).alias("has_return"),
    )
    revenue = round_half_even(F.coalesce(F.sum("sale_value"), F.lit(0).cast(EXACT_DECIMAL)).cast("double"))
    return (
        per_invoice.groupBy("customer_id")
        .agg(
            F.to_date(F.min("first_at")).alias("first_invoice_date"),
            F.to_date(F.max("last_at")).alias("last_invoice_date"),
            F.count_distinct("invoice").alias("invoice_count"),
            F.count_distinct("country_norm").alias("country_count"),
            revenue.alias("total_revenue"),
            F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
            F.count_distinct(F.when(F.col("has_sale"), F.col("invoice"))).alias("order_count"),
            F.max("has_return").alias("has_returns"),
        )
        .withColumn(
            "avg_order_value",
            F.coalesce(
                round_half_even(F.try_divide(F.col("total_revenue"), F.col("order_count").cast("double"))),
                F.lit(0.0),
            ),
        )
    )


def modal_channel(audited: DataFrame) -> DataFrame:
    """Most frequent channel_norm per customer; ties go to the smallest."""
    counts = audited.groupBy("customer_id_norm", "channel_norm").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.col("customer_id_norm").alias("customer_id")).agg(
        mode_of(F.col("channel_norm"), F.col("n")).alias("channel")
    )


def primary_country(audited: DataFrame) -> DataFrame:
    """Country with most sale lines, else most lines; ties to the first seen; NULLs ignored.

    Covers identified customers that have at least one line with a country;
    others take ``UNKNOWN`` when joined.
    """
    identified = audited.filter(~F.col("is_anonymous_customer") & F.col("country_norm").isNotNull())
    counts = identified.groupBy("customer_id_norm", "country_norm").agg(
        F.count_if(_sale()).alias("n_sale"),
        F.min(F.when(_sale(), F.col("source_order"))).alias("first_sale"),
        F.count(F.lit(1)).alias("n_all"),
        F.min("source_order").alias("first_all"),
    )
    by_sale = F.min(
        F.when(
            F.col("n_sale") > 0,
            F.struct((F.lit(0) - F.col("n_sale")).alias("n"), F.col("first_sale").alias("o"), F.col("country_norm").alias("c")),
        )
    )["c"]
    by_all = F.min(
        F.struct((F.lit(0) - F.col("n_all")).alias("n"), F.col("first_all").alias("o"), F.col("country_norm").alias("c"))
    )["c"]
    return counts.groupBy(F.col("customer_id_norm").alias("customer_id")).agg(
        F.coalesce(by_sale, by_all).alias("primary_country")
    )


def customer_primary_country(audited: DataFrame) -> DataFrame:
    """One row per identified customer: primary_country and is_uk_customer."""
    customers = audited.filter(~F.col("is_anonymous_customer")).select(
        F.col("customer_id_norm").alias("customer_id")
    ).distinct()
    out = customers.join(primary_country(audited), "customer_id", "left").withColumn(
        "primary_country", F.coalesce(F.col("primary_country"), F.lit(R.UNKNOWN_COUNTRY))
    )
    return out.withColumn("is_uk_customer", (F.col("primary_country") == R.HOME_COUNTRY).cast("int"))


def revenue_tier(revenue, q25, q75):
    return (
        F.when(revenue >= q75, F.lit("Top")).when(revenue >= q25, F.lit("Medium")).otherwise(F.lit("Low"))
    )


def customer_tiers(activity: DataFrame, anonymous: str = R.ANONYMOUS) -> DataFrame:
    """Top / Medium / Low by exact interpolated revenue quartiles over identified customers."""
    identified = activity.filter(F.col("customer_id") != anonymous)
    q = exact_quantiles(identified, "total_revenue", (0.25, 0.75))
    return identified.select(
        "customer_id",
        "total_revenue",
        revenue_tier(F.col("total_revenue"), q[0], q[1]).alias("customer_tier"),
    )


def _anonymous_default(spark, anonymous: str) -> DataFrame:
    return spark.createDataFrame(
        [(anonymous,)], "customer_id string"
    ).select(
        "customer_id",
        F.lit(None).cast("date").alias("first_invoice_date"),
        F.lit(None).cast("date").alias("last_invoice_date"),
        F.lit(0).cast("long").alias("invoice_count"),
        F.lit(0).cast("long").alias("country_count"),
        F.lit(0.0).alias("total_revenue"),
        F.lit(0).cast("long").alias("total_quantity"),
        F.lit(0).cast("long").alias("order_count"),
        F.lit(0).alias("has_returns"),
        F.lit(0.0).alias("avg_order_value"),
    )


def customer_dimension(audited: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """dim_customer: one row per identified customer plus one row for anonymous trade, always present."""
    anonymous = rules.anonymous_customer
    activity = customer_activity(audited)
    anon_default = _anonymous_default(audited.sparkSession, anonymous)
    present = activity.filter(F.col("customer_id") == anonymous).select("customer_id")
    activity = activity.unionByName(anon_default.join(present, "customer_id", "left_anti"))

    identified = activity.filter(F.col("customer_id") != anonymous)
    q = exact_quantiles(identified, "total_revenue", (0.25, 0.75))
    is_anon = F.col("customer_id") == anonymous
    out = (
        activity.join(modal_channel(audited), "customer_id", "left")
        .join(primary_country(audited), "customer_id", "left")
        .withColumns(
            {
                "is_anonymous_customer": is_anon,
                "channel": F.when(is_anon, F.lit(rules.unknown_channel)).otherwise(F.col("channel")),
                "customer_tier": F.when(is_anon, F.lit(R.ANONYMOUS_TIER)).otherwise(
                    revenue_tier(F.col("total_revenue"), q[0], q[1])
                ),
                "primary_country": F.when(is_anon, F.lit(R.UNKNOWN_COUNTRY)).otherwise(
                    F.coalesce(F.col("primary_country"), F.lit(R.UNKNOWN_COUNTRY))
                ),
                "has_returns": F.coalesce(F.col("has_returns"), F.lit(0)),
            }
        )
        .withColumn("is_uk_customer", (F.col("primary_country") == R.HOME_COUNTRY).cast("int"))
    )
    return out.select(*DIM_CUSTOMER_COLUMNS)

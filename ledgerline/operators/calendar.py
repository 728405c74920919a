"""Calendar and country dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.rules import RuleSet

DIM_DATE_COLUMNS = (
    "date",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month",
    "month_start",
    "is_month_end",
    "is_last_incomplete_month",
)


def year_month(date_col) -> F.Column:
    return F.date_format(date_col, "yyyy-MM")


def date_dimension(lines: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Every calendar day from the first to the last line date, with calendar parts.

    Times of day are cut first. The days of the latest month are flagged
    incomplete unless the latest date is that month's last day. No lines, no rows.
    """
    span = lines.agg(F.to_date(F.min(date_col)).alias("d0"), F.to_date(F.max(date_col)).alias("d1")).filter(
        F.col("d0").isNotNull()
    )
    days = span.select(
        F.explode(F.sequence(F.col("d0"), F.col("d1"), F.expr("interval 1 day"))).alias("date"),
        F.col("d1"),
    )
    last_month = F.trunc(F.col("d1"), "month")
    incomplete = F.col("d1") != F.last_day(F.col("d1"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        year_month(F.col("date")).alias("year_month"),
        F.trunc("date", "month").alias("month_start"),
        (F.col("date") == F.last_day("date")).alias("is_month_end"),
        (incomplete & (F.trunc("date", "month") == last_month)).alias("is_last_incomplete_month"),
    )


def country_dimension(audited: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per distinct country_norm (NULL included) with region and home flag."""
    countries = audited.select(F.col("country_norm").alias("country_name")).distinct()
    return countries.select(
        "country_name",
        rules.region_of(F.col("country_name")).alias("region"),
        F.coalesce(F.col("country_name") == R.HOME_COUNTRY, F.lit(False)).alias("is_uk"),
    )


def missing_countries(audited: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Distinct non-NULL country_norm values with no exactly equal dimension country_name."""
    seen = audited.select(F.col("country_norm").alias("country_name")).filter(F.col("country_name").isNotNull()).distinct()
    return seen.join(dim_country.select("country_name"), "country_name", "left_anti")


class MissingCountryError(ValueError):
    """Raised when fact countries are absent from the country dimension."""


def check_countries(audited: DataFrame, dim_country: DataFrame) -> None:
    """Fail, naming the missing countries in ascending order, if any fact country is unknown."""
    missing = [r[0] for r in missing_countries(audited, dim_country).orderBy("country_name").collect()]
    if missing:
        raise MissingCountryError("countries missing from dim_country: " + ", ".join(missing))

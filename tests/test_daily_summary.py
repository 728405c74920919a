"""Distinct orders and customers of the daily summary, and what is shuffled for it, on lines made up for the tests."""

import datetime as dt
import re

from ledgerline.operators.facts import daily_summary, fact_table

DAY = dt.date(2024, 5, 6)
SCHEMA = (
    "invoice_date date, country_name string, channel string, stock_code_norm string, invoice_id string, "
    "customer_id string, quantity int, line_amount double, line_type string"
)


def summary(spark, lines):
    rows = [(DAY, "France", "Web", *line) for line in lines]
    products = spark.createDataFrame([("A", "Mugs"), ("B", "Mugs")], "stock_code_norm string, product_category string")
    countries = spark.createDataFrame([("France", "Europe")], "country_name string, region string")
    return daily_summary(spark.createDataFrame(rows, SCHEMA), products, countries)


def test_orders_and_customers_count_once_without_copies_of_the_lines(spark, capsys):
    found = summary(spark, [
        ("A", "1", "7", 2, 3.1, "sale"), ("B", "1", "7", 1, 0.2, "sale"), ("A", "1", "8", 1, 1.0, "sale"),
        ("A", "2", "7", 1, 1.0, "sale"), ("A", None, None, 5, 1.0, "sale"), ("A", "2", "9", -1, -1.5, "return"),
        ("A", "7", "2", 1, 4.0, "cancelled_sale"), ("A", "3", "2", -1, -4.0, "cancelled_sale"),
    ])
    (row,) = found.collect()
    assert (row["sales_orders"], row["sales_customers"], row["sales_quantity"], row["sales_amount"]) == (2, 2, 10, 6.3)
    assert (row["returns_orders"], row["returns_amount_abs"]) == (1, 1.5)
    assert (row["cancelled_sales_orders"], row["cancelled_sales_amount"]) == (1, 4.0)
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_regions_are_attached_after_lines_meet_their_invoice(spark, capsys):
    rows = [("1", dt.datetime(2024, 5, 6), "7", "Web", c, "A", "MUG", "MUG", 1, 2.5, 2.5, "sale", False, False) for c in ("France", "Malta", "Peru")]
    audited = spark.createDataFrame(rows, (
        "invoice string, invoice_date timestamp, customer_id_norm string, channel_norm string, country_norm string, "
        "stock_code_norm string, description_norm string, product_name_canonical string, quantity int, price double, "
        "line_amount double, line_type string, is_service_line boolean, is_anonymous_customer boolean"
    ))
    countries = spark.createDataFrame([("Malta", "Europe")], "country_name string, region string")
    fact = fact_table(audited, countries.hint("broadcast"), "fact_sales_lines")
    assert sorted((r["country_name"], r["region"], r["invoice_total"], r["invoice_item_count"], r["year_month"]) for r in fact.collect()) == [
        ("France", "Other", 7.5, 3, "2024-05"), ("Malta", "Europe", 7.5, 3, "2024-05"), ("Peru", "Other", 7.5, 3, "2024-05"),
    ]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact_table(audited, countries.hint("broadcast"), "fact_sales_lines").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("description_norm" in columns for columns in shuffled)
    assert not any("region" in columns or "is_uk" in columns for columns in shuffled)

"""Cohorts, pairs of products, traced returns and repeated exports on small tables with worked results."""

from datetime import date, datetime

from ledgerline.operators.purchases import cohort_retention, products_bought_together, returns_traced_to_sales
from ledgerline.operators.reissues import invoice_changes
from ledgerline.sources.tables import RAW_LINE_SCHEMA


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_cohorts_include_months_without_purchases(spark):
    sales = spark.createDataFrame(
        [("1", date(2023, 11, 30)), ("1", date(2024, 1, 2)), ("1", date(2024, 1, 9)), ("2", date(2023, 11, 1)),
         ("3", date(2024, 2, 5)), ("3", None), ("ANONYMOUS", date(2024, 5, 1))],
        "customer_id string, invoice_date date",
    )
    assert rows(cohort_retention(sales)) == [
        ("2023-11", 0, 2, 2, 1.0), ("2023-11", 1, 2, 0, 0.0), ("2023-11", 2, 2, 1, 0.5), ("2023-11", 3, 2, 0, 0.0),
        ("2024-02", 0, 1, 1, 1.0),
    ]
    assert rows(cohort_retention(sales.limit(0))) == []


def test_pairs_of_products_count_invoices_not_lines(spark):
    sales = spark.createDataFrame(
        [("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), ("4", None), (None, "A"), (None, "C")],
        "invoice_id string, stock_code_norm string",
    )
    assert rows(products_bought_together(sales)) == [("A", "B", 2, 3, 2, 2 * 4 / 6)]
    assert rows(products_bought_together(sales.limit(0))) == []


def test_returns_take_the_latest_sale_up_to_their_day(spark):
    may = lambda day, hour=0: datetime(2024, 5, day, hour)
    lines = [
        (1, 7.0, "7", "A", "10", 5, 2.5, "sale", may(1)),
        (2, 7.0, "7", "A", "11", 5, 2.0, "sale", may(3, 12)),
        (3, 7.0, "7", "A", "C1", -1, 2.5, "return", may(3)),
        (4, 7.0, "7", "A", "C2", -1, None, "return", may(2)),
        (5, 7.0, "7", "A", "12", 5, 9.0, "cancelled_sale", may(2)),
        (6, 7.0, "7", None, "13", 5, 9.0, "sale", may(1)),
        (7, 7.0, "7", None, "C3", -1, 9.0, "return", may(4)),
        (8, 7.0, "7", "A", "C4", -1, 9.0, "return", None),
        (9, None, "ANONYMOUS", "A", "C5", -1, 9.0, "return", may(4)),
        (10, 8.0, "8", "A", "C6", -1, 9.0, "return", may(4)),
    ]
    schema = (
        "source_order long, customer_id double, customer_id_norm string, stock_code_norm string, invoice string, "
        "quantity long, price double, line_type string, invoice_date timestamp_ntz"
    )
    found = {r[0]: tuple(r)[5:] for r in returns_traced_to_sales(spark.createDataFrame(lines, schema)).collect()}
    nothing = (None, None, None, None)
    assert found == {3: (2, "11", 0, 0.5), 4: (1, "10", 1, None), 7: nothing, 8: nothing, 10: nothing}


def test_changed_invoices_pair_equal_rows_once(spark):
    def export(*lines):
        values = [(i, inv, "A", "MUG", q, when, p, None, "EIRE", None, False) for i, (inv, q, p, when) in enumerate(lines)]
        return spark.createDataFrame(values, RAW_LINE_SCHEMA)

    october, june = datetime(2024, 10, 3), datetime(2024, 6, 3)
    first = export(("1", 2, 1.5, october), ("1", 2, 1.5, october), ("2", 1, 4.0, october), ("3", 1, 1.0, october), ("9", 1, 1.0, june))
    again = export(("1", 2, 1.5, october), ("2", 1, 4.0, october), (None, 3, None, october), ("3", 1, 10.0, october), ("4", 1, 1.0, None))
    assert rows(invoice_changes(first, again)) == [
        ("1", "changed", 2, 1, 1, 0, 6.0, 3.0), ("3", "changed", 1, 1, 1, 1, 1.0, 10.0), (None, "added", 0, 1, 0, 1, 0.0, 0.0),
    ]
    assert rows(invoice_changes(first, first)) == []

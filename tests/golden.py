"""A 20-line export that reaches all eleven line types, with expected results.

The rows are made up for the tests. Dates are in October 2011; row 20 is
quarantined and row 2 repeats row 1 exactly.
"""

from __future__ import annotations

import datetime as dt

from ledgerline.sources.tables import RAW_LINE_SCHEMA

UK = "United Kingdom"


def d(day: int) -> dt.datetime:
    return dt.datetime(2011, 10, day)


# (source_order, invoice, stock_code, description, quantity, date, price, customer_id, country, channel, rnd, expected)
ROWS = [
    (1, "1001", "100a", " red  mug ", 2, d(3), 2.50, 1.0, UK, "Web", False, "cancelled_sale"),
    (2, "1001", "100a", " red  mug ", 2, d(3), 2.50, 1.0, UK, "Web", False, None),
    (3, "C1002", "100A", "RED MUG", -2, d(3), 2.50, 1.0, UK, "Web", False, "cancelled_sale"),
    (4, "1003", "200", "T-LIGHT HOLDER", 10, d(4), 1.25, 2.0, "EIRE", "Store", False, "sale"),
    (5, "1003", "100A", "RED MUG", 4, d(4), 2.50, 2.0, "EIRE", "Store", False, "sale"),
    (6, "1003", "POST", "POSTAGE", 1, d(4), 18.00, 2.0, "EIRE", "Store", False, "shipping"),
    (7, "C1004", "200", "damaged", -2, d(5), 1.25, 2.0, "EIRE", "Store", False, "return"),
    (8, "1005", "300", "DELIGHT SET", 1, d(6), 4.00, None, UK, None, False, "sale"),
    (9, "C1006", "300", "DELIGHT SET", -1, d(6), 4.00, None, UK, None, False, "return"),
    (10, "1007", "400", "CHRISTMAS MUG", 3, d(7), 2.00, 3.0, "Atlantis", "Web", False, "sale"),
    (11, "1008", "400", "CHRISTMAS MUG", 3, d(7), 2.00, 3.0, "Atlantis", "Web", False, "sale"),
    (12, "C1009", "400", "CHRISTMAS MUG", -3, d(7), 2.00, 3.0, "Atlantis", "Web", False, "return"),
    (13, "C1010", "D", "Discount", -1, d(7), 1.50, 3.0, "Atlantis", "Web", False, "discount"),
    (14, "A1011", "B", "Adjust bad debt", 1, d(8), -100.00, None, UK, None, False, "bad_debt"),
    (15, "1012", "M", "Manual", 1, d(8), 3.00, 1.0, UK, "Web", False, "manual_adjustment"),
    (16, "C1013", "AMAZONFEE", "AMAZON FEE", -1, d(8), 20.00, None, UK, None, False, "commission_fee"),
    (17, "1014", "gift_0001_10", "Gift voucher", 1, d(9), 10.00, None, "Unspecified", None, False, "gift_voucher"),
    (18, "1015", "TEST001", "Test item", 1, d(9), 4.50, 1.0, UK, "Web", False, "test"),
    (19, "1016", "500", "?", 1, d(27), 0.00, None, UK, None, False, "unknown"),
    (20, "1017", "600", None, 5, d(27), 0.00, None, UK, None, True, None),
]

EXPECTED_TYPES = {r[0]: r[-1] for r in ROWS if r[-1] is not None}


def raw_frame(spark, rows=ROWS):
    return spark.createDataFrame([r[:-1] for r in rows], RAW_LINE_SCHEMA)


def inputs(spark, rule_tables, rows=ROWS, **settings):
    from ledgerline.sources.tables import Inputs

    return Inputs(raw_frame(spark, rows), **rule_tables, **settings)

"""Typing the all-text export, against a plain-Python parser of the same rules."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerline.sources.tables import read_text_export, table_path
from ledgerline.sources.typed_ingest import TYPED_COLUMNS, rejected_lines, typed_lines

TEXT_COLUMNS = (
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


def _blank(v):
    return v is None or v == ""


def _number(v):
    if v is None:
        return None
    try:
        x = float(v.strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def _timestamp(v):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(v.strip(), fmt)
        except ValueError:
            pass
    return None


def parse(row):
    """(typed tuple, None) or (None, reason) for one text row."""
    q = _number(row["quantity"])
    if q is not None and q != math.floor(q):
        return None, "quantity"
    ts = None if _blank(row["invoice_date"]) else _timestamp(row["invoice_date"])
    if not _blank(row["invoice_date"]) and ts is None:
        return None, "invoice_date"
    rnd = {"True": True, "true": True, "False": False, "false": False}.get(row["rnd"])
    if not _blank(row["rnd"]) and rnd is None:
        return None, "rnd"
    return (
        row["line_no"],
        row["invoice"],
        row["stock_code"],
        row["description"],
        None if q is None else int(q),
        ts,
        _number(row["price"]),
        _number(row["customer_id"]),
        row["country"],
        row["channel"],
        rnd,
    ), None


# Made-up rows for the test: each holds one awkward value of the text export.
ODD_ROWS = [
    (1, "900001", "85123A", "LANTERN", "12.0", "2024-01-05 10:00:00", "2.55", "20055.0", "France", "web", "True"),
    (2, "900002", "85123A", "", "", "", "", "", "", "", ""),
    (3, "900003", "22423", "CAKE STAND", "2.5", "2024-01-05 10:00:00", "1.0", None, "EIRE", "store", None),
    (4, "900004", "22423", "CAKE STAND", "3", "31/02/2024 00:00", "1.0", None, "EIRE", "store", "false"),
    (5, "900005", "22423", "CAKE STAND", "n/a", "2024-02-29 23:59:59", "2,55", "N/A", "EIRE", None, "yes"),
    (6, "900006", None, None, "-3", "2024-02-29 23:59:59", "-1.5", "12346", None, "web", "False"),
    (7, "900007", "POST", "  POSTAGE  ", "1", None, "15", "12346.0", "Germany", "web", "true"),
    (9, "900009", "POST", "POSTAGE", "1", "  ", "15", "12346.0", "Germany", "web", "true"),
    (8, "900008", "POST", "POSTAGE", "1", "2024-03-01 08:30:00.000000", "15", "12346.0", "Germany", "web", "true"),
]


def _check(spark, text):
    got = {r["line_no"]: tuple(r) for r in typed_lines(text).collect()}
    rejected = {r["line_no"]: r["reject_reason"] for r in rejected_lines(text).collect()}
    want, want_rejected = {}, {}
    for row in text.collect():
        typed, reason = parse(row.asDict())
        if typed is None:
            want_rejected[row["line_no"]] = reason
        else:
            want[row["line_no"]] = typed
    assert rejected == want_rejected
    assert got == want


def test_odd_rows_match_parser(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in TEXT_COLUMNS)
    text = spark.createDataFrame(ODD_ROWS, schema)
    _check(spark, text)
    assert typed_lines(text).columns == list(TYPED_COLUMNS)


def test_text_export_matches_parser(spark, data_dir):
    text = read_text_export(spark, table_path(f"{data_dir}/sf0.001", "invoice_export_text"))
    _check(spark, text)
    reasons = {r[0] for r in rejected_lines(text).select("reject_reason").distinct().collect()}
    assert reasons <= {"quantity", "invoice_date", "rnd"}
    assert typed_lines(text).filter(F.col("line_no").isNull()).count() == 0

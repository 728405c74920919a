"""Rules at their edges, on small made-up exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.calendar import MissingCountryError, check_countries, date_dimension
from ledgerline.operators.customers import customer_dimension
from ledgerline.operators.lines import classify_line_type, normalize_lines
from ledgerline.operators.profiling import return_candidates, service_code_candidates, zero_price_rows
from ledgerline.plans.audit import audited_lines, with_duplicate_flags
from ledgerline.sources.tables import RAW_LINE_SCHEMA

DAY = dt.datetime(2024, 3, 5)


def line(order, invoice="1", code="100", desc="RED MUG", qty=1, price=1.0, cust=1.0, country="United Kingdom",
         channel="Web", rnd=False, date=DAY):
    return (order, invoice, code, desc, qty, date, price, cust, country, channel, rnd)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def types(df):
    return {r["source_order"]: r["line_type"] for r in df.collect()}


def test_null_rnd_repeat_is_business_duplicate_only(spark):
    rows = [line(1, rnd=None), line(2, rnd=False), line(3, code="100a"), line(4, rnd=None)]
    flags = {r[0]: (r[1], r[2]) for r in with_duplicate_flags(frame(spark, rows)).select(
        "source_order", "is_duplicate", "is_business_duplicate").collect()}
    assert flags == {1: (False, False), 2: (False, True), 3: (False, False), 4: (True, True)}


def test_two_sales_two_returns_all_cancelled(spark, rules):
    rows = [line(1, "1"), line(2, "2"), line(3, "C3", qty=-1), line(4, "C4", qty=-1),
            line(5, "5", code="200"), line(6, "6", code="200"), line(7, "C7", code="200", qty=-1)]
    got = types(audited_lines(frame(spark, rows), rules))
    assert got == {1: "cancelled_sale", 2: "cancelled_sale", 3: "cancelled_sale", 4: "cancelled_sale",
                   5: "sale", 6: "sale", 7: "return"}


def test_return_with_null_code_invoice_and_country(spark, rules):
    rows = [line(1, invoice=None, code=None, qty=-2, country=None)]
    audited = audited_lines(frame(spark, rows), rules)
    r = audited.first()
    assert r["line_type"] == "return" and r["product_name_canonical"] == "UNKNOWN PRODUCT"


def test_gift_codes_and_prefix_underscore(spark, rules):
    rows = [line(1, code="GIFTX1"), line(2, code="GIFT"), line(3, code="gift_0001_1"), line(4, code="GIFT%1")]
    got = types(classify_line_type(normalize_lines(frame(spark, rows), rules)))
    assert got == {1: "sale", 2: "gift_voucher", 3: "gift_voucher", 4: "sale"}


def test_padded_credit_note_is_return_but_not_a_candidate(spark, rules):
    rows = [line(1, invoice=" C1", qty=2), line(2, invoice="c2", qty=2)]
    got = types(classify_line_type(normalize_lines(frame(spark, rows), rules)))
    assert got == {1: "return", 2: "return"}
    assert [r["source_order"] for r in return_candidates(frame(spark, rows)).collect()] == [2]


def test_null_quantity_is_unknown(spark, rules):
    got = types(classify_line_type(normalize_lines(frame(spark, [line(1, qty=None)]), rules)))
    assert got == {1: "unknown"}


def test_country_case_not_covered_stays(spark, rules):
    rows = [line(1, country="france"), line(2, country=" eire ")]
    norm = {r["source_order"]: r["country_norm"] for r in normalize_lines(frame(spark, rows), rules).collect()}
    assert norm == {1: "france", 2: "Ireland"}


def test_placeholder_is_whole_note_only(spark, rules):
    rows = [line(1, desc="damaged"), line(2, desc="DAMAGED BOX"), line(3, desc=""), line(4, desc=None)]
    got = {r["source_order"]: r["is_description_placeholder"] for r in normalize_lines(frame(spark, rows), rules).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True}


def test_equal_revenues_are_all_top_and_anonymous_row_always_present(spark, rules):
    rows = [line(i, invoice=str(i), cust=float(i), price=2.0) for i in range(1, 5)]
    dim = {r["customer_id"]: r for r in customer_dimension(audited_lines(frame(spark, rows), rules)).collect()}
    assert {dim[str(i)]["customer_tier"] for i in range(1, 5)} == {"Top"}
    anon = dim["ANONYMOUS"]
    assert anon["invoice_count"] == 0 and anon["first_invoice_date"] is None and anon["customer_tier"] == "Anonymous"


def test_ties_smallest_channel_first_seen_country(spark, rules):
    rows = [line(1, invoice="1", channel="Web", country="Norway"), line(2, invoice="2", channel="Store", country="Japan"),
            line(3, invoice="3", code="200", channel="Web", country="Japan"),
            line(4, invoice="4", code="300", channel="Store", country="Norway")]
    dim = {r["customer_id"]: r for r in customer_dimension(audited_lines(frame(spark, rows), rules)).collect()}
    assert dim["1"]["channel"] == "store" and dim["1"]["primary_country"] == "Norway"


def test_month_end_data_has_no_incomplete_month(spark):
    rows = [line(1, date=dt.datetime(2024, 1, 30)), line(2, date=dt.datetime(2024, 1, 31))]
    got = date_dimension(frame(spark, rows)).collect()
    assert len(got) == 2 and not any(r["is_last_incomplete_month"] for r in got)


def test_missing_country_fails_naming_it(spark, rules):
    audited = audited_lines(frame(spark, [line(1, country="Atlantis"), line(2, country="Zeta")]), rules)
    dim = spark.createDataFrame([("Zeta", "Other", False)], "country_name string, region string, is_uk boolean")
    with pytest.raises(MissingCountryError, match="Atlantis"):
        check_countries(audited, dim)


def test_service_candidates_keep_inner_spaces(spark):
    rows = [line(1, code=" post "), line(2, code="bank  charges"), line(3, code="BANK CHARGES"), line(4, code=None)]
    got = sorted(r["source_order"] for r in service_code_candidates(frame(spark, rows)).collect())
    assert got == [1, 3]


def test_negative_zero_price_counts_as_zero(spark):
    rows = [line(1, price=-0.0), line(2, price=None), line(3, price=0.0)]
    assert sorted(r["source_order"] for r in zero_price_rows(frame(spark, rows)).collect()) == [1, 3]

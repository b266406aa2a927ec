"""Edge values of the cleaning expressions and display labels, on rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from habitat.functions import cleaning, labels


def one_column(spark, values, expr, data_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {data_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma_text(spark):
    got = one_column(spark, ["12,5", "NA", "", "1 234,5", "1.234,5", "1e5", ".5", "12.", "-2,5", "1,005", None],
                     lambda c: cleaning.decimal_text(c, "decimal(15,2)"))
    assert got == [Decimal("12.50"), None, None, None, None, None, None, None, Decimal("-2.50"), Decimal("1.01"), None]


def test_decimal_overflow_gives_null(spark):
    got = one_column(spark, ["123.4", "99999999999999999.99"], lambda c: cleaning.decimal_text(c, "decimal(10,8)"))
    assert got == [None, None]


def test_strict_dates(spark):
    got = one_column(spark, ["03/01/2022", "31/02/2022", "3/1/2022", "2022-03-01", "01/13/2022", "", None],
                     cleaning.strict_date)
    assert got == [datetime.date(2022, 1, 3), None, None, None, None, None, None]


def test_sale_postal_codes(spark):
    got = one_column(spark, ["1400.0", "1400", "123456", "", ".0", "13008.0", None], cleaning.sale_postal_code)
    assert got == ["01400", "01400", "12345", None, None, "13008", None]


def test_pad_keeps_letters(spark):
    assert one_column(spark, ["2A004", "1001", ""], cleaning.pad_code) == ["2A004", "01001", None]


def test_department_rule(spark):
    got = one_column(spark, ["01400", "97139", "98714", "20000", "7", None], cleaning.department_of)
    assert got == ["01", "971", "987", "20", None, None]


def test_department_numbers(spark):
    assert one_column(spark, ["1", "2A", "971", "19"], cleaning.department_number) == ["01", "2A", "971", "19"]


def test_whole_numbers(spark):
    got = one_column(spark, ["12.0", " 3 ", "3.9", "-3.9", "NA", "99999999999", "1e3"], cleaning.whole_number)
    assert got == [12, 3, 3, -3, None, None, None]


def test_half_up_mean_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "v decimal(15,2)")
    got = df.agg(cleaning.half_up_mean(F.sum("v"), F.count("v"), "decimal(15,2)", 2)).first()[0]
    assert got == Decimal("0.01")
    empty = spark.createDataFrame([(None,)], "v decimal(15,2)")
    assert empty.agg(cleaning.half_up_mean(F.sum("v"), F.count("v"), "decimal(15,2)", 2)).first()[0] is None


def test_safety_bands(spark):
    got = one_column(spark, [Decimal("1.99"), Decimal("2"), Decimal("4.99"), Decimal("5"), None],
                     labels.safety_label, "decimal(20,10)")
    assert got == ["Safe", "Moderate", "Moderate", "Dangerous", "N/A"]


def test_vote_labels(spark):
    got = one_column(spark, ["50,01 %", "50", "50,0 %", "", "n/a", None, "  52,3 %", "49,9"], labels.vote_label)
    assert got == ["Right-leaning", "Left-leaning", "Left-leaning", "Unknown", "Unknown", "Unknown",
                   "Right-leaning", "Left-leaning"]


def test_ordinals(spark):
    got = one_column(spark, [1, 2, 3, 4, 11, 12, 13, 21, 22, 113, 0, None], labels.ordinal_label, "bigint")
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "113th", "N/A", "N/A"]


def test_rating_and_euro_text(spark):
    assert one_column(spark, [420, 0, None], labels.rating_out_of_5, "int") == [4.2, None, None]
    got = one_column(spark, [Decimal("1234.5"), Decimal("0"), Decimal("1234567.89"), None], labels.euro_text,
                     "decimal(15,2)")
    assert got == ["1 234,50 €", "0,00 €", "1 234 567,89 €", "N/A"]

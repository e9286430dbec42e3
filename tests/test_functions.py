"""Scalar repairs on hand-built dirty values, under ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    converted_amount, date_key, discount_amount, fix_sign, gross_amount, keep_alphanumeric,
    month_name, net_amount, normalized_code, parse_amount, parse_date, parse_decimal_comma,
    parse_number_word, parse_percent, parse_price, parse_timestamp, parse_with_unit,
    presence_flag, quarter_label, recode, week_label, weekend_flag,
)
from strata.plans import specs


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


@pytest.mark.parametrize("raw, expected", [
    ("AC-ME!", "ACME"), ("ac me", "acme"), (None, None), ("", "")])
def test_keep_alphanumeric(session, raw, expected):
    assert one(session, keep_alphanumeric("v"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("BOOKS", "BKS"), ("books", "books"), ("GROCERY", "GRCY"), ("TOYS", "TOY"), ("MISC", "MISC"),
    (None, None)])
def test_category_recode(session, raw, expected):
    assert one(session, recode("v", specs.CATEGORY_CODE_FIXES), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("250g", 250), ("250G", None), ("2.5g", None), ("1,250g", None), ("250", 250), (None, None)])
def test_weight(session, raw, expected):
    assert one(session, parse_with_unit("v", "g", "int"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("12,5", 12.5), ("12.5", 12.5), ("12", 12.0), ("1,200,5", None), ("12 cm", None)])
def test_length(session, raw, expected):
    got = one(session, parse_decimal_comma("v", "float"), raw)
    assert got == (None if expected is None else pytest.approx(expected))


@pytest.mark.parametrize("raw, expected", [
    ("Two", 2), ("3", 3), ("two", None), ("2.5", None), (None, None), ("01", 1)])
def test_quantity(session, raw, expected):
    assert one(session, parse_number_word("v", specs.NUMBER_WORDS), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("$19.50", 19.5), ("$1,000", None), ("USD 19.50", None), ("19.5", 19.5)])
def test_price(session, raw, expected):
    assert one(session, parse_price("v"), raw) == expected


@pytest.mark.parametrize("raw, expected", [("21%", 21.0), ("21", 21.0), ("12.5%", 12.5)])
def test_percent(session, raw, expected):
    assert one(session, parse_percent("v"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("USD 1,234.5", 1234.5), ("Rs. 5", 0.5), ("n/a", None), ("tax 3.25", 3.25), ("-2", -2.0)])
def test_amount(session, raw, expected):
    assert one(session, parse_amount("v"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2025-03-04 05:06:07", dt.datetime(2025, 3, 4, 5, 6, 7)),
    ("04-03-2025 05:06", dt.datetime(2025, 3, 4, 5, 6)),
    ("2025-03-04T05:06:07", None), ("soon", None), (None, None)])
def test_order_timestamp(session, raw, expected):
    assert one(session, parse_timestamp("v", specs.ORDER_TS_FORMATS), raw) == expected


@pytest.mark.parametrize("raw, fmt, expected", [
    ("2025-03-04", "yyyy-MM-dd", dt.date(2025, 3, 4)), ("04/03/2025", "yyyy-MM-dd", None),
    ("02-08-2025", "dd-MM-yyyy", dt.date(2025, 8, 2)), ("31-02-2024", "dd-MM-yyyy", None)])
def test_dates(session, raw, fmt, expected):
    assert one(session, parse_date("v", fmt), raw) == expected


def test_calendar_labels(session):
    row = session.createDataFrame(
        [(dt.date(2025, 8, 2), 2025, "SATURDAY", 3, -31)],
        "d date, y int, day string, q int, w int").select(
        date_key("d").alias("id"), month_name("d").alias("m"),
        F.initcap("day").alias("day"), quarter_label("q", "y").alias("q"),
        week_label("w", "y").alias("w")).collect()[0]
    assert (row.id, row.m, row.day, row.q, row.w) == (20250802, "August", "Saturday", "Q3-2025",
                                                       "Week31-2025")


def test_labels_with_null_parts_are_empty(session):
    row = session.createDataFrame([(None, 2025, None)], "q int, y int, w int").select(
        quarter_label("q", "y").alias("q"), week_label("w", "y").alias("w")).collect()[0]
    assert (row.q, row.w) == ("", "")


@pytest.mark.parametrize("day, expected", [
    ("Saturday", 1), ("Sunday", 1), (" Sunday", 0), ("Monday", 0), (None, 0)])
def test_weekend(session, day, expected):
    assert one(session, weekend_flag("v"), day) == expected


@pytest.mark.parametrize("raw, expected", [(-12, 12), (None, 0), (7, 7)])
def test_rating_sign(session, raw, expected):
    assert one(session, fix_sign("v", 0), raw, "v int") == expected


@pytest.mark.parametrize("raw, expected", [(" SAVE10 ", 1), (" ", 1), (None, 0)])
def test_coupon_flag(session, raw, expected):
    assert one(session, presence_flag(F.lower(F.trim("v"))), raw) == expected


def test_money_measures_keep_operation_order(session):
    df = session.createDataFrame(
        [(2, 50.0, 10.0, 5.0, " usd ", 88.29), (1, 100.0, 7.0, 0.0, "SGD", 68.18),
         (1, 31.0, 0.0, 0.0, "SGD", 68.18), (1, 10.0, 0.0, None, "INR", 1.0)],
        "q int, p double, pct double, tax double, cur string, rate double")
    gross = gross_amount("q", "p")
    disc = discount_amount(gross, "pct")
    net = net_amount(gross, disc, "tax")
    rows = df.select(gross.alias("g"), disc.alias("d"), net.alias("n"),
                     converted_amount(net, "rate", 68.18).alias("sgd"),
                     normalized_code("cur").alias("code")).collect()
    assert (rows[0].g, rows[0].d, rows[0].n, rows[0].sgd, rows[0].code) == (100.0, 10, 95.0, 124,
                                                                            "USD")
    # ceil() on doubles: 7% of 100.0 is a hair above 7, and 31 SGD converts to a hair above 31.
    assert rows[1].d == 8
    assert rows[2].sgd == 32
    assert rows[3].n is None

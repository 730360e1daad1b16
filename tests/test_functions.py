"""Parsing and text rules, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from galeforce.functions import (
    call_date_form,
    financial_period_end,
    financial_period_label,
    financial_period_ordinal,
    financial_period_start,
    is_plain_decimal,
    label_ordinal,
    parse_call_date,
    parse_rail_date,
    parse_rail_datetime,
    trimmed_code_number,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rail_dates_follow_the_two_digit_year_rule(spark):
    values = ["01-JAN-69", "01-JAN-70", "29-FEB-96", "08-Jan-26", "08-jan-26", "31-FEB-25", "00-JAN-00", "2024-11-23", "", None, " 08-JAN-26", "8-JAN-26"]
    assert one_column(spark, values, parse_rail_date) == [
        dt.date(2069, 1, 1),
        dt.date(1970, 1, 1),
        dt.date(1996, 2, 29),
        dt.date(2026, 1, 8),
        dt.date(2026, 1, 8),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_rail_datetimes(spark):
    values = ["09-APR-2019 11:08", "09-apr-2019 23:59", "09-APR-2019 24:00", "31-FEB-2019 10:00", None, "09-APR-19 11:08"]
    out = one_column(spark, values, parse_rail_datetime)
    assert out[:2] == [dt.datetime(2019, 4, 9, 11, 8), dt.datetime(2019, 4, 9, 23, 59)]
    assert out[2:] == [None, None, None, None]


def test_call_dates_accept_unpadded_and_serial_forms(spark):
    values = ["30/10/2022", "1/3/2021", "44864", "44865", "31/02/2022", "Total", "", "2022-10-30", "##/##/####", "1234567"]
    assert one_column(spark, values, parse_call_date) == [
        dt.date(2022, 10, 30),
        dt.date(2021, 3, 1),
        dt.date(2022, 10, 30),
        dt.date(2022, 10, 31),
        None,
        None,
        None,
        None,
        None,
        dt.date(5280, 2, 15),
    ]
    assert one_column(spark, ["2958465", "2958466", "99999999999"], parse_call_date) == [dt.date(9999, 12, 31), None, None]
    assert one_column(spark, values, call_date_form) == [
        "dmy", "dmy", "serial", "serial", "invalid", "invalid", "invalid", "invalid", "invalid", "invalid",
    ]


def test_plain_decimals(spark):
    values = ["4", "10.5", ".5", "10.", "1,204", "n/a", "TBC", "12..5", " 4", "-3", None]
    assert one_column(spark, values, is_plain_decimal) == [True, True, True, True, False, False, False, False, False, False, None]


def test_station_codes_read_as_trimmed_integers(spark):
    values = [" 85091", "04311", "4311", "8421O", "85,001", "-", "UNKNOWN", "", None]
    assert one_column(spark, values, trimmed_code_number) == [85091, 4311, 4311, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "day,label,start,end",
    [
        ("2024-04-01", "2024/25_P01", "2024-04-01", "2024-04-28"),
        ("2024-04-28", "2024/25_P01", "2024-04-01", "2024-04-28"),
        ("2024-04-29", "2024/25_P02", "2024-04-29", "2024-05-26"),
        ("2024-10-13", "2024/25_P07", "2024-09-16", "2024-10-13"),
        ("2025-03-01", "2024/25_P12", "2025-02-03", "2025-03-02"),
        ("2025-03-31", "2024/25_P13", "2025-03-03", "2025-03-31"),
        ("2020-03-31", "2019/20_P13", "2020-03-02", "2020-03-31"),
        ("2000-01-15", "1999/00_P11", "2000-01-06", "2000-02-02"),
    ],
)
def test_financial_periods(spark, day, label, start, end):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    r = df.select(
        financial_period_label("d").alias("label"),
        financial_period_start("d").alias("start"),
        financial_period_end("d").alias("end"),
        financial_period_ordinal("d").alias("ord"),
        label_ordinal(financial_period_label("d")).alias("label_ord"),
    ).first()
    assert (r.label, r.start.isoformat(), r.end.isoformat()) == (label, start, end)
    assert r.ord == r.label_ord


def test_period_labels_that_do_not_parse(spark):
    assert one_column(spark, ["2024/25_P14", "2024-25 P01", None, "2024/25_P00"], label_ordinal) == [None, None, None, None]

"""Edge cases of the column functions and small operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marquee.functions import (
    DETAIL_DATE,
    LEDGER_DATE,
    asset_key,
    bin_left_closed,
    bin_right_closed,
    clean_list,
    known_money,
    leading_int,
    parse_amount,
    parse_currency,
    parse_date,
    plain_int,
    weekday_flag,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_money_and_currency(spark):
    nbsp = " "
    df = one_col(spark, ["$1,200", "€900", f"FRF{nbsp}50", "N/A", None, "£3 (estimated)"])
    got = df.select(parse_amount("x").alias("a"), parse_currency("x").alias("c")).collect()
    assert [(r.a, r.c) for r in got] == [
        (1200, "USD"), (900, "EUR"), (50, "FRF"), (None, None), (None, None), (3, "GBP"),
    ]


def test_ledger_gross_spellings(spark):
    df = one_col(spark, ["$1,234", "$0", "0", " ", "", "  ", None])
    assert [r[0] for r in df.select(known_money("x")).collect()] == [1234, None, None, None, None, None, None]


def test_dates_and_weekend(spark):
    df = one_col(spark, ["06 Jul 2017", "07 Jul 2017", "09 Jul 2017", "N/A", "Unknown"])
    d = parse_date("x", DETAIL_DATE)
    got = df.select(d.alias("d"), weekday_flag(d).alias("w")).collect()
    assert [r.d for r in got] == [dt.date(2017, 7, 6), dt.date(2017, 7, 7), dt.date(2017, 7, 9), None, None]
    assert [r.w for r in got] == [0, 1, 1, None, None]
    led = one_col(spark, ["Jul 7, 2017", "Dec 25, 1999", "", "Unknown"])
    assert [r[0] for r in led.select(parse_date("x", LEDGER_DATE)).collect()] == [
        dt.date(2017, 7, 7), dt.date(1999, 12, 25), None, None,
    ]


def test_right_and_left_closed_bins(spark):
    df = one_col(spark, [80, 81, 130, 131, None], "int")
    assert [r[0] for r in df.select(bin_right_closed("x", (80, 130))).collect()] == [0, 1, 1, 2, None]
    assert [r[0] for r in df.select(bin_left_closed("x", (80, 130))).collect()] == [1, 1, 2, 2, None]


def test_numbers_in_text(spark):
    df = one_col(spark, ["104 min", "N/A", " 90 min", "x12"])
    assert [r[0] for r in df.select(leading_int("x")).collect()] == [104, None, 90, None]
    df2 = one_col(spark, ["3", "N/A", None, " 4 ", "2a"])
    assert [r[0] for r in df2.select(plain_int("x")).collect()] == [3, None, None, 4, None]


def test_clean_list(spark):
    df = spark.createDataFrame([(["USA", "N/A"],), ([None],), ([],), (["UK", "USA"],), ([""],), (None,)], "x array<string>")
    assert [r[0] for r in df.select(clean_list("x")).collect()] == [None, None, [], ["UK", "USA"], None, None]


def test_asset_key(spark):
    df = one_col(spark, ["Café 1/2", "Straße", "Ærø", "plain"])
    assert [r[0] for r in df.select(asset_key("x")).collect()] == ["Cafe 1-2", "Strasse", "AEro", "plain"]


def test_row_number_with_hot_key(spark):
    from marquee.operators.ranking import row_number_by

    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = row_number_by(df, ["k"], ["v"], "n", slices=6).collect()
    for r in got:
        assert r.n == r.v + 1


def test_series_midpoint(spark):
    from marquee.operators.series import fill_series_gaps

    df = spark.createDataFrame([(2000, 1.0), (2003, 4.0)], "year int, price double")
    got = {r.year: (r.price, r.filled) for r in fill_series_gaps(df, "year", "price", 1999, 2004).collect()}
    assert got == {1999: (1.0, 1), 2000: (1.0, 0), 2001: (2.5, 1), 2002: (2.5, 1), 2003: (4.0, 0), 2004: (4.0, 1)}


def test_currency_conversion(spark):
    from marquee.plans.reference import convert_currency

    df = spark.createDataFrame([(100, "EUR", 2005), (100, "GBP", 1959), (100, "USD", 1950), (0, "USD", 2000)], "a long, c string, y int")
    rates = spark.createDataFrame([("EUR", 2005, 0.75), ("GBP", 1959, 0.3)], "currency string, year int, rate double")
    got = [r.usd for r in convert_currency(df, rates, "a", "c", "y").orderBy("a", "c").collect()]
    assert got == [None, 133, None, 100]


def test_exact_quantiles_interpolate(spark):
    from marquee.operators.profiling import exact_quantiles

    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "v double")
    q = exact_quantiles(df, [], "v", {"m": 0.5, "q1": 0.25, "p": 0.9}).first()
    assert (q.n, q.m, q.q1) == (5, 3.0, 2.0)
    assert math.isclose(q.p, 4 + 0.6 * 96)


def test_regression_metrics(spark):
    from marquee.operators.evaluation import regression_metrics

    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "actual double, predicted double")
    r = regression_metrics(df).first()
    assert math.isclose(r.rmse, 15.8114, abs_tol=1e-4) and r.mae == 15.0 and math.isclose(r.mape, 0.1)


@pytest.mark.parametrize("col", ["x"])
def test_equal_columns(spark, col):
    from marquee.plans.features import equal_column_groups

    df = spark.createDataFrame([(1.0, 1.0, 2.0, None), (None, None, 3.0, None), (2.0, 2.0, 2.0, None)], "a double, b double, c double, d double")
    assert equal_column_groups(df, ["a", "b", "c", "d"]) == [
        ("a", False, "b"), ("b", True, "b"), ("c", True, "c"), ("d", True, "d"),
    ]

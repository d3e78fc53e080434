"""Column functions on hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feira.functions import (
    clean_category,
    parse_mixed_timestamp,
    parse_number,
    parse_price,
    standardize_city,
    standardize_state,
    to_nullable_int,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_city_title_case_and_white_space(spark):
    got = one_column(
        spark,
        ["SANTA BÁRBARA D'OESTE", "\tmogi-mirim", "são paulo  ", " rio de janeiro　", "", None, "3d city"],
        standardize_city,
    )
    assert got == ["Santa Bárbara D'Oeste", "Mogi-Mirim", "São Paulo", "Rio De Janeiro", "", None, "3D City"]


def test_state_strip_and_upper(spark):
    assert one_column(spark, [" sp", "rj\t", None], standardize_state) == ["SP", "RJ", None]


def test_zip_prefix(spark):
    assert one_column(spark, ["01310", "1310.0", None, "abc", " 02447 ", "12.5"], to_nullable_int) == [
        1310,
        1310,
        None,
        None,
        2447,
        None,
    ]


def test_categories(spark):
    values = [
        "HOME APPLIANCES",
        "homeappliances",
        "Home-Appliances",
        "Beauty & Health",
        "Eletrônicos",
        "3D Toys",
        "   ",
        None,
        " pet supplies",
        "Garden Tools ",
    ]
    assert one_column(spark, values, clean_category) == [
        "home_appliances",
        "home_appliances",
        "home_appliances",
        "beauty_health",
        "eletrnicos",
        "d_toys",
        "",
        "unknown",
        "pet_supplies",
        "garden_tools",
    ]


def test_plain_numbers(spark):
    got = one_column(spark, ["12.5", "12,5", "NaN", "705.0", " 7 ", "inf", "-", "1,2 kg", None], parse_number)
    assert got == [12.5, None, None, 705.0, 7.0, None, None, None, None]


def test_prices(spark):
    values = ["129.90", "39,74", "R$ 1.234,56", "R$ -5,20", "1,234.56", "R$ 1.234", "1,234,567", "abc", "inf", " 30.07 ", "R$129.90", "12.345", None]
    got = one_column(spark, values, parse_price)
    want = ["129.90", "39.74", "1234.56", "-5.20", "1.23", "1.23", None, None, None, "30.07", "129.90", "12.35", None]
    assert got == [Decimal(w) if w is not None else None for w in want]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2023-03-04 05:06:07", dt.datetime(2023, 3, 4, 5, 6, 7)),
        ("04/03/2023 05:06", dt.datetime(2023, 3, 4, 5, 6)),
        ("4/3/2023 5:06", dt.datetime(2023, 3, 4, 5, 6)),
        ("04/03/2023", dt.datetime(2023, 4, 3)),
        ("28/11/2024", dt.datetime(2024, 11, 28)),
        ("2022-10-01T07:59:02", dt.datetime(2022, 10, 1, 7, 59, 2)),
        ("2022-10-01", dt.datetime(2022, 10, 1)),
        (" 2023-08-27 14:50:54 ", dt.datetime(2023, 8, 27, 14, 50, 54)),
        ("31/02/2023 10:00", None),
        ("13/13/2023", None),
        ("0000-00-00 00:00:00", None),
        ("junk", None),
        ("not available", None),
        ("", None),
        (None, None),
    ],
)
def test_mixed_timestamps(spark, text, want):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(parse_mixed_timestamp("x")).first()[0] == want
    assert df.select(parse_mixed_timestamp("x")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_parsers_stay_in_codegen(spark):
    df = spark.createDataFrame([("1",)], "x string").select(parse_price("x"), parse_mixed_timestamp("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

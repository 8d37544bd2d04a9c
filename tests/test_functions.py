"""Scalar normalization functions on hand-made values."""

import datetime

import pytest
from pyspark.sql import functions as F

from demandlens.functions import (
    normalize_channel,
    normalize_country,
    normalize_gender,
    normalize_label,
    parse_currency,
    parse_sale_date,
    title_case,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_title_case_splits_on_every_non_letter(spark):
    assert apply(spark, title_case, ["3d printing", "men's wear", "in-store", "ÉLECTROMÉNAGER"]) \
        == ["3D Printing", "Men'S Wear", "In-Store", "Électroménager"]


def test_label_strips_unicode_space_and_nulls_leftover_spellings(spark):
    assert apply(spark, normalize_label, [" men's wear ", "none", " Household\t", "nan", ""]) \
        == ["Men'S Wear", None, "Household", None, None]


def test_gender_vocabulary(spark):
    assert apply(spark, normalize_gender, ["F", "Boys/Girls", "non-binary", "MEN", "***", None]) \
        == ["Female", "Kids", "Non-Binary", "Male", "***", None]


def test_country_codes_and_names(spark):
    assert apply(spark, normalize_country, ["usa", "united states", "", "U.S.A.", " in "]) \
        == ["USA", "United States", None, "U.S.A.", "IN"]


def test_channel_separators(spark):
    assert apply(spark, normalize_channel, ["in--store", "***", "Click & Collect", "mobile-app"]) \
        == ["In Store", None, "Click Collect", "Mobile App"]


def test_currency(spark):
    assert apply(spark, parse_currency, ["$1,234.50", "-5", "-$5", "free", "USD 12.5", ".5", "₹12.5"]) \
        == [1234.5, -5.0, 5.0, None, 12.5, 0.5, 12.5]


@pytest.mark.parametrize("text,expected", [
    ("2024/03/04", datetime.datetime(2024, 3, 4)),
    ("03/04/2024", datetime.datetime(2024, 4, 3)),
    ("01/13/2024", datetime.datetime(2024, 1, 13)),
    ("31/02/2024", None),
    ("20240304", datetime.datetime(2024, 3, 4)),
    ("Jan 5, 2024", datetime.datetime(2024, 1, 5)),
    (" 2024-03-04 10:11:12 ", datetime.datetime(2024, 3, 4, 10, 11, 12)),
    ("31-12-2024", datetime.datetime(2024, 12, 31)),
    ("unknown", None),
])
def test_sale_dates(spark, text, expected):
    assert apply(spark, parse_sale_date, [text]) == [expected]

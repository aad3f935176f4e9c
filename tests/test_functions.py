"""Tests for column expressions on boundary values."""

import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.functions.dates import time_bucket
from forecourt.functions.numbers import array_median, exact_difference, exact_product
from forecourt.functions.parsing import parse_date, parse_decimal_comma, split_fields
from forecourt.functions.text import strip_accents
from tests.plain_files import split
from tests.support import collect_rows

INVALID_DATES = [
    *("29/02/2021", "31/04/2021", "00/01/2021", "01/13/2021", "01/01/0000", "1/2/2021"),
    *(
        "01/02/21",
        "2021-01-03",
        "03/01/2021 00:00",
        " 03/01/2021",
        "03/01/2021\n",
        "1 /01/2021",
    ),
    *("", None),
]
INVALID_PRICES = [
    *(
        "4.199,00",
        "R$ 4,59",
        "n/d",
        "NaN",
        "Infinity",
        "1e3",
        "5d",
        "0x10",
        "4, 5",
        "\t4",
        "4\n",
    ),
    *(",", "-", "9" * 400, "", None),
]


def apply(spark, column_func, values) -> list:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in collect_rows(df.select(column_func(F.col("value"))))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_are_strict_and_never_raise(spark, settings, ansi):
    dates = {
        "29/02/2020": date(2020, 2, 29),
        "31/12/9999": date.max,
        **dict.fromkeys(INVALID_DATES),
    }
    prices = {
        "4,599": 4.599,
        "4.5": 4.5,
        " 5 ": 5.0,
        ",5": 0.5,
        "5,": 5.0,
        "-1,2": -1.2,
        "+3": 3.0,
    }
    prices |= dict.fromkeys(INVALID_PRICES)
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, parse_date, dates) == list(dates.values())
        assert apply(spark, parse_decimal_comma, prices) == list(prices.values())


def test_parse_date_supports_custom_fixed_width_formats(spark):
    parsed = apply(
        spark, lambda text: parse_date(text, "yyyy.MM.dd"), ["2021.01.03", "2021x01x03"]
    )
    assert parsed == [date(2021, 1, 3), None]
    with pytest.raises(ValueError, match="dd, MM and yyyy"):
        parse_date("value", "d/M/yy")


def test_weeks_start_on_monday_across_year_boundary(spark):
    weeks = apply(
        spark,
        lambda day: time_bucket(day, "week"),
        [date(2021, 1, 3), date(2021, 1, 4)],
    )
    assert weeks == [date(2020, 12, 28), date(2021, 1, 4)]
    with pytest.raises(ValueError, match="grain"):
        time_bucket("value", "fortnight")


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"";;a \\\r', k=rng.randrange(12))) for _ in range(3000)
    ]
    lines.append('"' + 'long; ""text"" ' * 5000 + '";x')
    assert apply(spark, split_fields, lines) == [split(line) for line in lines]


def test_thresholds_match_exact_decimal_arithmetic(spark):
    prices = [Decimal(thousandths) / 1000 for thousandths in range(1, 9000, 7)]
    doubles = [float(price) for price in prices]
    scaled = apply(spark, lambda price: exact_product(price, Decimal("1.1")), doubles)
    assert scaled == [float(price * Decimal("1.1")) for price in prices]
    differences = apply(
        spark, lambda price: exact_difference(price, F.lit(4.1)), doubles
    )
    assert differences == [float(price - Decimal("4.1")) for price in prices]
    assert apply(spark, lambda price: exact_product(price, Decimal(2)), [1e40]) == [
        2e40
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_arithmetic_is_exact_across_magnitudes(spark, settings, ansi):
    rng = random.Random(2)
    pairs = [
        [
            Decimal(rng.randrange(-(10**precision), 10**precision)).scaleb(exponent)
            for precision in (13, digits)
        ]
        for exponent in (-200, -30, -16, -13, -9, -6, 0, 12, 200)
        for digits in (0, 1, 5, 12, 13) * 10
    ] + [[Decimal("4.0000000004"), Decimal("4.0000000003")], [Decimal(0), Decimal(0)]]
    df = spark.createDataFrame(
        [tuple(map(float, pair)) for pair in pairs], "a double, b double"
    )
    a, b = F.col("a"), F.col("b")
    with settings({"spark.sql.ansi.enabled": ansi}):
        actual = df.select(
            exact_product(a, Decimal("1.01")), exact_difference(a, b)
        ).collect()
    assert actual == [(float(x * Decimal("1.01")), float(x - y)) for x, y in pairs]


def test_array_median(spark):
    assert apply(spark, array_median, [[3.0, 1.0, 9.0], [4.0, 1.0], []]) == [
        3.0,
        2.5,
        None,
    ]


def test_strip_accents_handles_composed_and_decomposed_unicode(spark):
    texts = ["S\u00c3O", "SA\u0303O", "m³", None]
    assert apply(spark, strip_accents, texts) == ["SAO", "SAO", "m³", None]

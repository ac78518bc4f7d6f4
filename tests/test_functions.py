"""Tests for exact arithmetic, SQL literals, text and CSV expressions, and settings validation."""

from __future__ import annotations

import math
import random
import sys
import unicodedata
from fractions import Fraction
from itertools import product

import pytest

from pricewright import Settings
from pricewright.functions import exact
from pricewright.functions.csv_fields import split_fields
from pricewright.functions.numeric import quantile_rank
from pricewright.functions.sql import literal, literal_double
from pricewright.functions.text import SPACES, tags
from tests import by_hand
from tests.support import frame, collect_rows


def round_to_cents(value: Fraction) -> float:
    return math.floor(value * 100 + Fraction(1, 2)) / 100


def test_line_amount_uses_decimal_price_and_rounds_half_up(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(1, 5_000_000) / 1000, rng.randint(1, 99)) for _ in range(3000)
    ]
    rows += [
        (1.005, 1),
        (1.0049999999999997, 1),
        (0.1 + 0.2, 5),
        (4999.99, 9_000_000_000),
        (0.004, 1),
    ]
    amounts = frame(spark, "price double, quantity bigint", rows).selectExpr(
        exact.line_amount("price", "quantity")
    )
    assert collect_rows(amounts) == [
        (round_to_cents(Fraction(repr(price)) * quantity),) for price, quantity in rows
    ]


def test_line_amount_handles_max_bigint_quantity(spark):
    amount = spark.sql(f"SELECT {exact.line_amount('2.5D', str(2**63 - 1))}").first()[0]
    assert amount == pytest.approx(2.5 * 2**63)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(10.00, 1), (10.01, 1)], 10.01),
        ([(0.1, 3), (0.2, 3), (0.135, 3)], 0.15),
        ([(1.0049999999999997, 7)], 1.0),
        ([(19.99, 10**11), (20.0, 10**11 - 1)], 19.99),
    ],
)
def test_mean_price_is_exact_at_half_cents(spark, rows, expected):
    prices = frame(spark, "price double, weight bigint", rows)
    assert (
        prices.selectExpr(exact.mean_price("price", "weight", places=2)).first()[0]
        == expected
    )


def test_mean_handles_decimal_overflow(spark):
    df = frame(spark, "value double", [(1e300,), (3e300,), (None,)])
    assert df.selectExpr(exact.mean("value")).first()[0] == pytest.approx(2e300)


@pytest.mark.parametrize("error", [1e13 + 0.125, 1e15, 1e22, 1e300])
def test_weighted_sum_preserves_precision_when_large_terms_cancel(spark, error):
    df = frame(
        spark,
        "price double, units bigint",
        [(10.01, 1), (error, 1), (20.015, 1), (error, -1)],
    )
    assert (
        df.selectExpr(exact.weighted_sum("price", "units", places=2)).first()[0]
        == 30.03
    )


def test_round_quotient_avoids_double_rounding(spark):
    just_under_half = exact.round_quotient(
        "CAST(4999999999 AS DECIMAL(38, 6))", "10000000000"
    )
    assert spark.sql(
        f"SELECT {just_under_half}, {exact.round_quotient('5', '2')}"
    ).first() == (0, 3)


@pytest.mark.parametrize("percent", [5, 7, 25, 50, 55, 95])
def test_quantile_ranks_are_exact(spark, percent):
    ranks = spark.range(1, 501).selectExpr(quantile_rank("id", percent / 100))
    assert collect_rows(ranks) == [
        (-(-size * percent // 100),) for size in range(1, 501)
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${env:HOME}", "100%_", "a\nb", "—"]
)
def test_string_literals_round_trip(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_double_literals_round_trip_exactly(spark):
    values = (1 / 3, 1e-300, math.inf, None)
    assert spark.range(1).selectExpr(*map(literal_double, values)).first() == values


def test_spaces_match_unicode_space_separators():
    assert set(SPACES) == {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for size in range(8)
        for characters in product('",é\n', repeat=size)
    ]
    fields = frame(spark, "line string", [(line,) for line in lines]).selectExpr(
        split_fields("line")
    )
    assert collect_rows(fields) == [(by_hand.parse_csv_fields(line),) for line in lines]


def test_tags_are_trimmed_lowercased_and_deduplicated(spark):
    df = frame(spark, "text string", [("Oat, oat ,,\u00a0Sea Salt",), (None,), (" ",)])
    assert collect_rows(df.selectExpr(tags("text"))) == [
        (["oat", "sea salt"],),
        ([],),
        ([],),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"trim_low": 0.99},
        {"bands": 1},
        {"base_pp": (1, 2)},
        {"action_cuts": (-8, -2, 2, 8)},
        {"max_price": 0},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)

"""Tests for outlier trimming, price banding, elasticity estimation and demand cliffs."""

from __future__ import annotations

import math
import random
from operator import itemgetter

import pytest

from pricewright import Settings
from pricewright.operators.bands import summarize_bands, assign_equal_count_bands
from pricewright.operators.cliffs import demand_cliffs, build_fixed_width_bands
from pricewright.operators.elasticity import (
    compute_elasticity_steps,
    estimate_elasticity,
    most_price_sensitive,
    product_elasticity,
)
from pricewright.operators.price_levels import trim_price_outliers
from tests import by_hand
from tests.support import frame, collect_as_dict, collect_rows, make_sales_df


def repeat_five_times(*pairs: tuple[float, int]) -> list[tuple[float, int]]:
    return [pair for pair in pairs for _ in range(5)]


def test_100_prices_are_trimmed_to_91_and_split_into_four_bands(spark, either_plan):
    sales = make_sales_df(spark, p=[(price, 1) for price in range(1, 101)])
    assert collect_rows(trim_price_outliers(sales), "p5", "p95") == [(5, 95)] * 91
    bands = summarize_bands(assign_equal_count_bands(sales)).orderBy("price_band")
    assert collect_rows(bands, "band_orders", "band_price") == [
        (23, 16),
        (23, 39),
        (23, 62),
        (22, 84.5),
    ]


def test_estimates_match_known_values(spark, either_plan):
    sales = make_sales_df(
        spark,
        halving=repeat_five_times((10, 8), (20, 4), (40, 2), (80, 1)),
        steep=repeat_five_times((10.00, 8), (10.01, 4), (10.02, 2), (10.03, 1)),
        zigzag=repeat_five_times((10.00, 2), (10.01, 1), (10.02, 2), (10.03, 1)),
        seventeen=[(price, 1) for price in range(1, 18)],
        eighteen=[(price, 1) for price in range(1, 19)],
        flat=[(19.99, 1)] * 22,
    )
    model = {row[0]: row[2:] for row in collect_rows(product_elasticity(sales))}
    assert model.pop("halving") == (-1, 15, 37.5, 1600, 75)
    expected = {"steep": (-3, 15), "zigzag": (-1.3333, 15), "eighteen": (0, 5)}
    assert {name: row[:2] for name, row in model.items()} == expected


@pytest.mark.parametrize(
    "settings",
    [Settings(), Settings(trim_low=0, trim_high=0.8, bands=7, min_band_orders=2)],
)
def test_estimates_match_reference_implementation(spark, either_plan, settings):
    rng = random.Random(5)
    products = {
        f"p{size}": [
            (rng.choice([8.0, 9.5, 12.0, 12.0, 12.0, 15.0, 40.0]), rng.randint(1, 9))
            for _ in range(size)
        ]
        for size in (1, 19, 20, 21, 57, 300, 3000)
    }
    expected = {
        name: by_hand.elasticity(sorted(rows, key=itemgetter(0)), settings)
        for name, rows in products.items()
    }
    estimates = estimate_elasticity(
        make_sales_df(spark, **products).repartition(5), settings
    )
    assert collect_as_dict(estimates, "product_id", "elasticity") == {
        name: e for name, e in expected.items() if e is not None
    }


def test_step_elasticity_is_defined_for_prices_one_ulp_apart(spark):
    price = 1.005
    next_price = math.nextafter(1.005, 2)
    sales = make_sales_df(
        spark, p=[(price, 1)] * 14 + [(next_price, 1)] + [(next_price, 2)] * 5
    )
    assert collect_as_dict(
        compute_elasticity_steps(sales), "lower_band", "step_elasticity"
    ) == {1: None, 2: 0, 3: 4}


def test_most_price_sensitive_ranks_by_absolute_elasticity(spark):
    rows = [
        ("d", "", 0.4999),
        ("c", "", -0.5),
        ("b", "", -2.0),
        ("a", "", 2.0),
        ("e", "", 1.0),
    ]
    top_df = most_price_sensitive(
        frame(spark, "product_id string, category string, elasticity double", rows),
        top=4,
    )
    expected = [
        ("a", "HIGHLY ELASTIC"),
        ("b", "HIGHLY ELASTIC"),
        ("e", "ELASTIC"),
        ("c", "MODERATELY ELASTIC"),
    ]
    assert collect_rows(top_df, "product_id", "elasticity_class") == expected


def test_demand_cliffs_match_known_values(spark):
    baseline_sales = [(15, 98), (15, 1), (19.99, 1)]
    sales = make_sales_df(
        spark,
        a_quarter=[*baseline_sales, (20, 73), (20, 1), (20, 1)],
        over_a_quarter=[*baseline_sales, (20, 72), (20, 1), (20, 1), *[(30, 1)] * 3],
        sparse_between=[(15, 10)] * 3 + [(25, 1)] * 2 + [(95, 1)] * 3,
    )
    assert sorted(collect_rows(demand_cliffs(sales))) == [
        ("over_a_quarter", 20, 100, 74),
        ("sparse_between", 90, 30, 3),
    ]


def test_fractional_band_lower_bound_is_inclusive(spark):
    bands = build_fixed_width_bands(
        make_sales_df(spark, p=[(0.3, 1)] * 3), Settings(cliff_band_width=0.1)
    )
    assert bands.first().price_band == 0.3

"""Tests for reports, audits and analyses on datasets small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from pricewright import recommend_prices
from pricewright.functions.sql import with_columns
from pricewright.operators import (
    data_quality,
    market,
    price_structure,
    reports,
    review,
    rollout,
    scenarios,
    trends,
)
from pricewright.operators.cleaning import clean_products, clean_tables
from pricewright.operators.lookalikes import find_lookalike_price_conflicts
from pricewright.operators.profiling import profile_recommendations
from pricewright.operators.repurchase import estimate_repurchase_curves
from pricewright.operators.rules import apply_price_rule
from pricewright.operators.sales import weighted_sales
from pricewright.operators.signals import BONUS_COLUMNS
from pricewright.sources.schemas import (
    RECEIVED_TRANSACTIONS_SCHEMA,
    RECOMMENDATIONS_SCHEMA,
    to_ddl,
)
from tests.support import (
    SALES_SCHEMA,
    assert_same_rows,
    feed,
    frame,
    collect_as_dict,
    make_raw_tables,
    collect_rows,
)

MONDAY = date(2025, 1, 6)
WEEKLY_SCHEMA = "product_id string, week_start date, median_price double, units bigint"
SIGNALS_SCHEMA = (
    "product_id string, current_price double, current_units bigint, current_revenue double, elasticity double, "
    "cliff_price double"
)


def make_sale(
    product_id: str, price: float, quantity: int = 1, day: int = 1, **overrides
) -> dict:
    values = {
        "price": price,
        "quantity": quantity,
        "revenue": price * quantity,
        "order_ts": datetime(2025, 1, day),
    }
    return {"product_id": product_id, "category": "Bars", **values, **overrides}


def weeks(spark, **weekly_sales: list[tuple[float, int]]):
    rows = [
        (name, MONDAY + timedelta(weeks=n), *week)
        for name, history in weekly_sales.items()
        for n, week in enumerate(history)
    ]
    return frame(spark, WEEKLY_SCHEMA, rows)


def priced(spark, *signals: tuple):
    return apply_price_rule(
        with_columns(
            frame(spark, SIGNALS_SCHEMA, signals),
            category="'Bars'",
            **dict.fromkeys(BONUS_COLUMNS, "0"),
        )
    )


@pytest.fixture(scope="module")
def shop(spark):
    """Build raw tables for a small shop.

    Order 1 joins to two locations, so it is counted twice. Order 4 is a refund and order 5 has an unknown product.
    """
    sales = [
        ("1", "ann", "bar", 10.0, 2),
        ("2", "ann", "bar", 10.015, 1),
        ("3", "bob", "gel", 4.0, 5),
    ]
    sales += [
        ("1", "ann", "bar", 11.0, 2),
        ("4", "bob", "gel", -4.0, 1),
        ("5", "bob", "lost", 7.0, 1),
    ]
    locations = [
        ("1", "North", "Tier 1", "gym"),
        ("1", "North", "Tier 1", "lunch"),
        ("3", "South", None, "gym"),
    ]
    return make_raw_tables(
        spark,
        raw_transactions=[(*row, None, None) for row in sales],
        product_metadata=[
            ("bar", "Bars", None, None, None),
            ("gel", "Gels", None, None, None),
        ],
        consumer_insights=[("ann", None, "low"), ("absent", "saver", "low")],
        geography_occasion=locations,
        competitor_pricing=[
            ("a", 10.0, None),
            ("a", 20.0, None),
            ("b", 5.01, None),
            ("b", 0.0, None),
        ],
    )


def test_builds_all_insight_reports(shop):
    tables = clean_tables(shop)
    results = reports.build_insight_reports(
        weighted_sales(tables, reports.REPORT_LABELS), tables.competitors
    )
    assert {name: collect_rows(report_df) for name, report_df in results.items()} == {
        "category_performance": [("Bars", 2, 50.02, 10.01), ("Gels", 1, 20, 4)],
        "persona_spend": [("unclassified", 1, 50.02, 10.01)],
        "top_geographies": [("North", 1, 1, 40), ("South", 99, 1, 20)],
        "occasion_volume": [("gym", 7, 40), ("lunch", 2, 20)],
        "category_vs_market": [("Bars", 10.01, 10.01), ("Gels", 4, 10.01)],
    }


def test_audits_account_for_every_row(shop):
    assert collect_rows(data_quality.reconcile_cleaning_stages(shop)) == [
        ("raw", 1, 6, 5, 12, 75.02),
        ("deduplicated", 2, 5, 5, 10, 53.02),
        ("valid", 3, 4, 4, 9, 57.02),
        ("catalogued", 4, 3, 3, 8, 50.02),
        ("with_consumers", 5, 3, 3, 8, 50.02),
        ("master", 6, 4, 3, 10, 70.02),
    ]
    rejected_df = data_quality.find_rejected_transactions(shop.raw_transactions)
    assert collect_as_dict(rejected_df, "price", "reason") == {
        11: "duplicate",
        -4: "not_positive",
    }
    problems = collect_as_dict(
        data_quality.audit_join_keys(clean_tables(shop)), "key_value", "problem"
    )
    assert problems == {
        **dict.fromkeys(["lost", "bob", "2", "5"], "missing"),
        "absent": "unused",
        "1": "repeated",
    }


def test_reconciliation_preserves_precision_with_offsetting_outliers(spark):
    sales = [
        (str(n), "u", "p", price, 1, None, None)
        for n, price in enumerate([10.01, 1e15, 20.02, -1e15])
    ]
    tables = make_raw_tables(
        spark, raw_transactions=sales, product_metadata=[{"product_id": "p"}]
    )
    assert (
        collect_rows(data_quality.reconcile_cleaning_stages(tables), "amount")
        == [(30.03,)] * 6
    )


def test_extreme_quantity_does_not_overflow(spark):
    sales = [("o", "u", "p", 100.0, 10**15, datetime(2025, 1, 1), None)]
    tables = make_raw_tables(
        spark, raw_transactions=sales, product_metadata=[{"product_id": "p"}]
    )
    weighted_df = weighted_sales(clean_tables(tables))
    recommendations_df = recommend_prices(tables)
    assert collect_rows(reports.category_performance(weighted_df)) == [
        ("Unknown", 1, 1e17, 100)
    ]
    assert collect_rows(
        trends.build_price_volume_bridge(weighted_df), "new_revenue"
    ) == [(1e17,)]
    assert collect_rows(
        recommendations_df, "recommended_price", "expected_revenue", "revenue_impact"
    ) == [(110, 1.1e17, 1e16)]
    assert set(
        collect_rows(review.roll_up_portfolio(recommendations_df), "revenue_impact")
    ) == {(1e16,)}


def test_profile_counts_labels_and_interpolates_quartiles(spark):
    rows = [
        {"elasticity": value, "action": action}
        for value, action in [(-2, "B"), (-1, "B"), (0, "A"), (1, None)]
    ]
    expected_stats = {
        "count": 4,
        "mean": -0.5,
        "std": math.sqrt(5 / 3),
        "min": -2,
        "25%": -1.25,
        "50%": -0.5,
        "75%": 0.25,
    }
    profile = collect_as_dict(
        profile_recommendations(frame(spark, to_ddl(RECOMMENDATIONS_SCHEMA), rows)),
        "item",
        "figure",
    )
    assert list(profile)[:3] == ["B", "A", "count"]
    assert profile == pytest.approx({"B": 2, "A": 1, **expected_stats, "max": 1})


def test_shelf_prices_guardrails_and_revenue_decomposition(spark):
    recommendations_df = priced(
        spark,
        ("raised", 20.0, 100, 1900.0, -0.4, 99.0),
        ("cut", 20.0, 100, 2000.0, -2.0, 99.0),
        ("kept", 20.0, 100, 2000.0, -1.0, 99.0),
        ("blocked", 20.0, 100, 2000.0, 0.0, 10.0),
        ("perverse", 20.0, 100, 2000.0, 2.0, 99.0),
        ("cheap", 2.0, 100, 200.0, 0.0, 99.0),
    )
    assert sorted(
        collect_rows(
            rollout.compute_shelf_prices(recommendations_df),
            "product_id",
            "shelf_price",
            "decision",
            "net_impact",
        )
    ) == [
        ("blocked", 20, "raise_blocked_by_cliff", 0),
        ("cheap", 2, "move_too_small", 0),
        ("cut", 18.99, "repriced", 88.9),
        ("kept", 20, "no_change_advised", 0),
        ("perverse", 20, "cut_would_lose_volume", 0),
        ("raised", 21.99, "repriced", 111.04),
    ]
    assert collect_rows(
        review.audit_guardrails(recommendations_df), "recommended_price", "outcome"
    ) == [(8.8, "deep_cut")]
    decomposition_df = review.decompose_revenue_impact(recommendations_df).where(
        "product_id = 'raised'"
    )
    assert collect_rows(decomposition_df) == [
        ("raised", "RAISE PRICE", 212, 100, 200, -88, 112)
    ]


def test_best_what_if_price_stays_below_demand_cliff(spark):
    grid_df = scenarios.build_what_if_grid(
        frame(spark, SIGNALS_SCHEMA, [("p", 20.0, 100, 2000.0, -0.5, 25.0)]),
        [-10, 10, 12],
    )
    assert sorted(collect_rows(grid_df.drop("product_id"))) == [
        (-10, 18, 105, 1890, True, False),
        (10, 22, 95, 2090, True, True),
        (12, 22.4, 94, 2105.6, False, False),
    ]


def test_elasticity_requires_sustained_price_change_meeting_threshold(spark):
    weekly_df = weeks(
        spark,
        halved=[(10, 10)] * 4 + [(5, 40)] * 4,
        just_enough=[(10, 40)] * 4 + [(10.3, 40)] * 4,
        too_slight=[(10, 20)] * 4 + [(10.29, 20)] * 4,
        reversed=[(10, 20)] * 4 + [(12, 20)] * 3 + [(10, 20)],
        too_recent=[(10, 30)] * 4 + [(12, 40)] * 3,
    )
    effects_df = rollout.estimate_price_change_effects(
        weekly_df, weekly_df.selectExpr("product_id", "'Bars' AS category").distinct()
    )
    change_week = MONDAY + timedelta(weeks=4)
    expected = [
        ("halved", change_week, 10, 5, 40, 160, 1, -2),
        (
            "just_enough",
            change_week,
            10,
            10.3,
            160,
            160,
            1.375,
            -math.log(1.375) / math.log(1.03),
        ),
    ]
    assert_same_rows(collect_rows(effects_df), expected)


def test_promotion_spans_consecutive_weeks_discounted_at_least_10_percent(spark):
    weekly_df = weeks(
        spark, p=[(10, 10), (9, 30), (8, 50), (10, 10), (9.01, 10), (10, 10), (10, 10)]
    )
    assert collect_rows(trends.compute_promotion_uplift(weekly_df)) == [
        ("p", MONDAY + timedelta(weeks=1), 2, 10, 8, 80, 10, 4)
    ]


def test_discount_leakage_counts_entry_errors_separately(spark):
    prices = [2.49, 2.5, 8, 10, 10, 10, 10, 12]
    sales_df = frame(
        spark,
        SALES_SCHEMA,
        [make_sale("p", price, quantity=2, channel="web") for price in prices],
    )
    assert collect_rows(price_structure.compute_discount_leakage(sales_df)) == [
        ("Bars", "web", 8, 1, 140, 19, 4, 125, 125 / 140)
    ]


def test_price_ladder_flags_only_larger_packs_with_higher_unit_price(spark):
    pack_prices = {"Single": 2, "6 ct": 12, "12 ct": 25.2, "family": 9}
    sales_df = frame(
        spark,
        SALES_SCHEMA,
        [make_sale(size, price, pack_size=size) for size, price in pack_prices.items()],
    )
    ladder_df = price_structure.build_pack_price_ladder(sales_df)
    expected = [
        ("Bars", 1, 1, 2, None, False),
        ("Bars", 6, 1, 2, 2, False),
        ("Bars", 12, 1, 2.1, 2, True),
    ]
    assert sorted(collect_rows(ladder_df)) == expected


def test_competitor_price_changes_beyond_4x_are_flagged_as_suspect(spark):
    observations = [
        ("sku", price, datetime(2025, 1, day))
        for day, price in enumerate([10, 10, 40, 20, 81, 20], start=1)
    ]
    changes_df = market.summarise_price_changes(
        market.price_history(feed(spark, "competitor_pricing", observations))
    )
    assert_same_rows(
        collect_rows(changes_df),
        [(date(2025, 1, 1), 1, 1, 2, 300, -50, 100 * (math.sqrt(2) - 1))],
    )


def test_arrival_delays_count_calendar_days(spark):
    sale_ts = datetime(2025, 1, 31, 23, 59)
    rows = [
        {"ts": sale_ts, "received_on": sale_ts.date() + timedelta(days)}
        for days in [0] * 96 + [7, 8, 30, 31]
    ]
    delays_df = data_quality.compute_arrival_delays(
        frame(
            spark,
            to_ddl(RECEIVED_TRANSACTIONS_SCHEMA),
            [*rows, {"received_on": MONDAY}],
        )
    )
    assert collect_rows(delays_df) == [(date(2025, 1, 1), 100, 3, 1, 30, 31)]


def test_open_repurchase_intervals_stay_at_risk_until_censored(spark):
    purchases = [
        ("a", 1, 9),
        ("a", 1, 10),
        ("a", 8, 10),
        ("b", 1, 10),
        ("b", 9, 10),
        ("c", 16, 9.01),
        (None, 30, 10),
    ]
    purchases_df = frame(
        spark,
        SALES_SCHEMA,
        [
            make_sale("p", price, day=day, user_id=user)
            for user, day, price in purchases
        ],
    )
    products_df = clean_products(
        feed(spark, "product_metadata", [{"product_id": "p", "category": "Bars"}])
    )
    curves_df = estimate_repurchase_curves(
        purchases_df.drop("category", "pack_size"), products_df
    ).drop("category")
    expected = [
        ("discounted", 1, 1, 1, 1),
        ("regular", 1, 4, 1, 0.25),
        ("regular", 2, 2, 1, 0.625),
    ]
    assert sorted(collect_rows(curves_df)) == expected


def test_lookalikes_require_60_percent_tag_similarity_and_are_not_transitive(spark):
    products = {
        "a": ("w,x,y", 10, 1),
        "b": ("Y, x,w,w", 11, -1),
        "c": ("w,x,y,z,v", 12, 1),
        "d": ("x,y,z,v", 13, 0),
    }
    products["bare"] = (None, 14, -1)
    recommendations = [
        {"product_id": n, "recommended_price": p, "price_change_abs": c}
        for n, (_, p, c) in products.items()
    ]
    products_df = feed(
        spark,
        "product_metadata",
        [(name, None, row[0], None, None) for name, row in products.items()],
    )
    assert sorted(
        collect_rows(
            find_lookalike_price_conflicts(
                frame(spark, to_ddl(RECOMMENDATIONS_SCHEMA), recommendations),
                products_df,
            )
        )
    ) == [
        ("a", 10, 2, 1, 11, 12, "b", 1),
        ("b", 11, 2, 2, 10, 12, "a", 1),
        ("bare", 14, 0, 0, None, None, None, None),
        ("c", 12, 3, 1, 10, 13, "d", 0.8),
        ("d", 13, 1, 0, 12, 12, "c", 0.8),
    ]

"""Test pricing signals and the price rule against hand-calculated cases, and check the order of ranked results."""

from __future__ import annotations

from datetime import datetime

import pytest

from pricewright import RawTables, Settings, read_tables, recommend_prices
from pricewright.operators import reports, rules, signals
from pricewright.operators.cleaning import clean_tables
from pricewright.operators.market import (
    MarketRange,
    compute_daily_market_position,
    market_benchmarks,
    market_range,
)
from pricewright.operators.sales import weighted_sales
from pricewright.plans.pricing import deliver_reports, read_report, staged_sales
from tests.awkward_tables import awkward_tables, write_tables
from tests.support import frame, collect_as_dict, make_raw_tables, collect_rows

SIGNALS_SCHEMA = (
    "product_id string, current_price double, current_units bigint, current_revenue double, elasticity double, "
    "cliff_price double, trend_bonus_pp int, geo_bonus_pp int, comp_bonus_pp int"
)
HIGH = rules.HIGH_RISK
REVIEW = rules.REVIEW_RISK
CLIFF = rules.CLIFF_RISK
LOW = rules.LOW_RISK

# Maps input signals to the expected price, units, revenue impact, action and risk level.
WORKED_CASES = {
    ("largest raise", 20.78, 1067, 17440.21, 0.3743, 41.56, 3, 2, 3): (
        24.52,
        1139,
        10488.07,
        "RAISE PRICE",
        LOW,
    ),
    ("moderate base", 33.51, 1470, 28785.66, -0.8412, 67.02, 3, 2, 0): (
        37.20,
        1334,
        20839.14,
        "RAISE PRICE",
        LOW,
    ),
    ("rounds to +2%", 29.54, 1990, 30137.25, -1.3333, 59.08, 0, 2, 0): (
        30.13,
        1937,
        28224.56,
        "MAINTAIN",
        LOW,
    ),
    ("no change", 74.08, 2339, 117508.98, -1.1927, 40, 0, 2, -2): (
        74.08,
        2339,
        55764.14,
        "MAINTAIN",
        CLIFF,
    ),
    ("elasticity of 2", 10.45, 666, 6854.70, -2.0, 20.9, 0, 2, 3): (
        10.35,
        679,
        172.95,
        "MAINTAIN",
        LOW,
    ),
    ("rounds to -2%", 79.89, 1221, 76326.60, 1.3213, 50, 0, 0, -2): (
        78.29,
        1189,
        16760.21,
        "SLIGHT REDUCE",
        CLIFF,
    ),
    ("just over 5%", 105.54, 2015, 152557.02, -3.0, 50, 3, 0, -2): (
        100.26,
        2317,
        79745.40,
        "SLIGHT REDUCE",
        HIGH,
    ),
    ("exactly 5%", 52.00, 1495, 63217.18, -3.0, 30, 3, 0, -2): (
        49.40,
        1719,
        21701.42,
        "SLIGHT REDUCE",
        CLIFF,
    ),
    ("rounds to -8%", 83.91, 1506, 107981.59, -2.2391, 70, 0, 0, -2): (
        77.20,
        1776,
        29125.61,
        "REDUCE PRICE",
        HIGH,
    ),
    ("raise turned cut", 71.65, 1992, 73998.16, -1.6278, 30, 3, 0, -2): (
        26.40,
        4040,
        32657.84,
        "REDUCE PRICE",
        REVIEW,
    ),
    ("no units left", 100.0, 10, 1000.0, 3.0, 50, 3, 2, 3): (
        44.0,
        0,
        -1000.0,
        "REDUCE PRICE",
        HIGH,
    ),
    ("price of zero", 0.0, 10, 0.0, 0.0, 0.0, None, None, None): (
        0.0,
        0,
        0.0,
        "REDUCE PRICE",
        LOW,
    ),
}


def test_recommendations_match_hand_calculated_cases(spark):
    result = rules.apply_price_rule(frame(spark, SIGNALS_SCHEMA, WORKED_CASES))
    actual = collect_rows(
        result,
        "recommended_price",
        "expected_units",
        "revenue_impact",
        "action",
        "risk_level",
    )
    assert dict(zip(WORKED_CASES, actual, strict=True)) == WORKED_CASES


def test_cap_and_floor_limit_large_adjustments(spark):
    df = frame(
        spark,
        SIGNALS_SCHEMA,
        [("up", 100, 1, 100, 0, 900, 0, 0, 0), ("down", 100, 1, 100, -3, 9, 0, 0, 0)],
    )
    capped = rules.guarded_prices(df, Settings(base_pp=(25, 0, 0, -25)))
    floored = rules.guarded_prices(
        df, Settings(base_pp=(25, 0, 0, -25), cap_pp=30, floor_factor=0.9)
    )
    assert collect_rows(capped, "total_adj_pp", "recommended_price") == [
        (20, 120),
        (-20, 80),
    ]
    assert collect_rows(floored, "total_adj_pp", "recommended_price") == [
        (25, 125),
        (-25, 90),
    ]


def test_geo_bonus_requires_tier1_share_above_threshold(spark):
    revenues = frame(
        spark,
        "tier1_revenue double, located_revenue double",
        [(0.28, 0.7), (41.0, 100.0), (0.0, 0.0)],
    )
    assert collect_rows(signals.add_geo_bonus(revenues), "geo_bonus_pp") == [
        (0,),
        (2,),
        (0,),
    ]


def test_competitor_bonus_applies_strictly_outside_quartiles(spark):
    market = market_range(
        frame(spark, "avg_comp_price double", [(10,), (20,), (30,), (40,)])
    )
    prices = frame(spark, "current_price double", [(9,), (10,), (30,), (31,)])
    assert market == (10, 30)
    assert collect_rows(
        signals.add_competitor_bonus(prices, market), "comp_bonus_pp"
    ) == [(3,), (0,), (0,), (-2,)]
    assert (
        collect_rows(
            signals.add_competitor_bonus(prices, MarketRange(None, None)),
            "comp_bonus_pp",
        )
        == [(0,)] * 4
    )


def test_market_mean_rounds_half_cent_up(spark):
    prices = {
        "a": (10.0, 10.0, 10.01),
        "b": (10.0, 10.0, 10.01),
        "c": (10.0, 10.0, 10.01),
        "d": (10.01,),
    }
    observations = [
        (sku, price, None) for sku, sku_prices in prices.items() for price in sku_prices
    ]
    competitors = clean_tables(
        make_raw_tables(spark, competitor_pricing=observations)
    ).competitors
    assert market_benchmarks(competitors).first().market_avg_price == 10.01


def make_single_sale_tables(spark, catalogue: list[str]):
    sale = {"order_id": "o", "product_id": "sold", "price": 50.0, "quantity": 2}
    return make_raw_tables(
        spark,
        raw_transactions=[sale],
        product_metadata=[{"product_id": name} for name in catalogue],
    )


def test_stored_model_overrides_estimated_elasticity(spark):
    raw = make_single_sale_tables(spark, ["sold", "unsold", "unsold"])
    model = frame(spark, "product_id string, elasticity double", [("sold", -2.5)])
    assert collect_as_dict(
        recommend_prices(raw), "elasticity", "recommended_price"
    ) == {0: 55}
    assert collect_as_dict(
        recommend_prices(raw, model), "elasticity", "recommended_price"
    ) == {-2.5: 47}


def test_duplicate_catalogue_entry_for_sold_product_raises(spark):
    with pytest.raises(Exception, match="Product sold is sold but repeats"):
        recommend_prices(make_single_sale_tables(spark, ["sold", "sold"])).count()


def test_supports_numeric_ids(spark):
    raw = make_single_sale_tables(spark, ["sold"])
    numeric_id_tables = {
        name: table.selectExpr(
            *(
                f"xxhash64({c}) AS {c}" if c.endswith("_id") else c
                for c in table.columns
            )
        )
        for name, table in vars(raw).items()
    }
    assert collect_rows(
        recommend_prices(RawTables(**numeric_id_tables)), "recommended_price"
    ) == [(55,)]


def test_recommendations_and_reports_are_sorted_by_rank(spark, data_root, tmp_path):
    raw = read_tables(spark, f"{data_root}/sf0.001")
    tables = clean_tables(raw)
    written_reports = deliver_reports(
        staged_sales(tables, reports.REPORT_INPUTS), tables.competitors, str(tmp_path)
    )
    assert len(written_reports) == 5
    for result in (
        recommend_prices(raw),
        *(read_report(spark, str(tmp_path), name) for name in written_reports),
    ):
        sort_column = next(
            name
            for name in ("revenue_impact", "revenue", "our_avg_price")
            if name in result.columns
        )
        values = collect_rows(result, sort_column)
        assert len(values) > 1 and values == sorted(values, reverse=True)


def test_recommendations_do_not_depend_on_row_order_or_partitioning(spark, tmp_path):
    folder = write_tables(tmp_path, awkward_tables())
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    repartitioned = RawTables(
        **{
            name: df.repartition(7)
            for name, df in vars(read_tables(session, folder)).items()
        }
    )
    assert collect_rows(recommend_prices(repartitioned)) == collect_rows(
        recommend_prices(read_tables(spark, folder))
    )


def test_extreme_competitor_price_has_no_effect_after_correction(spark):
    days = [datetime(2025, 1, day) for day in (1, 2, 3)]
    raw = make_raw_tables(
        spark,
        raw_transactions=[(str(day), None, "p", 12.0, 1, day, None) for day in days],
        product_metadata=[{"product_id": "p"}],
        competitor_pricing=[
            ("a", 10.0, days[1]),
            ("b", 1e300, days[1]),
            ("b", 20.0, days[2]),
        ],
    )
    position = compute_daily_market_position(
        weighted_sales(clean_tables(raw)), raw.competitor_pricing
    ).orderBy("sale_date")
    assert collect_rows(position, "market_skus", "market_price") == [
        (0, None),
        (2, 5e299),
        (2, 15),
    ]
    assert collect_rows(recommend_prices(raw), "recommended_price") == [(13.2,)]

"""Tests for cleaning and joins, using manually computed expected values."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from datetime import datetime

import pytest

from pricewright import Settings
from pricewright.operators import cleaning, sales
from pricewright.operators.signals import current_metrics
from pricewright.plans.publishing import publish_clean_model, sanity_counts
from pricewright.sources.tables import (
    MissingInputError,
    read_checked_tables,
    read_tables,
)
from tests.awkward_tables import awkward_tables, write_tables
from tests.support import (
    assert_same_rows,
    feed,
    collect_as_dict,
    make_raw_tables,
    collect_rows,
)

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


def make_sale(
    order_id: str | None, price: float | None = 10.0, quantity: int = 1, **extra_fields
) -> dict:
    return {"order_id": order_id, "price": price, "quantity": quantity, **extra_fields}


def get_cleaned_prices(spark, rows: list[dict]) -> dict:
    return collect_as_dict(
        cleaning.clean_transactions(feed(spark, "raw_transactions", rows)),
        "order_id",
        "price",
    )


def test_drops_order_whose_earliest_row_is_a_refund(spark):
    assert (
        get_cleaned_prices(
            spark, [make_sale("a", ts=TUESDAY), make_sale("a", quantity=-1, ts=MONDAY)]
        )
        == {}
    )


def test_dedup_prefers_non_null_timestamp(spark):
    assert get_cleaned_prices(
        spark, [make_sale("a", 1.0), make_sale("a", 2.0, ts=TUESDAY)]
    ) == {"a": 2.0}


def test_dedup_groups_null_ids_and_breaks_ties_by_lowest_numeric_price(spark):
    assert get_cleaned_prices(
        spark,
        [make_sale(None, price, ts=MONDAY) for price in (None, math.nan, 7.0, 3.0)],
    ) == {None: 3.0}


def test_only_prices_strictly_between_zero_and_the_maximum_are_valid(spark):
    rows = [
        make_sale(str(price), price)
        for price in (-1.0, 0.0, 4999.99, 5000.0, None, math.nan)
    ]
    assert list(get_cleaned_prices(spark, rows).values()) == [4999.99]


def test_categories_are_trimmed_and_corrected_preserving_case(spark):
    expected = {
        None: "Unknown",
        " Proten Shake\u00a0": "Protein Shake",
        "Protein bar ": "Protein bar",
    }
    expected |= {" ": "", "tab\t": "tab\t"}
    products = feed(
        spark, "product_metadata", [{"category": category} for category in expected]
    )
    assert collect_rows(cleaning.clean_products(products), "category") == [
        (label,) for label in expected.values()
    ]


@pytest.mark.parametrize(
    ("fixes", "expected"),
    [({"Kid's bar": "Kids' Bar"}, "Kids' Bar"), ({}, "Kid's bar")],
)
def test_category_fixes_are_configurable(spark, fixes, expected):
    products = feed(spark, "product_metadata", [{"category": "Kid's bar "}])
    assert (
        cleaning.normalize_category(products, Settings(category_fixes=fixes))
        .first()
        .category
        == expected
    )


def test_claims_use_case_insensitive_substring_matching(spark):
    claims = ["HIGH PROTEIN", "highprotein", "very plant-based, Low Sugars", None]
    products = cleaning.clean_products(
        feed(spark, "product_metadata", [{"claims": text} for text in claims])
    )
    flags = collect_rows(products, "is_high_protein", "is_plant_based", "is_low_sugar")
    assert flags == [(1, 0, 0), (0, 0, 0), (0, 1, 1), (0, 0, 0)]
    assert set(collect_rows(products, "ingredient_tags", "pack_size")) == {
        ("Unknown", None)
    }


def test_only_null_persona_defaults_to_unclassified(spark):
    consumers = cleaning.clean_consumers(
        feed(spark, "consumer_insights", [("a", None, None), ("a", "  ", " low")])
    )
    assert collect_rows(consumers) == [("a", "unclassified", None), ("a", "", "low")]
    assert collect_rows(cleaning.clean_consumers(consumers)) == collect_rows(consumers)


def test_unrecognised_city_tiers_rank_last(spark):
    geography = feed(
        spark,
        "geography_occasion",
        [{"city_tier": tier} for tier in (" Tier 2", "tier 1", None)],
    )
    assert collect_rows(cleaning.clean_geography(geography), "tier_rank") == [
        (2,),
        (99,),
        (99,),
    ]


def test_master_view_handles_unmatched_keys_and_join_fan_out(spark, either_plan):
    raw = make_raw_tables(
        spark,
        raw_transactions=[
            make_sale("unlisted", product_id="?"),
            make_sale("unmatched", product_id="p"),
            make_sale("repeated", product_id="p", user_id="u"),
        ],
        product_metadata=[{"product_id": "p"}],
        consumer_insights=[("u", "saver", None)] * 2 + [(None, "nobody", None)],
        geography_occasion=[("repeated", "North", "Tier 1", None)] * 7,
    )
    master_df = sales.master_view(cleaning.clean_tables(raw))
    expected = [("unmatched", None, None)] + [("repeated", "saver", 1)] * 14
    assert_same_rows(
        collect_rows(master_df, "order_id", "persona", "tier_rank"), expected
    )
    assert collect_rows(sales.compute_master_counts(master_df)) == [(15, 1)]


def test_weighted_sales_and_master_view_give_the_same_metrics(spark, tmp_path):
    tables = cleaning.clean_tables(
        read_tables(spark, write_tables(tmp_path, awkward_tables()))
    )
    expected = collect_rows(current_metrics(sales.master_view(tables)))
    assert_same_rows(
        collect_rows(current_metrics(sales.weighted_sales(tables))), expected
    )
    assert_same_rows(
        collect_rows(
            current_metrics(sales.weighted_sales(tables, ["persona", "state"]))
        ),
        expected,
    )


def test_republishing_replaces_views(spark):
    for order_ids in (["a"], ["a", "b", None]):
        raw = make_raw_tables(
            spark, raw_transactions=[make_sale(order_id) for order_id in order_ids]
        )
        publish_clean_model(cleaning.clean_tables(raw))
    assert spark.sql("SELECT sum(revenue) FROM clean_transactions").first()[0] == 30
    assert {("clean_transactions", 3, 2), ("master_view", 0, 0)} <= set(
        collect_rows(sanity_counts(spark))
    )


def test_missing_input_error_names_the_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No table raw_transactions"):
        read_checked_tables(spark, str(tmp_path))
    raw = make_raw_tables(spark)
    with pytest.raises(
        MissingInputError, match="consumer_insights lacks the column.* persona"
    ):
        replace(raw, consumer_insights=raw.consumer_insights.drop("persona"))


def test_sales_shuffle_only_on_order_id_with_few_duplicate_profiles(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    weighted_df = sales.weighted_sales(
        cleaning.clean_tables(read_tables(session, f"{data_root}/sf0.1"))
    )
    plan = (
        weighted_df.select("price", "weight")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "order_id",
        "order_id",
    ]
    assert "ReadSchema: struct<order_id:string>" in plan

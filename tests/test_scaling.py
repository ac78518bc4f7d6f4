"""Check that query plans scale on a cluster: no unnecessary shuffles, and no skewed product key in a single task."""

from __future__ import annotations

import random
import re

import pytest

from pricewright.distributed.hot_groups import MIN_ROWS_SETTING, SLICE_COLUMN
from pricewright.models.bootstrap import resampled_estimates
from pricewright.models.regression import demand_curve_regression
from pricewright.operators.bands import summarize_bands, assign_equal_count_bands
from pricewright.operators.lookalikes import find_lookalike_price_conflicts
from pricewright.operators.price_levels import price_bounds
from pricewright.queries import pricing, reports
from pricewright.sources.schemas import RECOMMENDATIONS_SCHEMA, to_ddl
from tests.plans import physical_plan, recorded
from tests.support import assert_same_rows, feed, frame, collect_rows

STEPS = {
    "trimming": price_bounds,
    "banding": lambda sales: summarize_bands(assign_equal_count_bands(sales)),
    "regression": demand_curve_regression,
    "bootstrap": lambda sales: resampled_estimates(sales, resamples=3, seed=0),
}


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize("step", STEPS)
def test_skewed_product_is_ranked_in_range_partitioned_slices(spark, step):
    def make_skewed_sales(session):
        columns = (
            "'p' AS product_id",
            "string(id) AS order_id",
            "10 + id / 70001 AS price",
            "1 + id % 7 AS quantity",
        )
        return session.range(200_000).selectExpr(*columns)

    sliced = spark.newSession()
    baseline = spark.newSession()
    baseline.conf.set(MIN_ROWS_SETTING, "1000000")
    with recorded(sliced, physical_plan) as plans:
        assert_same_rows(
            collect_rows(STEPS[step](make_skewed_sales(sliced))),
            collect_rows(STEPS[step](make_skewed_sales(baseline))),
        )
    # A window ordered by price must partition by slice unless an anti-join has already removed the hot groups.
    for plan in plans:
        unsliced = [
            keys
            for keys in re.findall(r"Window \[.*\], \[(.*?)\], \[price#", plan)
            if SLICE_COLUMN not in keys
        ]
        assert not unsliced or "LeftAnti" in plan
    assert "rangepartitioning" in "".join(plans)


@pytest.mark.parametrize("block_profiles", [4, 512])
def test_lookalikes_in_large_group_match_all_pairs_comparison(spark, block_profiles):
    rng = random.Random(0)
    tag_sets = {
        f"p{i}": set(rng.sample("abcdefghijkl", rng.randint(1, 9))) for i in range(400)
    }
    expected = []
    for name, tags in tag_sets.items():
        scores = [
            (-len(tags & other_tags) / len(tags | other_tags), other)
            for other, other_tags in tag_sets.items()
            if other != name
        ]
        matches = [
            other
            for negated_jaccard, other in sorted(scores)
            if negated_jaccard <= -0.6
        ]
        expected.append((name, len(matches), next(iter(matches), None)))

    recommendations = frame(
        spark,
        to_ddl(RECOMMENDATIONS_SCHEMA),
        [{"product_id": name, "recommended_price": 10} for name in tag_sets],
    )
    catalogue = feed(
        spark,
        "product_metadata",
        [(name, None, ",".join(tags), None, None) for name, tags in tag_sets.items()],
    )
    result = find_lookalike_price_conflicts(
        recommendations, catalogue, block_profiles=block_profiles
    )
    assert_same_rows(
        collect_rows(result, "product_id", "lookalikes", "closest_product"), expected
    )


def test_locations_are_shuffled_once(cluster, data_root):
    keys = extract_shuffle_keys(
        physical_plan(reports.top_geographies(cluster, f"{data_root}/sf0.001"))
    )
    assert [columns for columns in keys if "order_id" in columns] == [
        ["order_id"],
        ["order_id"],
    ]


def test_signals_are_joined_without_extra_shuffles(cluster, data_root):
    plan = physical_plan(pricing.pricing_signals(cluster, f"{data_root}/sf0.001"))
    join_offsets = [match.start() for match in re.finditer("SortMergeJoin", plan)]
    assert (
        len(join_offsets) == 3
        and "Exchange" not in plan[join_offsets[0] : join_offsets[-1]]
    )


def test_single_slice_product_is_resampled_without_shuffling_bands(spark, monkeypatch):
    def fail_if_called(*args, **kwargs):
        raise AssertionError("The bands were summed for a shuffle")

    monkeypatch.setattr("pricewright.models.bootstrap._band_sums", fail_if_called)
    columns = (
        "string(id % 4) AS product_id",
        "string(id) AS order_id",
        "10 + id / 7 AS price",
        "id + 1 AS quantity",
    )
    estimates = resampled_estimates(
        spark.range(400).selectExpr(*columns), resamples=5, seed=0
    )
    assert sorted(collect_rows(estimates, "product_id", "resample")) == [
        (name, n) for name in "0123" for n in range(5)
    ]

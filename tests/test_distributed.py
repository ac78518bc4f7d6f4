"""Tests for the distributed primitives that mitigate data skew from hot keys."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import pytest

from pricewright.distributed.components import connected_components
from pricewright.distributed.concurrent import run_concurrently
from pricewright.distributed.hot_groups import (
    SLICE_COLUMN,
    find_hot_groups,
    skewed_left_join,
)
from pricewright.distributed.joins import bloom_anti_join, lookup_join, bloom_semi_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.distributed.quantiles import exact_quantiles
from tests.support import assert_same_rows, frame, collect_as_dict, collect_rows


def make_skewed_df(session):
    return session.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(cluster):
    facts = make_skewed_df(cluster)
    max_ids = facts.groupBy("key").max("id").toDF("key", "highest")
    assert "skew=true" in get_executed_plan(
        lookup_join(facts, max_ids, ["key"]).groupBy("key").sum("id", "highest")
    )


def test_skew_join_applies_when_lookup_was_joined_on_same_key(cluster):
    keys = cluster.range(1000).toDF("key")
    lookup = lookup_join(keys, keys.selectExpr("key", "-key AS value"), ["key"])
    assert "skew=true" in get_executed_plan(
        lookup_join(make_skewed_df(cluster), lookup, ["key"]).groupBy().sum()
    )


def test_skew_join_applies_to_right_side_of_left_join(cluster):
    joined_df = skewed_left_join(
        cluster.range(-5, 1000).toDF("key"), make_skewed_df(cluster), "key"
    )
    counts = joined_df.selectExpr("count(*)", "count(id)")
    assert "skew=true" in get_executed_plan(counts)
    assert counts.first() == (90_005, 90_000)


def test_hot_groups_are_split_into_balanced_contiguous_slices(cluster):
    df = make_skewed_df(cluster)
    hot_groups = find_hot_groups(df, ["key"])
    assert collect_rows(hot_groups.groups) == [(0,)]
    slice_ids = hot_groups.sliced(df, ["id"]).toPandas().sort_values("id")[SLICE_COLUMN]
    assert (
        len(slice_ids) == df.where("key = 0").count()
        and slice_ids.is_monotonic_increasing
    )
    assert slice_ids.value_counts().max() < 90_000 / 32
    assert find_hot_groups(hot_groups.outside(df), ["key"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_reference_implementation(spark, either_plan, keys):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "hot", "hot", f"k{n % 90}"]), n, rng.choice([None, 1, 5]))
        for n in range(400)
    ]
    result = (
        OrderedGroups.of(
            frame(
                spark, "key string, place int, value int", rng.sample(rows, len(rows))
            ),
            keys,
            ["place"],
        )
        .running_sums(total="coalesce(value, 0)")
        .where("place NOT BETWEEN 100 AND 200")
        .previous(before="value")
        .following(after="value")
    )
    expected = []
    for key in {row[0] for row in rows} if keys else [None]:
        group = [row for row in rows if not keys or row[0] == key]
        totals = accumulate(row[2] or 0 for row in group)
        filtered = [
            (*row, total)
            for row, total in zip(group, totals, strict=True)
            if not 100 <= row[1] <= 200
        ]
        values = [None, *(row[2] for row in filtered), None]
        expected += [
            (*row, values[index], values[index + 2])
            for index, row in enumerate(filtered)
        ]
    assert sorted(collect_rows(result.frame()), key=lambda row: row[1]) == sorted(
        expected, key=lambda row: row[1]
    )


@pytest.mark.parametrize("size", [1, 2, 7, 20_000])
def test_quantiles_are_exact_with_low_sketch_accuracy(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([3.0, rng.lognormvariate(1, 2), rng.random()]) for _ in range(size)
    ]
    levels = {"lowest": 0, "quarter": 0.25, "median": 0.5, "upper": 0.75, "highest": 1}
    result = exact_quantiles(
        frame(spark, "x double", [(x,) for x in values]).repartition(11),
        "x",
        levels,
        accuracy=100,
    )
    assert result.first() == tuple(
        sorted(values)[max(1, math.ceil(size * level)) - 1] for level in levels.values()
    )


def test_bloom_joins_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(string(id), '0') AS key")
    keys_df = spark.range(0, 100_000, 50).selectExpr("nullif(string(id), '0') AS key")
    candidates = set(collect_rows(bloom_semi_join(df, keys_df, ["key"])))
    assert set(collect_rows(keys_df)) <= candidates and len(candidates) < 2_100
    assert (
        set(collect_rows(bloom_anti_join(df, keys_df, ["key"])))
        == set(collect_rows(df)) - candidates
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(300, 399)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500)]
    components = connected_components(frame(spark, "a int, b int", edges), "a", "b")
    groups = (range(200), range(300, 400), range(500, 503))
    assert collect_as_dict(components, "node", "component") == {
        node: group[0] for group in groups for node in group
    }


def test_lookup_join_is_null_safe(spark):
    facts = frame(spark, "key string", [(None,), ("",)])
    lookup = frame(spark, "key string, value int", [(None, 1)])
    assert_same_rows(
        collect_rows(lookup_join(facts, lookup, ["key"], "left")),
        [(None, 1), ("", None)],
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 1, 3)]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

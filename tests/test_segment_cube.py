"""Compare the segment revenue cube with Spark's built-in cube."""

from __future__ import annotations

import re

from pricewright.functions.sql import named_columns
from pricewright.operators.segments import CUBE_DIMENSIONS, build_segment_revenue_cube
from tests.plans import physical_plan, recorded
from tests.support import assert_same_rows, collect_rows


def test_distinct_customer_counts_are_exact_without_grouping_by_customer_and_segment(
    cluster,
):
    sales = cluster.range(600).selectExpr(
        "if(id % 7 = 0, NULL, string(id % 41)) AS user_id",
        "if(id = 0, 'anonymous only', string(nullif(id % 5, 0))) AS category",
        "string(nullif(id % 2, 0)) AS persona",
        "string(nullif(id % 3, 0)) AS channel",
        "int(nullif(id % 11 % 3, 0)) AS tier_rank",
        "double(1 + id % 9) AS price",
        "2L AS quantity",
        "double(2 + 2 * (id % 9)) AS revenue",
    )
    with recorded(cluster, physical_plan) as plans:
        actual = collect_rows(build_segment_revenue_cube(sales).drop("grouped_by"))
    agg_exprs = named_columns(
        customers="count(DISTINCT user_id)",
        units="sum(quantity)",
        revenue="sum(revenue)",
        mean="avg(price)",
    )
    assert_same_rows(actual, collect_rows(sales.cube(*CUBE_DIMENSIONS).agg(*agg_exprs)))
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", "\n".join(plans))
    assert {keys.count("#") for keys in grouping_keys if "user_id" in keys} == {1}

"""Substitute detection from customer switching, and cross-price elasticity between substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.components import connected_components
from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions.numeric import zero_if_negligible
from pricewright.functions.sql import literal, named_columns
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.sources.scratch import stage

PRODUCT_PAIR_KEY = ("product_id", "other_product_id")
LINK_INPUT_COLUMNS = ("user_id", "category", "order_ts", "order_id", "product_id")


def substitute_links(
    orders: DataFrame, min_switchers: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Stage and return linked product pairs, with one row per direction.

    ``orders`` is scanned several times and must have one row per order, as unlabelled weighted sales do.
    A switch is a customer's consecutive purchases of two different products in one category. Products are
    linked if at least ``min_switchers`` customers, and ``min_share`` of each one's buyers, switched between them.
    """
    purchases = orders.select(*LINK_INPUT_COLUMNS).where(
        "user_id IS NOT NULL AND order_ts IS NOT NULL"
    )
    order_by = ["order_ts", "order_id IS NULL", "order_id"]
    histories = OrderedGroups.of_stored(purchases, ["user_id", "category"], order_by)
    pairs = (
        histories.previous(before="product_id")
        .frame()
        .where("before <> product_id")
        .groupBy(
            "category",
            *named_columns(
                low="least(before, product_id)", high="greatest(before, product_id)"
            ),
        )
        .agg(*named_columns(switchers="count(DISTINCT user_id)"))
        .where(f"switchers >= {min_switchers}")
    )
    buyers = purchases.groupBy(*PRODUCT_KEYS).agg(
        *named_columns(buyers="count(DISTINCT user_id)")
    )
    for key in ("low", "high"):
        meets_min_share = f"switchers >= buyers * {literal(min_share)}"
        pairs = lookup_join(
            pairs,
            buyers.withColumnRenamed("product_id", key),
            [key],
            "left_semi",
            meets_min_share,
        )
    return stage(
        pairs.selectExpr(
            f"stack(2, low, high, high, low) AS ({', '.join(PRODUCT_PAIR_KEY)})",
            "category",
        ),
        "links",
    )


def substitute_groups(links: DataFrame) -> DataFrame:
    """Assign each linked product to its connected component in the substitute graph."""
    members = connected_components(
        links.where("product_id < other_product_id"), *PRODUCT_PAIR_KEY
    ).toDF("product_id", "group_id")
    with_size = lookup_join(
        members,
        members.groupBy("group_id").agg(*named_columns(group_size="count(*)")),
        ["group_id"],
    )
    return (
        links.groupBy(*PRODUCT_KEYS, "category")
        .agg(*named_columns(link_count="count(*)"))
        .join(with_size, "product_id")
    )


def cross_price_elasticity(
    links: DataFrame,
    weekly: DataFrame,
    min_weeks: int = 18,
    max_collinearity: float = 0.99,
) -> DataFrame:
    """Estimate the own-price and cross-price elasticity of weekly units for each link.

    Both are null if the two prices are too collinear or either price is constant.
    """
    series = weekly.join(
        links.select(*PRODUCT_KEYS).distinct(), "product_id", "left_semi"
    )
    series = stage(
        series.selectExpr(
            *PRODUCT_KEYS, "week_start", "ln(median_price) AS own", "ln(units) AS y"
        ),
        "weeks",
    )
    other_prices = series.selectExpr(
        "product_id AS other_product_id", "week_start", "own AS other"
    )
    pair_weeks = lookup_join(
        lookup_join(links, series, PRODUCT_KEYS),
        other_prices,
        ["other_product_id", "week_start"],
    )
    moment_aggs = named_columns(
        shared_weeks="count(*)",
        both_vary="min(own) < max(own) AND min(other) < max(other)",
        own_own="var_pop(own)",
        other_other="var_pop(other)",
        own_other="covar_pop(own, other)",
        own_y="covar_pop(own, y)",
        other_y="covar_pop(other, y)",
    )

    def coefficient_expr(numerator: str) -> str:
        is_identifiable = f"both_vary AND pow(own_other, 2) <= {max_collinearity} * own_own * other_other"
        value = f"({numerator}) / (own_own * other_other - pow(own_other, 2))"
        return f"if({is_identifiable}, {zero_if_negligible(value, 1e-6)}, NULL)"

    coefficients = named_columns(
        own_elasticity=coefficient_expr("own_y * other_other - other_y * own_other"),
        cross_elasticity=coefficient_expr("other_y * own_own - own_y * own_other"),
    )
    pairs = (
        pair_weeks.groupBy(*PRODUCT_PAIR_KEY)
        .agg(*moment_aggs)
        .where(f"shared_weeks >= {min_weeks}")
    )
    return pairs.select(*PRODUCT_PAIR_KEY, "shared_weeks", *coefficients)

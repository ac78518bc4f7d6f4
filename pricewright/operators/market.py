"""Competitor price analysis. Competitor SKUs and products share no join key, so they are compared by price only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.distributed.joins import lookup_join
from pricewright.distributed.ordered import OrderedGroups
from pricewright.distributed.quantiles import exact_quantiles
from pricewright.functions import exact
from pricewright.functions.periods import period_start
from pricewright.functions.sql import with_columns, literal, named_columns, over
from pricewright.operators.cleaning import filter_valid_observations
from pricewright.operators.sales import ensure_weight_columns
from pricewright.sources.scratch import stage

SKU = "competitor_product_id"

# SKU means are repeating decimals stored as doubles. Rounding their mean to 12 places first
# removes the floating-point error, so an exact half cent still rounds correctly.
_MARKET_MEAN = f"round({exact.mean('avg_comp_price', places=12)}, 2)"


class MarketRange(NamedTuple):
    """Lower and upper quartiles of competitor SKU prices. Both are None if there are no SKUs."""

    lower_quartile: float | None
    upper_quartile: float | None


def compute_market_average(competitors: DataFrame) -> DataFrame:
    """Return one row with ``market_avg_price``, weighting SKUs equally regardless of observation count."""
    return competitors.agg(*named_columns(market_avg_price=_MARKET_MEAN))


def compute_market_quartiles(
    competitors: DataFrame, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Return one row with the exact, discrete ``lower_quartile`` and ``upper_quartile`` of SKU mean prices."""
    return exact_quantiles(
        competitors, "avg_comp_price", {"lower_quartile": low, "upper_quartile": high}
    )


def market_range(competitors: DataFrame) -> MarketRange:
    """Compute the two market quartiles and collect them to the driver."""
    return MarketRange(*compute_market_quartiles(competitors).first())


def market_benchmarks(competitors: DataFrame) -> DataFrame:
    """Return one row with the SKU count and the market's mean price and quartiles."""
    overall = competitors.selectExpr(
        f"struct(count(*) AS skus, {_MARKET_MEAN} AS market_avg_price)"
    ).scalar()
    quartiles = compute_market_quartiles(competitors).withColumn("overall", overall)
    return quartiles.selectExpr("overall.*", "lower_quartile", "upper_quartile")


def price_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per SKU. ``valid_to`` is exclusive, and null for the latest period."""
    prices = (
        _filter_dated_observations(observations)
        .groupBy(SKU, "ts")
        .agg(*named_columns(price="min(price)"))
    )
    # A period ends at the next price change, or at the SKU's last observation if there is none.
    boundaries = (
        OrderedGroups.of(prices, [SKU], ["ts"])
        .running_sums(place="1")
        .previous(previous_price="price")
        .following(next_seen="ts")
        .where("price IS DISTINCT FROM previous_price OR next_seen IS NULL")
        .following(next_ts="ts", next_price="price", next_place="place")
        .frame()
    )
    return boundaries.where("price IS DISTINCT FROM previous_price").selectExpr(
        SKU,
        "ts AS valid_from",
        "if(next_price <> price, next_ts, NULL) AS valid_to",
        "price",
        "previous_price",
        "coalesce(next_place, place) - place + if(next_price <> price, 0, 1) AS observations",
    )


def summarise_price_changes(
    history: DataFrame, max_price_ratio: float = 4
) -> DataFrame:
    """Compute the monthly count and mean size of competitor price increases and decreases in a ``price_history``.

    A change by more than a factor of ``max_price_ratio`` is treated as a data error or its correction, and
    counts only towards ``suspect_moves``. Means are geometric, so a decrease and its reversal cancel out.
    """
    price_changes = history.where("previous_price IS NOT NULL").selectExpr(
        f"{period_start('valid_from', 'month')} AS month_start",
        f"price <= previous_price * {max_price_ratio} AND previous_price <= price * {max_price_ratio} AS is_real",
        "ln(price / previous_price) AS step",
    )

    def mean_pct_change_expr(condition: str) -> str:
        return f"100 * expm1(avg(step) FILTER (WHERE {condition}))"

    aggregates = named_columns(
        rises="count_if(is_real AND step > 0)",
        cuts="count_if(is_real AND step < 0)",
        suspect_moves="count_if(NOT is_real)",
        mean_rise_pct=mean_pct_change_expr("is_real AND step > 0"),
        mean_cut_pct=mean_pct_change_expr("is_real AND step < 0"),
        mean_move_pct=mean_pct_change_expr("is_real"),
    )
    return price_changes.groupBy("month_start").agg(*aggregates)


def compute_daily_market_position(
    sales: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare each category's daily mean price with the mean of the latest competitor SKU prices as of that day."""
    dated_sales = with_columns(
        ensure_weight_columns(sales), sale_date="CAST(order_ts AS DATE)"
    ).where("sale_date IS NOT NULL")
    category_prices = dated_sales.groupBy("category", "sale_date").agg(
        *named_columns(our_avg_price=exact.mean_price("price", "weight"))
    )
    category_prices = stage(category_prices, "daily-prices")
    comparison = lookup_join(
        category_prices,
        _compute_daily_market_prices(category_prices.select("sale_date"), observations),
        ["sale_date"],
    )
    return with_columns(
        comparison, price_ratio="try_divide(our_avg_price, market_price)"
    )


def _compute_daily_market_prices(
    dates: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the daily count and mean price of priced SKUs, covering at least the given dates.

    Uses a running sum of daily price deltas to avoid looking up every SKU on every day.
    """
    closing_prices = (
        _filter_dated_observations(observations)
        .groupBy(SKU, *named_columns(sale_date="CAST(ts AS DATE)"))
        .agg(*named_columns(price="max_by(price, struct(ts, -price))"))
    )
    # Decimals cancel exactly when a price is replaced. Prices that overflow the decimal type are summed
    # separately, and that sum is included only while such a price is in effect.
    as_decimal = "try_cast(price AS DECIMAL(34, 18))"
    is_overflow = f"{as_decimal} IS NULL"
    measures = {
        "skus": "1L",
        "ordinary_total": f"coalesce({as_decimal}, 0)",
        "outsized_skus": f"if({is_overflow}, 1L, 0L)",
        "outsized_total": f"if({is_overflow}, price, 0D)",
    }
    sku_window = over([SKU], "sale_date")
    deltas = {
        f"{name}_move": f"{expr} - coalesce(lag({expr}) {sku_window}, 0)"
        for name, expr in measures.items()
    }
    daily_deltas = (
        closing_prices.select("sale_date", *named_columns(**deltas))
        .unionByName(dates, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            *named_columns(**{delta: f"coalesce(sum({delta}), 0)" for delta in deltas})
        )
    )
    totals = OrderedGroups.of(daily_deltas, [], ["sale_date"]).running_sums(
        **{name: f"{name}_move" for name in measures}
    )
    price_total = (
        f"{exact.double('ordinary_total')} + if(outsized_skus > 0, outsized_total, 0)"
    )
    return totals.frame().selectExpr(
        "sale_date",
        "skus AS market_skus",
        f"try_divide({price_total}, skus) AS market_price",
    )


def rank_products_in_market(
    metrics: DataFrame, competitors: DataFrame, relative_tolerance: float = 0.1
) -> DataFrame:
    """For each product, count cheaper and similarly priced competitor SKUs and find the nearest by price.

    To avoid a cross join, competitor prices are unioned with three probe rows per distinct product price
    and sorted by price. A running count then gives the number of SKUs before each probe.
    """
    products = stage(metrics.select("product_id", "current_price"), "current-prices")
    competitor_levels = (
        competitors.where(f"{SKU} IS NOT NULL")
        .groupBy(*named_columns(position="round(avg_comp_price, 2)"))
        .agg(*named_columns(skus="count(*)", first_sku=f"min({SKU})"))
        .selectExpr("*", "'rival' AS kind")
    )
    product_price = exact.price("current_price")
    tolerance = literal(relative_tolerance)
    probes = (
        products.select("current_price")
        .distinct()
        .selectExpr(
            "current_price",
            f"""stack(3, 'own', current_price,
                         'low', {exact.double(f"{product_price} * (1 - {tolerance})")},
                         'top', {exact.double(f"{product_price} * (1 + {tolerance})")}) AS (kind, position)""",
        )
    )
    # At equal prices, 'low' and 'own' sort before 'rival' and 'top' sorts after, so only 'top' counts ties.
    points = competitor_levels.unionByName(probes, allowMissingColumns=True)
    ordered_points = OrderedGroups.of(points, [], ["position", "kind", "current_price"])
    ordered_points = stage(
        ordered_points.running_sums(
            skus_passed="coalesce(skus, 0)", level="if(kind = 'rival', 1, 0)"
        ).frame(),
        "axis",
    )

    def probe_value_expr(kind: str, column: str) -> str:
        return f"max({column}) FILTER (WHERE kind = '{kind}')"

    probe_aggs = named_columns(
        cheaper_skus=probe_value_expr("own", "skus_passed"),
        close_skus=f"{probe_value_expr('top', 'skus_passed')} - {probe_value_expr('low', 'skus_passed')}",
        level_below=probe_value_expr("own", "level"),
    )
    adjacent_levels = (
        ordered_points.where("kind <> 'rival'")
        .groupBy("current_price")
        .agg(*probe_aggs)
        .withColumn("level", F.expr("explode(array(level_below, level_below + 1))"))
    )
    ranked_levels = ordered_points.where("kind = 'rival'").select(
        "level", "position", "first_sku"
    )
    distance_key = (
        "struct(position IS NULL, round(abs(position - current_price), 2), position)"
    )
    market_positions = (
        lookup_join(adjacent_levels, ranked_levels, ["level"], "left")
        .groupBy("current_price", "cheaper_skus", "close_skus")
        .agg(
            *named_columns(
                nearest_sku=f"min_by(first_sku, {distance_key})",
                nearest_price=f"min_by(position, {distance_key})",
            )
        )
    )
    return lookup_join(products, market_positions, ["current_price"])


def _filter_dated_observations(observations: DataFrame) -> DataFrame:
    return filter_valid_observations(observations).where(
        f"{SKU} IS NOT NULL AND ts IS NOT NULL"
    )

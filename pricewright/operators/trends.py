"""Price and volume trends over time.

Sales are aggregated to calendar periods first, so window partition sizes are bounded by the number of
weeks or months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import product

from pricewright.functions import exact
from pricewright.functions.numeric import quantile_rank
from pricewright.functions.periods import period_start
from pricewright.functions.sql import with_columns, literal, named_columns, over
from pricewright.operators.price_levels import (
    aggregate_price_levels,
    price_quantile_expr,
)
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns


def add_period_start(sales: DataFrame, period: str) -> DataFrame:
    """Drop sales with a null timestamp and add ``week_start``, ``month_start`` or ``quarter_start``."""
    dated_sales = ensure_weight_columns(sales).where("order_ts IS NOT NULL")
    return dated_sales.selectExpr(
        "*", f"{period_start('order_ts', period)} AS {period}_start"
    )


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, units, revenue and median price per product for each week with sales."""
    group_keys = [*PRODUCT_KEYS, "week_start"]
    price_levels = aggregate_price_levels(
        add_period_start(sales, "week"),
        group_keys,
        units="sum(quantity * weight)",
        revenue=exact.total("revenue", "weight"),
    )
    agg_exprs = named_columns(
        sale_rows="sum(sale_rows)",
        units="sum(units)",
        revenue=exact.total("revenue"),
        median_price=price_quantile_expr(0.5),
    )
    return price_levels.groupBy(*group_keys).agg(*agg_exprs)


def add_prior_units(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Add each product's total units over the preceding ``weeks`` calendar weeks as a baseline."""
    lookback_window = over(
        PRODUCT_KEYS,
        "unix_date(week_start)",
        frame=f"RANGE BETWEEN {7 * weeks} PRECEDING AND 1 PRECEDING",
    )
    return with_columns(
        weekly, prior_units=f"coalesce(sum(units) {lookback_window}, 0)"
    )


def compute_promotion_uplift(weekly: DataFrame, discount: float = 0.1) -> DataFrame:
    """Compute the volume uplift of each run of consecutive discounted weeks over the product's non-promoted weeks.

    No promotion calendar is needed: the regular price is the median of the weekly median prices.
    """
    ranked = with_columns(
        weekly,
        price_rank=f"row_number() {over(PRODUCT_KEYS, 'median_price')}",
        weeks=f"count(*) {over(PRODUCT_KEYS)}",
    )
    median_expr = f"if(price_rank = {quantile_rank('weeks', 0.5)}, median_price, NULL)"
    with_regular_price = with_columns(
        ranked, regular_price=f"max({median_expr}) {over(PRODUCT_KEYS)}"
    )
    threshold = f"{exact.price_to_decimal('regular_price')} * (1 - {literal(discount)})"
    flagged = with_columns(
        with_regular_price,
        promoted=f"{exact.price_to_decimal('median_price')} <= {threshold}",
    )
    promoted = with_columns(
        flagged, baseline_units=f"avg(if(promoted, NULL, units)) {over(PRODUCT_KEYS)}"
    ).where("promoted")
    # Gaps and islands: the date minus 7 * row_number is constant across consecutive weeks, so it identifies the run.
    islands = with_columns(
        promoted,
        spell=f"unix_date(week_start) - 7 * row_number() {over(PRODUCT_KEYS, 'week_start')}",
    )
    agg_exprs = named_columns(
        first_week="min(week_start)",
        promoted_weeks="count(*)",
        regular_price="max(regular_price)",
        lowest_price="min(median_price)",
        units="sum(units)",
        baseline_units="max(baseline_units)",
        uplift="sum(units) / (count(*) * max(baseline_units))",
    )
    return islands.groupBy(*PRODUCT_KEYS, "spell").agg(*agg_exprs).drop("spell")


def compute_category_price_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres price index per category and month, starting at 100.

    Each link prices the previous month's basket at this month's prices, using only products sold in
    both, so a mix shift towards more expensive products is not counted as inflation.
    """
    monthly = (
        add_period_start(sales, "month")
        .groupBy("category", *PRODUCT_KEYS, "month_start")
        .agg(
            *named_columns(
                price=exact.mean_price("price", "weight"),
                units="sum(quantity * weight)",
            )
        )
    )
    lagged = with_columns(
        monthly,
        last_sold=f"lag(struct(month_start, price, units)) {over(PRODUCT_KEYS, 'month_start')}",
    )
    baskets = lagged.groupBy(
        "category", "month_start", *named_columns(basket_month="last_sold.month_start")
    ).agg(
        *named_columns(
            products="count(*)",
            link="sum(price * last_sold.units) / sum(last_sold.price * last_sold.units)",
        )
    )
    prior_window = over(
        ["category"],
        "unix_date(month_start)",
        frame="RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    agg_exprs = named_columns(
        matched_products="coalesce(max(products) FILTER (WHERE is_previous), 0)",
        price_link="coalesce(max(link) FILTER (WHERE is_previous), 1)",
    )
    links = (
        with_columns(
            baskets, is_previous=f"basket_month = max(month_start) {prior_window}"
        )
        .groupBy("category", "month_start")
        .agg(*agg_exprs)
    )
    cumulative_product = product("price_link").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return links.withColumn("price_index", 100 * cumulative_product)


def build_price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's quarter-over-quarter revenue change, exact to the cent.

    Products sold in both quarters contribute a price effect and a volume effect. The others count as
    new or lost revenue.
    """
    quarterly = (
        add_period_start(sales, "quarter")
        .groupBy("category", *PRODUCT_KEYS, "quarter_start")
        .agg(
            *named_columns(
                cents=f"sum({exact.cents('revenue')} * weight)",
                units="sum(quantity * weight)",
            )
        )
    )
    measure_columns = ("cents_now", "units_now", "cents_before", "units_before")
    compared = (
        quarterly.selectExpr(
            "category",
            *PRODUCT_KEYS,
            f"""stack(2, quarter_start, cents, units, NULL, NULL,
                         add_months(quarter_start, 3), NULL, NULL, cents, units)
                AS (quarter_start, {", ".join(measure_columns)})""",
        )
        .groupBy("category", *PRODUCT_KEYS, "quarter_start")
        .agg(*named_columns(**{column: f"sum({column})" for column in measure_columns}))
    )
    at_old_price = exact.round_quotient("cents_before * units_now", "units_before")
    components = {
        "previous_revenue": "cents_before",
        "price_effect": "cents_now - at_old_price",
        "volume_effect": "at_old_price - cents_before",
        "new_revenue": "if(units_before IS NULL, cents_now, 0)",
        "lost_revenue": "if(units_now IS NULL, cents_before, 0)",
    }
    totals = {
        name: exact.from_cents(f"coalesce(sum({expr}), 0)")
        for name, expr in components.items()
    }
    return (
        with_columns(compared, at_old_price=at_old_price)
        .groupBy("category", "quarter_start")
        .agg(*named_columns(**totals, revenue=exact.from_cents("sum(cents_now)")))
        .where("revenue IS NOT NULL")
    )

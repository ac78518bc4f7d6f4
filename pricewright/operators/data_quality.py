"""Data quality audits of the dropped rows, nulls and fan-out caused by cleaning and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pricewright.distributed.hot_groups import get_hot_group_min_rows
from pricewright.distributed.joins import lookup_join, bloom_semi_join
from pricewright.functions import exact
from pricewright.functions.numeric import is_finite, quantile_rank
from pricewright.functions.periods import period_start
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_columns,
    over,
)
from pricewright.operators.cleaning import (
    DEDUP_ORDER,
    CleanTables,
    dedup_orders,
    is_valid_sale,
    dedup_sort_key,
)
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.schemas import FEED_SCHEMAS
from pricewright.sources.tables import RawTables

STAGES = ("raw", "deduplicated", "valid", "catalogued", "with_consumers", "master")


def find_rejected_transactions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every raw row that cleaning rejects, with the first applicable ``reason``.

    Every duplicate must be returned, so rows cannot be reduced before the shuffle. To avoid skew, they
    are ranked in two phases: first within salt buckets based on read position, then among the top rows
    of those buckets. This keeps even a heavily duplicated order spread across many tasks.
    The input must be a stored or staged table, so that a retried task reads rows in the same order.
    """
    order_by = [f"{column} NULLS LAST" for column in DEDUP_ORDER]
    bucket_size = get_hot_group_min_rows(transactions.sparkSession)
    salted = with_columns(
        transactions, _heat=f"monotonically_increasing_id() div {bucket_size}"
    )
    bucket_ranked = with_columns(
        salted, _place=f"row_number() {over(['order_id', '_heat'], *order_by)}"
    )
    rebucketed = with_columns(bucket_ranked, _heat="if(_place = 1, -1, _heat)")
    ranked = with_columns(
        rebucketed,
        _is_first=f"row_number() {over(['order_id', '_heat'], *order_by)} = 1 AND _heat = -1",
    )
    reason_cases = [
        ("NOT _is_first", "duplicate"),
        ("price IS NULL OR isnan(price) OR quantity IS NULL", "missing_value"),
        ("price <= 0 OR quantity <= 0", "not_positive"),
    ]
    return ranked.where(f"NOT (_is_first AND {is_valid_sale(settings)})").selectExpr(
        *FEED_SCHEMAS["raw_transactions"],
        f"{case_when(reason_cases, 'too_expensive')} AS reason",
    )


def find_conflicting_orders(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders with conflicting rows. ``sale_lost`` flags an invalid first row followed by a valid one."""
    # Duplicates are rare, and finding them by counting ids is much cheaper than grouping full rows.
    duplicate_ids = _count_rows_by_key(transactions, "order_id", "copies").where(
        "copies > 1"
    )
    candidates = bloom_semi_join(
        transactions.where("order_id IS NOT NULL"), duplicate_ids, ["order_id"]
    )
    versions = candidates.groupBy("order_id", *DEDUP_ORDER).agg(
        *named_columns(copies="count(*)")
    )
    is_valid = is_valid_sale(settings)
    order_aggs = named_columns(
        copies="sum(copies)",
        versions="count(*)",
        valid_versions=f"count_if({is_valid})",
        first_ts="min(ts)",
        last_ts="max(ts)",
        sale_lost=f"bool_or({is_valid}) AND NOT min_by({is_valid}, {dedup_sort_key()})",
    )
    return versions.groupBy("order_id").agg(*order_aggs).where("versions > 1")


def reconcile_cleaning_stages(
    raw: RawTables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row, order, unit and amount totals for each of the six stages from raw sales to the master view."""
    stages = f"array({', '.join(map(literal, STAGES))})"
    raw_stage = raw.raw_transactions.selectExpr(
        "'raw' AS stage", "price", "quantity", "1L AS size", "0L AS orders"
    )
    placeholders = raw_stage.sparkSession.sql(
        f"SELECT explode({stages}), 0D, 0L, 0L, 0L"
    )
    rows = with_columns(
        raw_stage.union(_count_post_dedup_stages(raw, settings)).union(placeholders),
        price=f"if({is_finite('price')}, price, 0)",
        units="coalesce(quantity, 0) * size",
    )
    stage_aggs = named_columns(
        row_count="sum(size)",
        orders="sum(orders)",
        units="sum(units)",
        amount=exact.weighted_sum("price", "units", places=2),
    )
    totals = rows.groupBy(
        "stage", *named_columns(stage_no=f"int(array_position({stages}, stage))")
    ).agg(*stage_aggs)
    # Deduplication preserves every order, so the raw stage reuses the deduplicated order count.
    return with_columns(
        totals, orders=f"max(orders) {over(['greatest(stage_no, 2)'])}"
    ).orderBy("stage_no")


def audit_join_keys(tables: CleanTables) -> DataFrame:
    """Report lookup join keys that are absent (``missing``), unreferenced (``unused``) or duplicated (``repeated``)."""
    lookups = {
        "product_metadata": (tables.products, "product_id"),
        "consumer_insights": (tables.consumers, "user_id"),
        "geography_occasion": (tables.geography, "order_id"),
    }
    stack_args = ", ".join(
        f"'{name}', CAST({key} AS STRING)" for name, (_, key) in lookups.items()
    )
    sale_keys = tables.transactions.selectExpr(
        f"stack({len(lookups)}, {stack_args}) AS (lookup_table, key_value)",
        "true AS is_sale",
        "revenue",
    )
    lookup_keys = [
        table.selectExpr(f"'{name}'", f"CAST({key} AS STRING)", "false", "0D")
        for name, (table, key) in lookups.items()
    ]
    key_aggs = named_columns(
        lookup_rows="count_if(NOT is_sale)",
        sale_rows="count_if(is_sale)",
        revenue=exact.total("revenue"),
    )
    problem_expr = case_when(
        [("lookup_rows = 0", "missing"), ("sale_rows = 0", "unused")], "repeated"
    )
    return (
        reduce(DataFrame.union, lookup_keys, sale_keys)
        .where("key_value IS NOT NULL")
        .groupBy("lookup_table", "key_value")
        .agg(*key_aggs)
        .where("lookup_rows <> 1 OR sale_rows = 0")
        .selectExpr(
            "lookup_table",
            "key_value",
            f"{problem_expr} AS problem",
            "lookup_rows",
            "sale_rows",
            "revenue",
        )
    )


def compute_arrival_delays(received: DataFrame) -> DataFrame:
    """Summarize raw sales arrival delays by month, to show how long to wait for late data before repricing.

    ``days_to_99_pct`` is the month's 99th percentile delay. Rows with a null timestamp are excluded.
    """
    delay_cols = named_columns(
        month_start=period_start("ts", "month"),
        delay="datediff(received_on, CAST(ts AS DATE))",
    )
    counts = (
        received.where("ts IS NOT NULL")
        .groupBy(*delay_cols)
        .agg(*named_columns(copies="count(*)"))
    )
    ranked = with_columns(
        counts,
        last_rank=f"sum(copies) {over(['month_start'], 'delay')}",
        month_rows=f"sum(copies) {over(['month_start'])}",
    )
    delay_aggs = named_columns(
        received_rows="sum(copies)",
        late_over_7_days="sum(if(delay > 7, copies, 0))",
        late_over_30_days="sum(if(delay > 30, copies, 0))",
        days_to_99_pct=f"min(delay) FILTER (WHERE last_rank >= {quantile_rank('month_rows', 0.99)})",
        longest_delay="max(delay)",
    )
    return ranked.groupBy("month_start").agg(*delay_aggs)


def _count_post_dedup_stages(raw: RawTables, settings: Settings) -> DataFrame:
    """Count rows and orders by price and quantity for every stage after ``raw``, in a single pass."""
    geo_counts = _count_rows_by_key(raw.geography_occasion, "order_id", "places")
    user_counts = _count_rows_by_key(raw.consumer_insights, "user_id", "profiles")
    product_counts = _count_rows_by_key(raw.product_metadata, "product_id", "listings")
    deduped = dedup_orders(raw.raw_transactions).join(
        geo_counts.hint("merge"), "order_id", "left"
    )
    joined = lookup_join(
        lookup_join(deduped, user_counts, ["user_id"], "left"),
        product_counts,
        ["product_id"],
        "left",
    )

    valid_factor = f"if({is_valid_sale(settings)}, 1L, 0L)"
    factors = [
        "1L",
        valid_factor,
        "coalesce(listings, 0)",
        "coalesce(profiles, 1)",
        "coalesce(places, 1)",
    ]
    # Each stage multiplies a deduplicated order's row count by one more filter or join fan-out factor.
    multipliers = {
        stage: " * ".join(factors[:i]) for i, stage in enumerate(STAGES[1:], start=1)
    }
    count_aggs = named_columns(size="count(*)", orders="count(order_id)")
    return (
        joined.groupBy("price", "quantity", *named_columns(**multipliers))
        .agg(*count_aggs)
        .unpivot(
            ["price", "quantity", "size", "orders"],
            list(multipliers),
            "stage",
            "copies",
        )
        .selectExpr(
            "stage",
            "price",
            "quantity",
            "size * copies AS size",
            "if(copies > 0, orders, 0) AS orders",
        )
    )


def _count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return (
        df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(**{count_col: "count(*)"}))
    )

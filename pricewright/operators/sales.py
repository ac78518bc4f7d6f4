"""Clean sales enriched with product, customer and location, in two interchangeable forms.

Profiles and locations are not deduplicated, so a sale with two profiles and two locations counts four
times in every analysis. ``master_view`` keeps this join fan-out as rows. ``weighted_sales`` keeps one
row and a ``weight`` of four, so duplicate join keys never multiply the data and unused labels are never
shuffled. Every operator that takes ``sales`` accepts either form and gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from pricewright.distributed.hot_groups import skewed_left_join
from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.cleaning import CleanTables
from pricewright.settings import CLAIM_PHRASES
from pricewright.sources.scratch import materialize_with_size_stats

ORDER = ("order_id",)
PRODUCT_KEYS = ("product_id",)

SALE_COLUMNS = (
    "order_id",
    "user_id",
    "product_id",
    "price",
    "quantity",
    "revenue",
    "order_ts",
    "channel",
)
PRODUCT_LABELS = ("category", "pack_size", *CLAIM_PHRASES)
CONSUMER_LABELS = ("persona", "income_bracket")
GEOGRAPHY_LABELS = ("state", "occasion", "tier_rank")
MASTER_COLUMNS = (*SALE_COLUMNS, *PRODUCT_LABELS, *CONSUMER_LABELS, *GEOGRAPHY_LABELS)

# Number of master rows that a weighted row represents: in total, with a location, and in a Tier 1 city.
WEIGHT_COLUMNS = ("weight", "located_weight", "tier1_weight")


def master_view(tables: CleanTables) -> DataFrame:
    """Return one row per catalogued sale and combination of its profiles and locations."""
    return enrich_sales(
        tables.transactions, tables.products, tables.consumers, tables.geography
    )


def enrich_sales(
    transactions: DataFrame,
    products: DataFrame,
    consumers: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Join clean transactions to geography, consumers and products to build master rows."""
    # Join geography first because deduplication has left the sales partitioned by order.
    with_geography = join_geography(transactions, geography)
    return join_products(
        join_consumers(with_geography, consumers), products
    ).selectExpr(*MASTER_COLUMNS)


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue's labels, dropping sales of unknown products."""
    return lookup_join(
        sales.where("product_id IS NOT NULL"),
        products.selectExpr(*PRODUCT_KEYS, *PRODUCT_LABELS),
        PRODUCT_KEYS,
    )


def join_consumers(sales: DataFrame, consumers: DataFrame) -> DataFrame:
    """Left join all of the customer's profiles. Unmatched sales get null labels."""
    return skewed_left_join(sales, consumers, "user_id")


def join_geography(sales: DataFrame, geography: DataFrame) -> DataFrame:
    """Left join all of the order's locations. Unmatched sales get null labels and rank."""
    return skewed_left_join(sales, geography, "order_id", hint="merge")


def compute_master_counts(sales: DataFrame) -> DataFrame:
    """Return one row counting master rows and distinct products, for reconciliation with the input."""
    per_product = (
        ensure_weight_columns(sales)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(sale_rows="sum(weight)"))
    )
    return per_product.agg(
        *named_columns(
            master_rows="coalesce(sum(sale_rows), 0)", products="count(product_id)"
        )
    )


def weighted_sales(tables: CleanTables, labels: Sequence[str] = ()) -> DataFrame:
    """Return the master view collapsed to one row per sale and combination of ``labels``, with ``WEIGHT_COLUMNS``.

    ``labels`` selects the customer and location columns to keep. Product columns are always included.
    """
    unknown = set(labels) - {*CONSUMER_LABELS, *GEOGRAPHY_LABELS}
    if unknown:
        raise ValueError(
            f"Not a customer or location label: {', '.join(sorted(unknown))}"
        )
    profile_counts = count_profiles(
        tables.consumers, [label for label in CONSUMER_LABELS if label in labels]
    )
    if not set(labels) & set(CONSUMER_LABELS):
        profile_counts = materialize_with_size_stats(
            profile_counts, "repeated-profiles"
        )
    # Use a sort-merge join: there are as many locations as orders, and deduplication has left the sales partitioned by order.
    if location_labels := [label for label in GEOGRAPHY_LABELS if label in labels]:
        aggregate_locations = partial(count_places, labels=location_labels)
        with_location_counts = skewed_left_join(
            tables.transactions,
            tables.geography,
            "order_id",
            "merge",
            aggregate_locations,
        )
    else:
        with_location_counts = tables.transactions.join(
            count_places(tables.geography).hint("merge"), "order_id", "left"
        )
    return build_weighted_sales(with_location_counts, tables.products, profile_counts)


def count_profiles(consumers: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Count profiles per customer and ``labels``. Without labels, keep only customers with multiple profiles."""
    profile_counts = (
        consumers.where("user_id IS NOT NULL")
        .groupBy("user_id", *labels)
        .agg(*named_columns(profiles="count(*)"))
    )
    return profile_counts if labels else profile_counts.where("profiles > 1")


def count_places(geography: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Count locations per order and ``labels``, in total and in Tier 1 cities."""
    counts = named_columns(places="count(*)", tier1_places="count_if(tier_rank = 1)")
    return (
        geography.where("order_id IS NOT NULL")
        .groupBy("order_id", *labels)
        .agg(*counts)
    )


def build_weighted_sales(
    sales: DataFrame, products: DataFrame, profile_counts: DataFrame
) -> DataFrame:
    """Join catalogue labels and profile counts to clean sales with location counts, and derive ``WEIGHT_COLUMNS``."""
    return with_columns(
        join_products(
            lookup_join(sales, profile_counts, ["user_id"], "left"), products
        ),
        weight="coalesce(profiles, 1) * coalesce(places, 1)",
        located_weight="coalesce(profiles, 1) * coalesce(places, 0)",
        tier1_weight="coalesce(profiles, 1) * coalesce(tier1_places, 0)",
    ).drop("profiles", "places", "tier1_places")


def ensure_weight_columns(sales: DataFrame) -> DataFrame:
    """Add ``WEIGHT_COLUMNS`` unless the sales are already weighted. Each master row gets a weight of 1."""
    columns = sales.columns
    if "weight" in columns:
        return sales
    tier_rank = "tier_rank" if "tier_rank" in columns else "NULL"
    return sales.selectExpr(
        "*",
        "1L AS weight",
        f"if({tier_rank} IS NULL, 0L, 1L) AS located_weight",
        f"if({tier_rank} = 1, 1L, 0L) AS tier1_weight",
    )

"""Cleaning transformations for the five raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions import exact
from pricewright.functions.numeric import is_positive_price
from pricewright.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_columns,
    over,
)
from pricewright.functions.text import trimmed
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.tables import RawTables

UNKNOWN = "Unknown"
UNCLASSIFIED = "unclassified"

# Rank of each city tier. Any other value, including null, ranks last.
TIER_RANKS = {"Tier 1": 1, "Tier 2": 2, "Tier 3": 3}
OTHER_TIER_RANK = 99

# Deduplication keeps each order's earliest row. The other columns are deterministic tie-breakers.
DEDUP_ORDER = ("ts", "product_id", "price", "quantity", "user_id", "channel")


@dataclass(frozen=True)
class CleanTables:
    """The five tables after cleaning."""

    transactions: DataFrame
    products: DataFrame
    consumers: DataFrame
    geography: DataFrame
    competitors: DataFrame


def clean_tables(raw: RawTables, settings: Settings = DEFAULTS) -> CleanTables:
    """Clean all five tables. The results are evaluated lazily."""
    return CleanTables(
        transactions=clean_transactions(raw.raw_transactions, settings),
        products=clean_products(raw.product_metadata, settings),
        consumers=clean_consumers(raw.consumer_insights),
        geography=clean_geography(raw.geography_occasion),
        competitors=clean_competitors(raw.competitor_pricing),
    )


def clean_transactions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate orders, drop invalid sales and add revenue.

    Deduplication runs before validation, so an order whose first row is a refund is dropped even
    if it has a later valid row.
    """
    return derive_revenue(filter_valid_sales(dedup_orders(transactions), settings))


def dedup_orders(transactions: DataFrame) -> DataFrame:
    """Keep the earliest row of each order. All null ids are treated as one order.

    Spark also applies the top-1 limit before the shuffle, so even an order with millions of
    duplicates shuffles only one row per input partition.
    """
    window = over(["order_id"], *(f"{column} NULLS LAST" for column in DEDUP_ORDER))
    return (
        transactions.selectExpr("*", f"row_number() {window} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def dedup_sort_key(prefix: str = "") -> str:
    """Return a SQL sort key that is lowest for the row ``dedup_orders`` keeps."""
    fields = (
        f"{prefix}{column} IS NULL AS lacks_{column}, {prefix}{column} AS {column}"
        for column in DEDUP_ORDER
    )
    return f"struct({', '.join(fields)})"


def is_valid_sale(settings: Settings = DEFAULTS, prefix: str = "") -> str:
    """Return a non-nullable SQL predicate that rejects refunds, incomplete rows and obvious data entry errors."""
    return f"(({prefix}price > 0 AND {prefix}price < {literal(settings.max_price)} AND {prefix}quantity > 0) IS TRUE)"


def filter_valid_sales(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows with a plausible price and a positive quantity."""
    return transactions.where(is_valid_sale(settings))


def derive_revenue(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the clean sale columns and ``extra_cols``, with revenue rounded to cents and ``ts`` as ``order_ts``."""
    return transactions.selectExpr(
        "order_id",
        "user_id",
        "product_id",
        "price",
        "quantity",
        f"{exact.line_amount('price', 'quantity')} AS revenue",
        "CAST(ts AS TIMESTAMP_NTZ) AS order_ts",
        "channel",
        *extra_cols,
    )


def clean_products(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize the catalogue's labels and add a flag for each marketing claim."""
    cleaned = flag_claims(
        clean_product_text(normalize_category(products, settings)), settings
    )
    return cleaned.selectExpr(
        "product_id",
        "category",
        "claims",
        "ingredient_tags",
        *settings.claim_phrases,
        "pack_size",
    )


def normalize_category(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim the category, fix known misspellings and fill nulls with ``UNKNOWN``. Case is preserved."""
    label = trimmed("category")
    fixes = (
        f"WHEN {label} = {literal(typo)} THEN {literal(fix)}"
        for typo, fix in settings.category_fixes.items()
    )
    return with_columns(
        products,
        category=f"CASE WHEN category IS NULL THEN '{UNKNOWN}' {' '.join(fixes)} ELSE {label} END",
    )


def clean_product_text(products: DataFrame) -> DataFrame:
    """Trim claims, ingredients and pack size, and fill null ingredients with ``UNKNOWN``."""
    return with_columns(
        products,
        claims=trimmed("claims"),
        ingredient_tags=f"coalesce({trimmed('ingredient_tags')}, '{UNKNOWN}')",
        pack_size=trimmed("pack_size"),
    )


def flag_claims(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Set each claim flag to 1 if ``claims`` contains any of its phrases, ignoring case."""
    flags = {
        flag: case_when(
            [(f"contains(lower(claims), {literal(phrase)})", 1) for phrase in phrases],
            0,
        )
        for flag, phrases in settings.claim_phrases.items()
    }
    return with_columns(products, **flags)


def clean_consumers(consumers: DataFrame) -> DataFrame:
    """Trim customer profile labels and fill null personas with ``UNCLASSIFIED``. Duplicates are retained."""
    return consumers.selectExpr(
        "user_id",
        f"coalesce({trimmed('persona')}, '{UNCLASSIFIED}') AS persona",
        f"{trimmed('income_bracket')} AS income_bracket",
    )


def clean_geography(geography: DataFrame) -> DataFrame:
    """Trim order location labels and map city tiers to ranks. Duplicates are retained."""
    tier_cases = [
        (f"{trimmed('city_tier')} = '{tier}'", rank)
        for tier, rank in TIER_RANKS.items()
    ]
    return geography.selectExpr(
        "order_id",
        f"{trimmed('state')} AS state",
        f"{trimmed('occasion')} AS occasion",
        f"{case_when(tier_cases, OTHER_TIER_RANK)} AS tier_rank",
    )


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep competitor observations with a finite, positive price."""
    return observations.where(is_positive_price("price"))


def clean_competitors(observations: DataFrame) -> DataFrame:
    """Return the unrounded mean of each competitor SKU's valid prices. Null ids are treated as one SKU."""
    by_sku = filter_valid_observations(observations).groupBy("competitor_product_id")
    return by_sku.agg(*named_columns(avg_comp_price=exact.mean("price")))

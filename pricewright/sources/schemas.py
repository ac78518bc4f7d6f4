"""Schemas for the raw feeds and the exported recommendations. All columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

FEED_SCHEMAS = {
    "raw_transactions": {
        "order_id": "string",
        "user_id": "string",
        "product_id": "string",
        "price": "double",
        "quantity": "bigint",
        "ts": "timestamp_ntz",
        "channel": "string",
    },
    "product_metadata": {
        "product_id": "string",
        "category": "string",
        "claims": "string",
        "ingredient_tags": "string",
        "pack_size": "string",
    },
    "consumer_insights": {
        "user_id": "string",
        "persona": "string",
        "income_bracket": "string",
    },
    "geography_occasion": {
        "order_id": "string",
        "state": "string",
        "city_tier": "string",
        "occasion": "string",
    },
    "competitor_pricing": {
        "competitor_product_id": "string",
        "price": "double",
        "ts": "timestamp_ntz",
    },
}

# Maps column names to CSV header names where they differ.
HEADER_NAMES = {"ts": "timestamp"}

# Ingested transactions, with their arrival date.
RECEIVED_TRANSACTIONS_SCHEMA = {
    **FEED_SCHEMAS["raw_transactions"],
    "received_on": "date",
}

# Raw CSV files, one row per line. Line 1 is the file's header.
CSV_LINES_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "raw_line": "string",
}

RECOMMENDATIONS_SCHEMA = {
    "product_id": "string",
    "category": "string",
    "pack_size": "string",
    "current_price": "double",
    "recommended_price": "double",
    "price_change_abs": "double",
    "price_change_pct": "double",
    "current_revenue": "double",
    "expected_revenue": "double",
    "revenue_impact": "double",
    "current_units": "bigint",
    "expected_units": "double",
    "elasticity": "double",
    "elasticity_class": "string",
    "demand_cliff_price": "double",
    "action": "string",
    "risk_level": "string",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())

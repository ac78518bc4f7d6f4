"""Pricing analytics on Spark: clean sales, estimate price elasticity and recommend prices."""

from pricewright.plans.full_run import run_pipeline
from pricewright.plans.pricing import recommend_prices
from pricewright.plans.workspace import update_workspace
from pricewright.session import build_session
from pricewright.settings import Settings
from pricewright.sources.tables import RawTables, read_tables

__all__ = [
    "RawTables",
    "Settings",
    "build_session",
    "read_tables",
    "recommend_prices",
    "run_pipeline",
    "update_workspace",
]

"""Calendar expressions on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date


def period_start(timestamp: str, period: str) -> str:
    """Truncate ``timestamp`` to the first day of its ``week`` (a Monday), ``month`` or ``quarter``."""
    return f"trunc(CAST({timestamp} AS DATE), '{period}')"


def start_of_day(day: date) -> str:
    """Return the start of ``day`` as a timestamp literal suitable for Parquet predicate pushdown."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"

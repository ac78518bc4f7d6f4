"""Helpers for building Spark SQL literals and conditionals, and named columns from SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | float | date) -> str:
    """Format a Python value as a SQL literal. Floats become decimals, so 0.88 is exactly 0.88."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"({Decimal(str(value)):f})"


def literal_double(value: float | None) -> str:
    """Format a float as a SQL double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def case_when(cases: Iterable[tuple[str, str | float]], otherwise: str | float) -> str:
    """Build a CASE expression that returns the value for the first true condition. Null counts as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_inline(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator, so the optimiser cannot inline them into downstream filters."""
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def over(keys: Iterable[str], *order_by: str, frame: str = "") -> str:
    """Build a window clause partitioned by ``keys``."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

"""Validate and parse raw CSV lines using the header of their source file.

Headers are joined to the lines, so a file of any size can be parsed in parallel.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.csv_fields import split_fields, cast_field
from pricewright.functions.sql import (
    with_columns,
    with_columns_no_inline,
    case_when,
    literal,
    named_columns,
)
from pricewright.sources.schemas import CSV_LINES_SCHEMA, FEED_SCHEMAS, HEADER_NAMES
from pricewright.sources.scratch import stage, materialize_with_size_stats

ACCEPTED, SKIPPED = "accepted", "skipped"
IS_REJECTED = f"status NOT IN ('{ACCEPTED}', '{SKIPPED}')"

# Numeric and timestamp columns are validated in any file that has them. String columns depend on the feed.
_TYPED_COLUMNS = {
    column: dtype
    for schema in FEED_SCHEMAS.values()
    for column, dtype in schema.items()
    if dtype != "string"
}
_TEXT_COLUMNS = {
    feed: [column for column in schema if column not in _TYPED_COLUMNS]
    for feed, schema in FEED_SCHEMAS.items()
}
_TEXT_SLOTS = [f"text_{slot}" for slot in range(max(map(len, _TEXT_COLUMNS.values())))]

_IS_KNOWN_FEED = f"feed IN ({', '.join(map(literal, FEED_SCHEMAS))})"
_IS_RECORD = "(line_no <> 1 AND raw_line <> '')"

# Candidate types for inference, narrowest first, mapped to the type that every value must parse as.
_INFERRED_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and parsed values to each line, for ``select_accepted_records`` and related functions.

    Headers and empty lines are ``skipped``. A rejected record's status gives the reason: ``feed`` for an
    unknown feed, ``shape`` if it does not split into as many fields as its header, or ``value`` for an
    unparseable price, quantity or timestamp. All others are ``accepted``. Only rejected records keep
    their ``raw_line``.
    """

    def field_expr(column: str) -> str:
        return f"nullif(get(fields, {column}_place), '')"

    with_positions = lookup_join(
        lines, _resolve_column_positions(lines), ["file_name", "feed"], "left"
    )
    with_fields = with_columns_no_inline(
        with_positions, fields=split_fields("raw_line")
    )
    parsed = with_columns_no_inline(
        with_fields,
        **{
            column: cast_field(field_expr(column), dtype)
            for column, dtype in _TYPED_COLUMNS.items()
        },
    )
    status_rules = [
        (f"NOT {_IS_RECORD}", SKIPPED),
        (f"NOT {_IS_KNOWN_FEED}", "feed"),
        ("(array_size(fields) = width) IS NOT TRUE", "shape"),
        *(
            (f"{column} IS NULL AND {field_expr(column)} IS NOT NULL", "value")
            for column in _TYPED_COLUMNS
        ),
    ]
    validated = with_columns(
        parsed,
        status=case_when(status_rules, ACCEPTED),
        **{slot: field_expr(slot) for slot in _TEXT_SLOTS},
    )
    result = with_columns(validated, raw_line=f"if({IS_REJECTED}, raw_line, NULL)")
    return result.selectExpr(*CSV_LINES_SCHEMA, "status", *_TYPED_COLUMNS, *_TEXT_SLOTS)


def select_accepted_records(validated: DataFrame, feed: str) -> DataFrame:
    """Return a feed's accepted records with ``file_name`` and ``line_no``, followed by the feed's columns."""
    records = validated.where(f"feed = {literal(feed)} AND status = '{ACCEPTED}'")
    renamed = records.withColumnsRenamed(
        dict(zip(_TEXT_SLOTS, _TEXT_COLUMNS[feed], strict=False))
    )
    return renamed.selectExpr("file_name", "line_no", *FEED_SCHEMAS[feed])


def select_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the raw lines of rejected records with their rejection ``reason``."""
    return validated.where(IS_REJECTED).selectExpr(
        *CSV_LINES_SCHEMA, "status AS reason"
    )


def file_ledger(validated: DataFrame) -> DataFrame:
    """Count the accepted, rejected and skipped lines in each file."""
    counts = named_columns(
        accepted_rows=f"count_if(status = '{ACCEPTED}')",
        rejected_rows=f"count_if({IS_REJECTED})",
        skipped_lines=f"count_if(status = '{SKIPPED}')",
    )
    return validated.groupBy("file_name").agg(*counts)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    ``drifted`` flags schema drift: a type that differs from the most common one for that column in its feed.
    """
    headers = _parse_headers(lines).where("names IS NOT NULL")
    records = lookup_join(
        lines.where(f"{_IS_RECORD} AND {_IS_KNOWN_FEED}"),
        headers.selectExpr("file_name", "array_size(names) AS width"),
        ["file_name"],
    )
    type_checks = {
        f"fits_{name}": f"bool_and({cast_field('field', dtype)} IS NOT NULL)"
        for name, dtype in _INFERRED_TYPES.items()
    }
    column_stats = (
        with_columns_no_inline(records, fields=split_fields("raw_line"))
        .selectExpr(
            "file_name",
            "posexplode(if(array_size(fields) = width, fields, NULL)) AS (place, field)",
        )
        .where("field <> ''")
        .groupBy("file_name", "place")
        .agg(*named_columns(filled_values="count(*)", **type_checks))
    )
    column_types = (
        headers.selectExpr(
            "file_name", "feed", "posexplode(names) AS (place, column_name)"
        )
        .join(column_stats, ["file_name", "place"], "left")
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "column_name",
            "feed",
            "coalesce(filled_values, 0) AS filled_values",
            f"{case_when(zip(type_checks, _INFERRED_TYPES, strict=True), 'string')} AS inferred_type",
        )
    )
    column_types = stage(column_types, "column-types")
    most_common_types = (
        column_types.groupBy("feed", "column_name", "inferred_type")
        .agg(*named_columns(files="count(*)"))
        .groupBy("feed", "column_name")
        .agg(
            *named_columns(
                usual_type="min_by(inferred_type, struct(-files, inferred_type))"
            )
        )
    )
    joined = lookup_join(column_types, most_common_types, ["feed", "column_name"])
    return with_columns(joined, drifted="inferred_type <> usual_type").drop(
        "usual_type"
    )


def _resolve_column_positions(lines: DataFrame) -> DataFrame:
    """Return the header's field count and each column's zero-based position (-1 if missing) per file and feed."""

    def position_expr(column: str | None) -> str:
        return (
            f"int(array_position(names, '{HEADER_NAMES.get(column, column)}')) - 1"
            if column
            else "-1"
        )

    stack_args = ", ".join(
        ", ".join(
            [
                literal(feed),
                *(
                    position_expr(column)
                    for _, column in zip_longest(_TEXT_SLOTS, columns)
                ),
            ]
        )
        for feed, columns in _TEXT_COLUMNS.items()
    )
    return _parse_headers(lines).selectExpr(
        "file_name",
        "array_size(names) AS width",
        *(f"{position_expr(column)} AS {column}_place" for column in _TYPED_COLUMNS),
        f"stack({len(FEED_SCHEMAS)}, {stack_args}) AS (feed, {', '.join(f'{slot}_place' for slot in _TEXT_SLOTS)})",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    headers = materialize_with_size_stats(lines.where("line_no = 1"), "headers")
    return with_columns_no_inline(headers, names=split_fields("raw_line")).select(
        "file_name", "feed", "names"
    )

"""CSV readers: direct scans for trusted files, and line-based reads for files that need validation."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import with_columns, literal, named_columns, over
from pricewright.sources import files
from pricewright.sources.schemas import (
    CSV_LINES_SCHEMA,
    FEED_SCHEMAS,
    HEADER_NAMES,
    to_ddl,
)
from pricewright.sources.scratch import stage
from pricewright.sources.tables import MissingInputError

# Maps alternative feed names to their canonical names.
FEED_ALIASES = {"transactions": "raw_transactions"}

# Use standard quoting and disable Spark's default trimming so that strings round-trip unchanged.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TEXT_COLUMNS = (
    "_metadata.file_path AS uri",
    "_metadata.file_block_start AS block",
    "value AS raw_line",
)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Mapping[str, str] | None = None,
    multi_line: bool = False,
    header: str | None = None,
) -> DataFrame:
    """Read well-formed CSV files that share a header. Whitespace is preserved and empty fields are null.

    With a ``schema``, columns are selected and cast by name, missing columns are null, and an unparseable
    value fails the job. Without one, types are inferred. ``multi_line`` allows line breaks in quoted fields,
    but limits parallelism to one task per file. Passing ``header`` (the text up to the first line feed)
    avoids reading it from the files and preserves embedded line breaks exactly.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": multi_line,
    }
    if header is not None:
        string_schema = StructType(
            [StructField(name, StringType()) for name in _parse_header(header)]
        )
        options |= {
            "schema": string_schema,
            "enforceSchema": True,
            "lineSep": None if header.endswith("\r") else "\n",
        }
    df = spark.read.csv(path, inferSchema=schema is None, **options)
    if schema is None:
        return df
    source_columns = df.columns

    def cast_expr(column: str, data_type: str) -> str:
        source_expr = next(
            (
                f"`{name}`"
                for name in (HEADER_NAMES.get(column), column)
                if name in source_columns
            ),
            "NULL",
        )
        # Spreadsheets and DataFrame libraries often write integers as 12.0.
        normalized_expr = (
            rf"regexp_replace({source_expr}, r'\.0+$', '')"
            if data_type == "bigint"
            else source_expr
        )
        error_expr = f"raise_error(concat('Unreadable {column} \"', {source_expr}, '\" in ', _metadata.file_path))"
        return f"coalesce(try_cast({normalized_expr} AS {data_type}), if({source_expr} IS NULL, NULL, {error_expr})) AS {column}"

    return df.selectExpr(
        *(cast_expr(column, data_type) for column, data_type in schema.items())
    )


def read_trusted_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return each feed's typed records with their ``file_name``, parsing each file with its own header.

    Values may use any format Spark can cast, such as a plain date, a ``T`` separator or scientific notation.
    Nothing is quarantined: an unrecognised file, malformed record or unparseable value fails the job.
    """
    first_blocks = _read_text(spark, folder, line_end="\n").where("block = 0")
    header_agg = named_columns(header="min_by(raw_line, position)")
    headers = (
        with_columns(first_blocks, position="monotonically_increasing_id()")
        .groupBy("uri")
        .agg(*header_agg)
    )
    paths_by_feed_header = defaultdict(list)
    # Collects only one row per file, comparable to the file listing Spark keeps for any scan.
    for uri, header, feed in with_columns(
        headers, feed=_feed_name_expr(_relative_path_expr(spark, folder, "uri"))
    ).collect():
        column_names = _parse_header(header)
        if feed not in FEED_SCHEMAS or len(
            {name.lower() for name in column_names}
        ) < len(column_names):
            raise MissingInputError(
                f"{unquote(uri)} is no CSV file of a known feed with distinct column names"
            )
        paths_by_feed_header[feed, header].append(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))
        )

    dfs_by_feed = {
        feed: [spark.createDataFrame([], f"{to_ddl(schema)}, file_name string")]
        for feed, schema in FEED_SCHEMAS.items()
    }
    for (feed, header), paths in paths_by_feed_header.items():
        df = scan_csv(spark, paths, FEED_SCHEMAS[feed], multi_line=True, header=header)
        dfs_by_feed[feed].append(
            with_columns(
                df, file_name=_relative_path_expr(spark, folder, "_metadata.file_path")
            )
        )
    return {
        feed: reduce(DataFrame.union, dfs[1:] or dfs)
        for feed, dfs in dfs_by_feed.items()
    }


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder, compressed or not, as numbered lines.

    A CSV file's feed is the first component of its path, case-insensitively, so both ``product_metadata.csv``
    and ``Product_Metadata/2025/MARCH.CSV`` belong to the catalogue. Other files get the feed ``not_csv``, so
    that the loader rejects and reports them.
    """
    return number_lines(_read_text(spark, folder), folder)


def stream_delivery(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text lines from files as they land in a folder. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    return reader.text(folder, recursiveFileLookup=True).selectExpr(*_TEXT_COLUMNS)


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Add the file name, feed and line number to rows that come directly from a text scan.

    Large files are read as multiple blocks in parallel. Order is preserved within a block, so the line
    number is the position in the block plus the line count of the file's preceding blocks.
    """
    text_df = stage(
        with_columns(text_df, position="monotonically_increasing_id()"),
        "delivered-text",
    )
    blocks = text_df.groupBy("uri", "block").agg(
        *named_columns(lines="count(*)", first_position="min(position)")
    )
    file_name = _relative_path_expr(text_df.sparkSession, folder, "uri")
    first_line = f"sum(lines) {over(['uri'], 'block')} - lines + 1"
    blocks = with_columns(
        blocks,
        first_line=first_line,
        file_name=file_name,
        feed=_feed_name_expr(file_name),
    )
    lines = lookup_join(text_df, blocks, ["uri", "block"])
    return with_columns(lines, line_no="first_line + position - first_position").select(
        *CSV_LINES_SCHEMA
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]), [])


def _read_text(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    text_df = spark.read.text(folder, recursiveFileLookup=True, lineSep=line_end)
    if text_df.isEmpty():
        raise MissingInputError(f"No CSV files in {folder}")
    return text_df.selectExpr(*_TEXT_COLUMNS)


def _relative_path_expr(spark: SparkSession, folder: str, uri_column: str) -> str:
    """Build a SQL expression for a file's path relative to ``folder``."""
    prefix = files.get_uri_encoded_path(spark, folder).rstrip("/") + "/"
    return f"url_decode(replace(substr(parse_url({uri_column}, 'PATH'), {len(prefix) + 1}), '+', '%2B'))"


def _feed_name_expr(file_name: str) -> str:
    name_expr = f"lower(regexp_extract({file_name}, '^[^/.]*', 0))"
    alias_cases = " ".join(
        f"WHEN {literal(alias)} THEN {literal(feed)}"
        for alias, feed in FEED_ALIASES.items()
    )
    return rf"if({file_name} RLIKE r'\.(?i:csv)(\.gz|\.bz2)?$', CASE {name_expr} {alias_cases} ELSE {name_expr} END, 'not_csv')"

"""Deduplicate boilerplate lines, such as menus and footers, across documents using only built-in Spark functions.

Only line hashes are sorted, and the result is a small bitmap per document. The texts are not read again
until the bitmaps are applied.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    desc_nulls_last,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from pricewright.distributed.joins import get_shuffle_partitions
from pricewright.functions.sql import (
    CUMULATIVE_FRAME,
    with_columns,
    named_columns,
    over,
)
from pricewright.llm.documents import ROW_KEY, WHITESPACE, attach_decisions, texts
from pricewright.sources.scratch import stage

# The two halves of a line's 128-bit hash.
_HASH_COLUMNS = ("high", "low")


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return a staged table with the row key, ``n_dropped`` and ``keep`` bitmap of each document with lines to drop.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. A line
    of at least ``min_chars`` code points that appears in at least ``min_documents`` documents is kept only in
    the one with the largest id, which retains every occurrence. The bitmap is run-length encoded as the
    zero-based ``start`` and the ``length`` of each run of kept lines. Documents without a bitmap keep all lines.

    A null or empty text counts as one empty line. Long texts are not truncated. Rows with the same id count
    as one document, so a line is kept or dropped in all of them. A null id is treated as the smallest. Empty
    input produces empty output.
    """
    lines = _sort_line_hashes(docs, min_chars)
    dropped = _with_first_document(lines).where(
        f"holders >= {min_documents} AND NOT doc_id <=> first_holder"
    )
    dropped_positions = dropped.groupBy(*ROW_KEY, "n_lines").agg(
        *named_columns(gaps="sort_array(collect_set(position))")
    )
    run_lambda = "(before, after) -> named_struct('start', before + 1, 'length', after - before - 1)"
    runs_expr = (
        f"zip_with(array_prepend(gaps, -1), array_append(gaps, n_lines), {run_lambda})"
    )
    columns = named_columns(
        n_dropped="bigint(size(gaps))",
        keep=f"filter({runs_expr}, run -> run.length > 0)",
    )
    return stage(dropped_positions.select(*ROW_KEY, *columns), "bitmaps")


def build_filtered_texts(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct, with its ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``."""
    annotated = with_columns(
        attach_decisions(docs, bitmaps),
        lines=r"split(coalesce(document.text, ''), '\n')",
    )
    kept_text_expr = r"concat_ws('\n', flatten(transform(keep, run -> slice(lines, run.start + 1, run.length))))"
    return annotated.select(
        "document",
        "doc_id",
        *named_columns(
            n_lines="bigint(size(lines))",
            n_dropped="coalesce(n_dropped, 0)",
            kept_text=f"if(keep IS NULL, document.text, {kept_text_expr})",
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``docs``, preserving all rows and columns and updating ``n_chars`` for changed texts."""
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    return (
        build_filtered_texts(docs, bitmaps)
        .select(document.alias("document"))
        .select("document.*")
    )


def _sort_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash, range-partition and sort the lines of at least ``min_chars``, recording the partition id as ``slice``.

    The partition key includes ``doc_id``, so a very common line can span several partitions. The result
    is staged because Spark would otherwise choose different range boundaries on each evaluation.
    """
    split_texts = texts(docs).select(*ROW_KEY, split("text", "\n").alias("lines"))
    lines = split_texts.select(*ROW_KEY, size("lines").alias("n_lines"), "lines")
    lines = lines.select(
        *ROW_KEY, "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITESPACE))).where(
        F.length("line") >= min_chars
    )
    hashed = with_columns(
        lines.withColumn("line", _ascii_lower("line")),
        high="xxhash64(line)",
        low="xxhash64(1, line)",
    )
    sort_keys = [*_HASH_COLUMNS, desc_nulls_last("doc_id")]
    partitioned = stage(hashed.drop("line"), "lines").repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys
    )
    return stage(
        partitioned.sortWithinPartitions(*sort_keys, "position").withColumn(
            "slice", spark_partition_id()
        ),
        "ranges",
    )


def _with_first_document(lines: DataFrame) -> DataFrame:
    """Add each line's first ``doc_id`` in sort order (``first_holder``) and its document frequency (``holders``).

    Window functions stream through each partition. Only a partition's last hash can continue into the next,
    so the cross-partition totals have at most one row per partition and are safe to broadcast.
    """
    window_keys = ["slice", *_HASH_COLUMNS]
    cumulative_window = over(
        window_keys, "doc_id DESC NULLS LAST", "position", frame=CUMULATIVE_FRAME
    )
    ranked = with_columns(
        lines,
        first_holder=f"first_value(doc_id) {cumulative_window}",
        holder_no=f"dense_rank() {over(window_keys, 'doc_id DESC NULLS LAST')}",
    )
    last_hashes = (
        lines.groupBy("slice")
        .agg(F.max(struct(*_HASH_COLUMNS)).alias("hash"))
        .select("hash.*")
    )
    boundary = (
        lines.join(broadcast(last_hashes), list(_HASH_COLUMNS), "left_semi")
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
    )
    totals = boundary.groupBy(*_HASH_COLUMNS).agg(
        *named_columns(first_overall="max(doc_id)", holders_overall="count(*)")
    )
    return with_columns(
        ranked.join(broadcast(stage(totals, "seams")), list(_HASH_COLUMNS), "left"),
        first_holder="coalesce(first_overall, first_holder)",
        holders=f"coalesce(holders_overall, max(holder_no) {over(window_keys)})",
    )


def _ascii_lower(column: str) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = F.length(column) == octet_length(column)
    return when(is_ascii, lower(column)).otherwise(
        translate(column, ascii_uppercase, ascii_lowercase)
    )

"""Detect license notices anywhere in a text, using only built-in Spark functions.

A notice is a small fraction of its document, so whole-text similarity does not work. Instead, MinHash LSH
bands are computed over short sliding windows and used to look up candidate templates. Each candidate is then
verified by computing the exact containment of the template's shingles in the text around the window. All of
this runs during the scan; only verified matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
)

from pricewright.functions.sql import (
    with_columns,
    with_columns_no_inline,
    named_columns,
)
from pricewright.llm.documents import ROW_KEY, left_join_to_row_keys, texts
from pricewright.llm.license_templates import LICENSES, License
from pricewright.llm.spans import window_starts
from pricewright.sources.scratch import stage

# Shingles are word bigrams. Each window spans WINDOW shingles, and a new one starts every STRIDE shingles.
WINDOW = 4
STRIDE = 2
ROWS_PER_BAND = 2

# The LSH index is broadcast, so license catalogues that need more entries than this are rejected.
MAX_INDEX_ENTRIES = 2_000_000


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_containment: float = 0.85,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return each row's best-matching ``license``, its ``terms`` and ``containment``, and all detected ``licenses``.

    Matching ignores case and punctuation. Only the closest matches in each license family are reported.
    Ties for the best match are broken by license name.

    Null and empty texts get a null license, a containment of 0 and an empty list. Long texts are not
    truncated. Each row's result depends only on its own text, even if its id is null or duplicated. Empty
    input produces empty output.
    """
    notices = find_notices(docs, licenses, min_containment, miss_rate)
    notice_expr = "struct(-containment AS rank, license, family, terms, containment)"
    matches = notices.groupBy(*ROW_KEY).agg(
        *named_columns(found=f"sort_array(collect_list({notice_expr}))")
    )
    has_better_match = "exists(found, other -> other.family = notice.family AND other.containment > notice.containment)"
    matches = with_columns(
        matches, found=f"filter(found, notice -> NOT {has_better_match})"
    )
    return left_join_to_row_keys(docs, matches).selectExpr(
        "doc_id",
        "found[0].license AS license",
        "found[0].terms AS terms",
        "coalesce(found[0].containment, 0) AS containment",
        "coalesce(sort_array(found.license), array()) AS licenses",
        "text_hash",
    )


def find_notices(
    docs: DataFrame,
    licenses: Sequence[License],
    min_containment: float,
    miss_rate: float,
) -> DataFrame:
    """Return one row per document and matched license, with its maximum ``containment``.

    Containment is the fraction of a template's shingles that occur within one template length of the window.
    The ``near`` column gives the approximate word offset of the notice.
    """
    templates = _stage_templates(docs.sparkSession, licenses)
    shingle_counts = [
        count for (count,) in templates.select(size("shingles")).collect()
    ]
    if min(shingle_counts, default=0) < 2:
        raise ValueError(
            "The scan needs at least one template, and three words in each"
        )
    bands = max(
        required_band_count(count, min_containment, miss_rate)
        for count in shingle_counts
    )
    if bands * sum(shingle_counts) > MAX_INDEX_ENTRIES:
        raise ValueError(
            "The templates are too long to index at once; scan for fewer licenses at a time"
        )

    lsh_index = (
        _compute_lsh_bands(templates, bands, stride=1)
        .select("band_key", "template")
        .distinct()
    )
    template_lookup = templates.selectExpr(
        "* EXCEPT (shingles)",
        "size(shingles) AS reach",
        "array_distinct(shingles) AS own",
    )
    windows = _compute_lsh_bands(_with_shingles(texts(docs)), bands, STRIDE)
    candidates = windows.join(broadcast(lsh_index), "band_key").join(
        broadcast(template_lookup), "template"
    )
    context_expr = f"slice(shingles, greatest(at - reach, 0) + 1, least(at, reach) + {WINDOW} + reach)"
    scored = with_columns(
        candidates,
        containment=f"size(array_intersect(own, {context_expr})) / size(own)",
    )
    verified = scored.where(col("containment") >= min_containment).groupBy(
        *ROW_KEY, "license", "family", "terms"
    )
    return verified.agg(*named_columns(containment="max(containment)", near="min(at)"))


def required_band_count(
    n_shingles: int, min_containment: float, miss_rate: float
) -> int:
    """Return the number of bands needed to match an edited template with probability at least ``1 - miss_rate``.

    A copy missing k shingles consists of at most k + 1 intact runs. Because windows overlap, one of them
    covers a known part of the longest run, which gives a lower bound on its similarity to a template window.
    """
    n_intact = math.ceil(min_containment * n_shingles)
    longest_run = math.ceil(n_intact / (n_shingles - n_intact + 1))
    overlap = min(longest_run, WINDOW - STRIDE + 1)
    similarity = overlap / (WINDOW + min(n_shingles, WINDOW) - overlap)
    return math.ceil(math.log(miss_rate) / math.log(1 - similarity**ROWS_PER_BAND))


def _stage_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    rows = [
        [name, family, terms, text]
        for name, family, terms, templates in licenses
        for text in templates
    ]
    exploded = spark.range(1).select(
        posexplode(lit(rows).cast("array<array<string>>")).alias("template", "row")
    )
    fields = named_columns(
        license="row[0]", family="row[1]", terms="row[2]", text="row[3]"
    )
    return stage(_with_shingles(exploded.select("template", *fields)), "templates")


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of its word bigram hashes."""
    tokenised = df.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    ).drop("text")
    shingles_expr = f"transform({window_starts('size(words)', 2)}, at -> xxhash64(words[at], words[at + 1]))"
    return with_columns_no_inline(tokenised, shingles=shingles_expr).drop("words")


def _compute_lsh_bands(df: DataFrame, bands: int, stride: int) -> DataFrame:
    """Return one row per window and band, with the window offset ``at`` and the ``band_key``.

    The MinHash expressions are unrolled because higher-order array functions do not support codegen.
    """
    max_start_expr = f"greatest(size(shingles) - {WINDOW} + {stride - 1}, 0)"
    windows = with_columns(
        df,
        at=f"explode(if(size(shingles) > 0, sequence(0, {max_start_expr}, {stride}), array()))",
    )
    shingle_cols = {
        f"shingle_{i}": f"shingles[least(at + {i}, size(shingles) - 1)]"
        for i in range(WINDOW)
    }
    seeds = ", ".join(f"xxhash64({band})" for band in range(bands))
    banded = with_columns(
        with_columns(windows, **shingle_cols), seed=f"explode(array({seeds}))"
    )
    minhashes = [
        f"least({', '.join(f'xxhash64({column} ^ seed ^ xxhash64({row}L))' for column in shingle_cols)})"
        for row in range(ROWS_PER_BAND)
    ]
    return with_columns(banded, band_key=" ^ ".join(minhashes)).drop(
        "seed", *shingle_cols
    )

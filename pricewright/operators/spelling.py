"""Suggest fixes for misspelt categories by fuzzy matching, without an all-pairs comparison.

Two labels match if their case-insensitive edit distance is at most two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.cleaning import UNKNOWN
from pricewright.sources.scratch import stage


def category_spelling_fixes(products: DataFrame) -> DataFrame:
    """Map each cleaned category to the matching label with the most products, which may be itself.

    Rows with ``needs_fix`` can be added directly to ``Settings.category_fixes``.
    """
    labels = (
        products.where(f"category NOT IN ('{UNKNOWN}', '')")
        .groupBy("category")
        .agg(*named_columns(products="count(*)"))
        .selectExpr(
            "*",
            "lower(category) AS text",
            "struct(-products AS rarity, category) AS standing",
        )
    )
    labels = stage(labels, "category-labels")
    patterns = _generate_match_patterns(labels)
    pattern_keys = ["head", "middle", "tail"]
    best_candidates = patterns.groupBy(*pattern_keys).agg(
        *named_columns(candidate="min(standing)")
    )
    return (
        lookup_join(patterns, best_candidates, pattern_keys)
        .groupBy("category", "products")
        .agg(*named_columns(suggested_category="min(candidate).category"))
        .selectExpr("*", "suggested_category <> category AS needs_fix")
    )


def _generate_match_patterns(labels: DataFrame) -> DataFrame:
    """Split each label into ``head``, ``middle`` and ``tail`` patterns, skipping at most one character between parts.

    Labels match if and only if they share a pattern, so one aggregate per pattern replaces pairwise
    comparison. Edits never need to change the common prefix or suffix of two labels. A head therefore ends
    only where a common prefix ends, and a tail starts only where a common suffix starts or right after
    the gaps. This keeps the number of patterns small even for a very long label.
    """
    splits = with_columns(
        labels.join(_compute_common_affix_lengths(labels), "category"),
        head_size="explode(array_union(heads, array(length(text))))",
    )
    splits = with_columns(splits, rest="length(text) - head_size")
    splits = with_columns(
        splits, tail_size="explode(array_union(tails, sequence(rest - 2, rest)))"
    )
    return (
        splits.selectExpr(
            "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (first_gap, second_gap)"
        )
        .selectExpr("*", "rest - tail_size - first_gap - second_gap AS middle_size")
        .where("tail_size >= 0 AND middle_size >= 0")
        .selectExpr(
            "category",
            "products",
            "standing",
            "left(text, head_size) AS head",
            "substr(text, head_size + first_gap + 1, middle_size) AS middle",
            "right(text, tail_size) AS tail",
        )
    )


def _compute_common_affix_lengths(labels: DataFrame) -> DataFrame:
    """Collect the lengths of each label's longest common prefixes (``heads``) and suffixes (``tails``) with other labels."""
    affixes = with_columns(
        labels, size="explode(sequence(0, length(text)))"
    ).selectExpr(
        "category",
        "size",
        """stack(2, true, xxhash64(left(text, size)), substr(text, size + 1, 1),
                    false, xxhash64(right(text, size)), substr(reverse(text), size + 1, 1))
           AS (is_head, shared, next)""",
    )
    branch_points = (
        affixes.groupBy("is_head", "shared")
        .agg(*named_columns(is_fork="min(next) < max(next)"))
        .where("is_fork")
    )
    length_aggs = named_columns(
        heads="collect_set(if(is_head, size, NULL))",
        tails="collect_set(if(is_head, NULL, size))",
    )
    common_affixes = lookup_join(
        affixes, branch_points, ["is_head", "shared"], "left"
    ).where("is_fork OR size = 0")
    return stage(common_affixes.groupBy("category").agg(*length_aggs), "forks")
